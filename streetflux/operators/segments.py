"""Aggregate sample point readings into one graded record per road and run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.functions.grading import (
    congestion_index,
    crossing_time_seconds,
    level_of_service,
)
from streetflux.functions.stamps import format_timestamp
from streetflux.operators.frames import aggregate, lookup_join
from streetflux.operators.incidents import INCIDENT_RADIUS_KM, IncidentReach
from streetflux.operators.roads import POINT_SPACING_KM, sample_points
from streetflux.operators.ways import with_map_limits
from streetflux.session import materialize

ROAD_RUN_KEY = ["snapshot_ts", "road_id"]
POINT_RUN_KEY = [*ROAD_RUN_KEY, "point_idx"]

SNAPSHOT_SCHEMA = """snapshot_ts TIMESTAMP_NTZ, road_id BIGINT, segment_id STRING, name STRING, name_vn STRING,
    lat DOUBLE, lon DOUBLE, road_type STRING, lane_count DOUBLE, frc STRING, current_speed DOUBLE,
    free_flow_speed DOUBLE, jam_factor DOUBLE, congestion_index DOUBLE, cross_time DOUBLE, traffic_volume DOUBLE,
    occupancy DOUBLE, speed_limit DOUBLE, incident_flag INT, los STRING, time_stamp STRING, day_of_week INT"""
GRADES_SCHEMA = """snapshot_ts TIMESTAMP_NTZ, road_id BIGINT, point_count BIGINT, current_speed DOUBLE,
    free_flow_speed DOUBLE, congestion_index DOUBLE, cross_time DOUBLE, los STRING"""

# Fallback values for road attributes that no service provides.
DEFAULTS = {"jam_factor": 0, "lane_count": 1, "speed_limit": 50}

_SPEED_MEANS = {
    "current_speed": "avg(current_speed)",
    "free_flow_speed": "coalesce(avg(free_flow_speed), avg(current_speed))",
}
_IDENTITY_EXPRS = {
    "name_vn": "coalesce(geocoded_name, name)",
    "segment_id": "coalesce(service_id, md5(name))",
}


def with_grades(speeds: DataFrame) -> DataFrame:
    """Add ``congestion_index``, ``cross_time`` and ``los`` to rows with a current and a free-flow speed."""
    index_expr = congestion_index("current_speed", "free_flow_speed")
    metrics = speeds.selectExpr(
        "*",
        f"{index_expr} AS congestion_index",
        f"{crossing_time_seconds('current_speed')} AS cross_time",
    )
    return metrics.selectExpr("*", f"{level_of_service('congestion_index')} AS los")


def _aggregate_and_grade_roads(points: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate points by road and run, drop roads with no speed reading and grade the rest."""
    return with_grades(
        aggregate(points, ROAD_RUN_KEY, **extra_aggs, **_SPEED_MEANS).filter(
            "current_speed IS NOT NULL"
        )
    )


def grade_roads(flow: DataFrame) -> DataFrame:
    """Grade each road in each run using only its speed readings."""
    return _aggregate_and_grade_roads(flow, point_count="count(*)")


@dataclass(frozen=True)
class RoadNetwork:
    """Static reference data shared across runs: the roads and their sample points with map speed limits."""

    roads: DataFrame
    points: DataFrame
    reach: IncidentReach

    @classmethod
    def build(
        cls,
        roads: DataFrame,
        ways: DataFrame,
        spacing_km: float = POINT_SPACING_KM,
        incident_radius_km: float = INCIDENT_RADIUS_KM,
    ) -> "RoadNetwork":
        """Map-match the sample points once for reuse across runs and incremental loads.

        ``spacing_km`` must match the spacing used to query the services, since replies identify points by index.
        """
        points = materialize(sample_points(roads, spacing_km))
        points_with_limits, incident_reach = run_concurrently(
            roads.sparkSession,
            lambda: materialize(
                with_map_limits(points, ways).drop("near_ways", "way_id")
            ),
            lambda: IncidentReach(points, incident_radius_km),
        )
        return cls(roads, points_with_limits, incident_reach)

    def observations(
        self,
        flow: DataFrame,
        names: DataFrame,
        attributes: DataFrame,
        incidents: DataFrame,
    ) -> DataFrame:
        """Join all sources into one row per sample point and run. Points without a speed reply are excluded."""
        replies = flow.drop("reply_id")
        for source in (
            names,
            attributes.withColumnRenamed("speed_limit", "posted_limit"),
        ):
            replies = replies.join(
                source.drop("reply_id").hint("merge"), POINT_RUN_KEY, "left"
            )
        geolocated = lookup_join(
            replies, self.points, ["road_id", "point_idx"], "inner"
        )
        return self.reach.flag(geolocated, incidents).selectExpr(
            *POINT_RUN_KEY,
            "lat",
            "lon",
            "current_speed",
            "free_flow_speed",
            "jam_factor",
            "frc",
            "geocoded_name",
            "segment_id",
            "lane_count",
            "coalesce(posted_limit, map_limit) AS speed_limit",
            """CASE WHEN posted_limit IS NOT NULL THEN 'attributes'
                    WHEN map_limit IS NOT NULL THEN 'map' END AS limit_source""",
            "incident_flag",
        )

    def snapshot(self, observations: DataFrame) -> DataFrame:
        """Build one full record per road and run. Each group holds only one road's points, so its size is bounded."""
        graded = _aggregate_and_grade_roads(
            observations,
            geocoded_name="mode(geocoded_name, true)",
            service_id="mode(segment_id, true)",
            frc="max_by(frc, if(frc IS NULL, NULL, point_idx))",
            incident_flag="max(incident_flag)",
            **{
                name: f"coalesce(avg({name}), {default})"
                for name, default in DEFAULTS.items()
            },
        )
        road_lookup = self.roads.selectExpr(
            "road_id", "street_name AS name", "lat_snode AS lat", "long_snode AS lon"
        )
        derived_cols = {
            **_IDENTITY_EXPRS,
            "road_type": "frc",
            "traffic_volume": sql.double(None),
            "occupancy": sql.double(None),
            "time_stamp": format_timestamp("snapshot_ts"),
            "day_of_week": "weekday(snapshot_ts)",
        }
        records = lookup_join(graded, road_lookup, ["road_id"], "inner").selectExpr(
            "*", *sql.aliased(derived_cols)
        )
        return records.select(*sql.column_names(SNAPSHOT_SCHEMA))


def _most_frequent(
    counts: DataFrame, value: str, distinct_count_col: str, **extra_aggs: str
) -> DataFrame:
    """Return each road's most frequent non-null ``value`` by ``votes``, breaking ties by the smallest value."""
    mode_expr = (
        f"min(struct(-votes, {value})) FILTER (WHERE {value} IS NOT NULL).{value}"
    )
    return aggregate(
        counts,
        ["road_id"],
        **{value: mode_expr, distinct_count_col: f"count({value})"},
        **extra_aggs,
    )


def catalog_roads(
    roads: DataFrame, names: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return each road's most frequent name and segment id, and mean lane count and speed limit, across all runs.

    Counts are pre-aggregated per value, so no task has to hold all the replies for a frequently polled road.
    """
    measures = ("lane_count", "speed_limit")
    name_counts = aggregate(names, ["road_id", "geocoded_name"], votes="count(*)")
    id_counts = aggregate(
        attributes,
        ["road_id", "segment_id AS service_id"],
        votes="count(*)",
        **{
            f"{name}_{agg_func}": f"{agg_func}({name})"
            for name in measures
            for agg_func in ("sum", "count")
        },
    )
    means = {
        name: f"try_divide(sum({name}_sum), sum({name}_count))" for name in measures
    }
    return (
        roads.selectExpr("road_id", "street_name AS name")
        .join(
            _most_frequent(name_counts, "geocoded_name", "name_variants"),
            "road_id",
            "left",
        )
        .join(
            _most_frequent(id_counts, "service_id", "id_variants", **means),
            "road_id",
            "left",
        )
        .selectExpr(
            "road_id",
            "name",
            *sql.aliased(_IDENTITY_EXPRS),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("name_variants", "id_variants")
            ),
            *(f"coalesce({name}, {DEFAULTS[name]}) AS {name}" for name in measures),
        )
    )
