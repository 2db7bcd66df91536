"""Measure and sample the road network, and spatially join it to map ways and incident reports."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.operators.frames import lookup_join
from streetflux.operators.incidents import (
    INCIDENT_RADIUS_KM,
    STUDY_AREA,
    Area,
    IncidentReach,
    affected_roads,
    current_incidents,
    incidents_in_area,
    vertices_of,
)
from streetflux.operators.roads import (
    POINT_SPACING_KM,
    invalid_roads,
    measure_roads,
    sample_points,
)
from streetflux.operators.segments import POINT_RUN_KEY
from streetflux.operators.ways import WAY_RADIUS_KM, with_map_limits, with_speed_limits
from streetflux.plans import inputs
from streetflux.session import materialize
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table


def road_length_km(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each road's length on the WGS-84 ellipsoid and write unmeasurable roads to ``invalid_roads``."""
    roads_df = read_table(spark, data_dir, "roads")
    OutputDirectory(spark, output_dir).write("invalid_roads", invalid_roads(roads_df))
    return measure_roads(roads_df).select("road_id", "is_valid", "length_km")


def densify_roads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Write the sample points used to query the services for each valid road."""
    points_df = sample_points(read_table(spark, data_dir, "roads"), spacing_km)
    return OutputDirectory(spark, output_dir).write("sample_points", points_df)


def incident_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid vertex of each Point or LineString incident."""
    return vertices_of(inputs.load_incidents(spark, data_dir))


def incident_scope_filter(
    spark: SparkSession, data_dir: str, area: Area = STUDY_AREA
) -> DataFrame:
    """Return the reports of active incidents with at least one vertex in the study area."""
    return incidents_in_area(
        current_incidents(inputs.load_incidents(spark, data_dir)), area
    ).select(
        "reply_id",
        "incident_idx",
        "snapshot_ts",
        "incident_id",
        "vertex_count",
        "vertices_inside",
    )


def incident_proximity_join(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = INCIDENT_RADIUS_KM,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Flag each polled sample point within ``radius_km`` of an incident reported in the same run."""
    points_df = materialize(
        sample_points(read_table(spark, data_dir, "roads"), spacing_km)
    )
    requests_df = (
        read_table(spark, data_dir, "flow_replies").select(*POINT_RUN_KEY).distinct()
    )
    polled_df = lookup_join(requests_df, points_df, ["road_id", "point_idx"], "inner")
    flagged_df = IncidentReach(points_df, radius_km).flag(
        polled_df, inputs.load_incidents(spark, data_dir)
    )
    return flagged_df.select(*POINT_RUN_KEY, "incident_flag")


def incident_affected_roads(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = INCIDENT_RADIUS_KM,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Count the roads and points within ``radius_km`` of each incident per run, including those not polled."""
    roads_df = read_table(spark, data_dir, "roads")
    return affected_roads(
        roads_df, inputs.load_incidents(spark, data_dir), radius_km, spacing_km
    )


def normalize_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each map way's free-text speed limit into km/h."""
    return with_speed_limits(inputs.load_ways(spark, data_dir)).select(
        "way_id", "maxspeed", "outcome", "limit_kmh"
    )


def way_radius_join(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = WAY_RADIUS_KM,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Assign each sample point the speed limit of the first map way within ``radius_km`` that has a resolvable tag."""
    points_df = materialize(
        sample_points(read_table(spark, data_dir, "roads"), spacing_km)
    )
    return with_map_limits(
        points_df, inputs.load_ways(spark, data_dir), radius_km
    ).drop("lat", "lon")
