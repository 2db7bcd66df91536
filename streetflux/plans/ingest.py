"""Decode raw API replies into typed tables and report decoding failures."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import sql
from streetflux.operators.frames import aggregate, cached
from streetflux.operators.incidents import listed_incidents
from streetflux.operators.retries import summarize_attempts, find_unresolved_requests
from streetflux.operators.roads import POINT_SPACING_KM, sample_points
from streetflux.operators.segments import ROAD_RUN_KEY
from streetflux.operators.ways import current_ways
from streetflux.session import materialize
from streetflux.sources import replies
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    service: replies.ServiceSpec,
    name: str,
    flatten: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse a service's replies once, then write the ``name`` and ``<service>_rejects`` tables."""
    output = OutputDirectory(spark, output_dir)
    with cached(replies.read_decoded(spark, data_dir, service)) as df:
        result_df = (
            flatten(replies.filter_usable_replies(df))
            if flatten
            else replies.get_latest_usable_replies(df, service)
        )
        output.write(f"{service.name}_rejects", replies.rejected(df, service))
        return output.write(name, result_df)


def flow_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the speeds, jam factor and road class for each sample point and run."""
    return _ingest(spark, data_dir, output_dir, replies.FLOW, "flow")


def geocode_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the street name for each sample point and run, taken verbatim from the first geocoded address."""
    return _ingest(spark, data_dir, output_dir, replies.GEOCODE, "street_names")


def road_attribute_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segment id, lane count and posted speed limit for each sample point and run."""
    return _ingest(spark, data_dir, output_dir, replies.ATTRIBUTE, "road_attributes")


def way_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current map ways that have a speed limit tag. All tags and vertices are written but not returned."""
    return _ingest(
        spark, data_dir, output_dir, replies.WAY_WITH_TAGS, "ways", current_ways
    ).drop("vertices", "tags")


def incident_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per incident report. Vertices and GeoJSON geometry are written but not returned."""
    incidents_df = _ingest(
        spark,
        data_dir,
        output_dir,
        replies.INCIDENT_WITH_GEOJSON,
        "incidents",
        listed_incidents,
    )
    return incidents_df.drop("vertices", "geojson")


def daily_weather_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily weather values and their units for each location and date with a usable reply."""
    return _ingest(spark, data_dir, output_dir, replies.WEATHER, "daily_weather")


def reply_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct replies by service, received date and outcome."""
    group_keys = ["service", "received_date", "outcome"]
    outcome_dfs = [
        replies.add_delivery_outcome(
            read_table(spark, data_dir, service.table)
        ).selectExpr(
            f"{sql.text(service.name)} AS service",
            "date(received_ts) AS received_date",
            "outcome",
            "reply_id",
        )
        for service in replies.SERVICES
    ]
    return aggregate(
        reduce(DataFrame.unionByName, outcome_dfs),
        group_keys,
        deliveries="count(*)",
        replies="count(DISTINCT reply_id)",
    )


def rejected_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct replies rejected by each service's decoder, with the reason, for payload inspection."""
    rejected_dfs = (
        replies.rejected(replies.read_decoded(spark, data_dir, service), service)
        for service in replies.SERVICES
    )
    return reduce(DataFrame.unionByName, rejected_dfs).distinct()


def flow_retry_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spacing_km: float = POINT_SPACING_KM,
) -> DataFrame:
    """Write the sample points of polled roads that still lack a speed reading, so that collection can resume."""
    request_key = replies.FLOW.request
    attempts_df = materialize(
        summarize_attempts(
            replies.read_decoded(spark, data_dir, replies.FLOW), request_key
        )
    )
    points_df = sample_points(read_table(spark, data_dir, "roads"), spacing_km)
    expected_df = (
        attempts_df.select(*ROAD_RUN_KEY)
        .distinct()
        .join(points_df, "road_id")
        .select(*request_key, "lat", "lon")
    )
    return OutputDirectory(spark, output_dir).write(
        "flow_worklist", find_unresolved_requests(expected_df, attempts_df, request_key)
    )
