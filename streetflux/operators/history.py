"""Build the traffic history, keeping the latest reading per segment and minute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from streetflux.functions import sql
from streetflux.functions.grading import traffic_volume
from streetflux.functions.stamps import format_timestamp
from streetflux.operators.frames import (
    aggregate,
    deduplicate_by_max,
    with_running_total,
)
from streetflux.operators.segments import (
    DEFAULTS,
    ROAD_RUN_KEY,
    SNAPSHOT_SCHEMA,
    with_grades,
)

HISTORY_SCHEMA = """row_id BIGINT, batch_seq BIGINT, snapshot_ts TIMESTAMP_NTZ, road_id BIGINT, segment_id STRING,
    time_stamp STRING, name STRING, name_vn STRING, lat DOUBLE, lon DOUBLE, frc STRING, lane_count DOUBLE,
    current_speed DOUBLE, free_flow_speed DOUBLE, jam_factor DOUBLE, speed_limit DOUBLE, incident_flag INT"""
# Schema for the union of loaded readings and collected records. Only loaded readings populate the last two columns.
COLLECTED_SCHEMA = f"{SNAPSHOT_SCHEMA}, is_new BOOLEAN, row_id BIGINT, batch_seq BIGINT"

LOAD_ORDER = ["batch_seq", "road_id", "row_id"]

# Readings with a null segment ID must never be merged with each other, so their key also includes the row ID.
READING_KEY = ["time_stamp", "segment_id", "if(segment_id IS NULL, row_id, NULL)"]
_DEDUP_KEY = ["segment_id", "time_stamp", "_alone"]

# Maps history column names to CSV export headers.
CSV_NAMES = {
    "segment_id": "segmentId",
    "road_type": "roadType",
    "lane_count": "laneCount",
    "current_speed": "currentSpeed",
    "free_flow_speed": "freeFlowSpeed",
    "jam_factor": "jamFactor",
    "congestion_index": "congestionIndex",
    "cross_time": "crossTime",
    "traffic_volume": "trafficVolume",
    "speed_limit": "speedLimit",
    "incident_flag": "incidentFlag",
    "los": "LOS",
    "time_stamp": "timeStamp",
    "day_of_week": "dayOfWeek",
}


def _with_dedup_key(readings: DataFrame, id_expr: str = "row_id") -> DataFrame:
    return readings.selectExpr(
        "*", f"if(segment_id IS NULL, {id_expr}, NULL) AS _alone"
    )


def to_history_schema(loads: DataFrame) -> DataFrame:
    """Project loaded readings onto ``HISTORY_SCHEMA``."""
    return loads.selectExpr(
        "*", f"{format_timestamp('snapshot_ts')} AS time_stamp"
    ).select(*sql.column_names(HISTORY_SCHEMA))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per segment and minute. Out-of-order or replayed loads give the same result."""
    return deduplicate_by_max(_with_dedup_key(readings), _DEDUP_KEY, LOAD_ORDER).drop(
        "_alone"
    )


def merge_loads(loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into a deduplicated history."""
    return deduplicate_readings(to_history_schema(loads))


def union_loads_and_records(loads: DataFrame, records: DataFrame) -> DataFrame:
    """Union loaded readings and collected records by column name into ``COLLECTED_SCHEMA``."""
    existing = to_history_schema(loads).selectExpr("*", "false AS is_new")
    incoming = records.selectExpr("*", "true AS is_new")
    return incoming.unionByName(existing, allowMissingColumns=True).select(
        *sql.column_names(COLLECTED_SCHEMA)
    )


def upsert_records_into_loads(combined: DataFrame) -> DataFrame:
    """Deduplicate the output of ``union_loads_and_records`` by segment and minute, preferring collected records.

    Rows are range-partitioned by time, so each output partition spans only a few days.
    """
    keyed = _with_dedup_key(combined, "struct(row_id, snapshot_ts, road_id)")
    keyed = keyed.repartitionByRange("time_stamp", "segment_id", "_alone")
    return deduplicate_by_max(
        keyed, _DEDUP_KEY, ["is_new", "if(is_new, snapshot_ts, NULL)", *LOAD_ORDER]
    ).drop("_alone")


def upsert_records_into_csv_history(
    existing: DataFrame, records: DataFrame
) -> DataFrame:
    """Upsert collected records into the typed rows of the history files, keyed by segment and minute.

    Collected records take precedence over existing rows. Among existing rows, the last row of the last file is kept.
    Rows with a null segment ID or timestamp are all retained.
    """
    existing = existing.selectExpr(
        "*", f"{format_timestamp('snapshot_ts')} AS time_stamp", "false AS is_new"
    )
    combined = records.selectExpr("*", "true AS is_new").unionByName(
        existing, allowMissingColumns=True
    )
    order_cols = ["is_new", "file_id", "record_no", *ROAD_RUN_KEY]
    fallback_key = f"if(segment_id IS NULL OR time_stamp IS NULL, struct({', '.join(order_cols)}), NULL) AS _alone"
    return deduplicate_by_max(
        combined.selectExpr("*", fallback_key), _DEDUP_KEY, order_cols
    ).drop("_alone")


def regrade(readings: DataFrame) -> DataFrame:
    """Filter to readings with a finite speed and recompute their grades and ``day_of_week`` (Monday is 0)."""
    ungraded = readings.drop("congestion_index", "cross_time", "los", "day_of_week")
    valid_readings = ungraded.filter(
        f"{sql.finite_or_null('current_speed')} IS NOT NULL"
    ).withColumn(
        "free_flow_speed",
        expr(f"coalesce({sql.finite_or_null('free_flow_speed')}, current_speed)"),
    )
    return with_grades(valid_readings).selectExpr(
        "*", "weekday(snapshot_ts) AS day_of_week"
    )


def with_volume(graded: DataFrame) -> DataFrame:
    """Add the estimated ``traffic_volume``, filling in the default lane count where it is missing."""
    lane_count_expr = (
        f"coalesce({sql.finite_or_null('lane_count')}, {DEFAULTS['lane_count']})"
    )
    volume_expr = traffic_volume("current_speed", "free_flow_speed", "lane_count")
    return graded.withColumn("lane_count", expr(lane_count_expr)).withColumn(
        "traffic_volume", expr(volume_expr)
    )


def format_for_csv(history: DataFrame) -> DataFrame:
    """Rename history columns to their CSV headers and replace NaN with null."""
    columns = {
        CSV_NAMES.get(name, name): (
            f"nanvl({name}, NULL)" if sql_type == "double" else name
        )
        for name, sql_type in history.dtypes
    }
    return history.selectExpr(*sql.aliased(columns))


def audit_loads(loads: DataFrame) -> DataFrame:
    """Count each load's redelivered rows, rows superseded within the load, inserts and updates."""
    per_row = aggregate(
        _with_dedup_key(to_history_schema(loads)),
        [*_DEDUP_KEY, "batch_seq", "row_id"],
        deliveries="count(*)",
    )
    per_key = aggregate(
        per_row,
        [*_DEDUP_KEY, "batch_seq"],
        deliveries="sum(deliveries)",
        readings="count(*)",
    )
    # Each key now has one row per load, regardless of how many readings it had.
    flagged = per_key.selectExpr(
        "*",
        f"batch_seq = min(batch_seq) OVER (PARTITION BY {', '.join(_DEDUP_KEY)}) AS is_first",
    )
    per_load = aggregate(
        flagged,
        ["batch_seq"],
        delivered="sum(deliveries)",
        repeated="sum(deliveries - readings)",
        collapsed="sum(readings - 1)",
        inserted="count_if(is_first)",
        updated="count_if(NOT is_first)",
    )
    return with_running_total(per_load, ["batch_seq"], "inserted", "history_rows")


def reconcile_counts_by_date(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Count loads and received, stored and replaced rows per date. ``received`` must contain each row only once."""
    date_key = ["date(snapshot_ts) AS history_date"]
    per_load = aggregate(received, [*date_key, "batch_seq"], rows="count(*)")
    agg_exprs = {
        "loads": "count(*)",
        "last_batch_seq": "max(batch_seq)",
        "received_rows": "sum(rows)",
    }
    received_counts = aggregate(per_load, ["history_date"], **agg_exprs)
    stored_counts = aggregate(stored, date_key, stored_rows="count(*)")
    per_date = received_counts.join(stored_counts, "history_date", "left").fillna(
        {"stored_rows": 0}
    )
    return per_date.selectExpr("*", "received_rows - stored_rows AS replaced_rows")


def find_shared_segment_ids(loads: DataFrame) -> DataFrame:
    """Find segment IDs shared by multiple roads and count the readings that deduplication drops for each."""
    readings = aggregate(
        to_history_schema(loads).filter("segment_id IS NOT NULL"),
        ["segment_id", "time_stamp", "road_id"],
        from_name="bool_or(segment_id <=> md5(name))",
    )
    # One row per (segment, timestamp) with a null road_id, and one per (segment, road) with a null time_stamp.
    subtotals = readings.groupingSets(
        [["segment_id", "time_stamp"], ["segment_id", "road_id"]],
        "segment_id",
        "time_stamp",
        "road_id",
    ).agg(expr("count(*) AS members"), expr("bool_or(from_name) AS from_name"))
    per_segment = aggregate(
        subtotals,
        ["segment_id"],
        road_count="count(road_id)",
        first_road_id="min(road_id)",
        colliding_stamps="count_if(road_id IS NULL AND members > 1)",
        lost_readings="sum(if(road_id IS NULL, members - 1, 0))",
        from_name="bool_or(from_name)",
    )
    return per_segment.filter("road_count > 1")
