"""Upsert streaming batches of readings into the history and latest segment state tables."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.operators.history import LOAD_ORDER, regrade, to_history_schema
from streetflux.plans.history import history_table
from streetflux.sources.output import OutputDirectory
from streetflux.sources.stored_table import DEFAULT_BUCKETS, Rule, StoredTable, by_hash
from streetflux.sources.tables import stream_table
from streetflux.sources.upkeep import Upkeep
from streetflux.streaming.runner import for_each_batch

_STATE_COLUMNS = [
    "segment_id",
    "row_id",
    "snapshot_ts",
    "current_speed",
    "congestion_index",
    "los",
    "incident_flag",
]


def stream_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    upkeep: Upkeep = Upkeep(),
) -> DataFrame:
    """Upsert incoming batches into the history. Batch boundaries, order and replays do not affect the result."""
    output = OutputDirectory(spark, output_dir)
    table = history_table(output, upkeep=upkeep)
    readings = to_history_schema(
        stream_table(spark, data_dir, "traffic_batches", files_per_batch)
    )
    for_each_batch(readings, output, "history", table.upsert)
    return table.read()


def stream_latest_segment_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain the latest speed and grade per segment. Late-arriving readings never overwrite newer ones."""
    output = OutputDirectory(spark, output_dir)
    traffic_stream = stream_table(spark, data_dir, "traffic_batches", files_per_batch)
    readings = regrade(traffic_stream.filter("segment_id IS NOT NULL")).select(
        *_STATE_COLUMNS, "batch_seq", "road_id"
    )
    merge_rule = Rule(["segment_id"], ["snapshot_ts", *LOAD_ORDER])
    partitioning = by_hash("segment_id", buckets=buckets)
    table = StoredTable(
        spark, output.path("segment_state"), readings.schema, merge_rule, partitioning
    )
    for_each_batch(readings, output, "segment_state", table.upsert)
    return table.read().select(*_STATE_COLUMNS)
