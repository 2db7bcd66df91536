"""Merge, export, audit and regrade batch loads of road readings."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.operators.history import (
    HISTORY_SCHEMA,
    LOAD_ORDER,
    READING_KEY,
    reconcile_counts_by_date,
    audit_loads,
    format_for_csv,
    merge_loads,
    find_shared_segment_ids,
    to_history_schema,
    with_volume,
)
from streetflux.plans import inputs
from streetflux.sources.filesystem import require_path
from streetflux.sources.loads import LoadFiles
from streetflux.sources.output import OutputDirectory
from streetflux.sources.stored_table import Rule, StoredTable
from streetflux.sources.tables import read_table, table_path
from streetflux.sources.upkeep import Upkeep

_READING_COLUMNS = [
    "row_id",
    "segment_id",
    "snapshot_ts",
    "current_speed",
    "free_flow_speed",
]
_RECEIPT_SCHEMA = "row_id BIGINT, batch_seq BIGINT, snapshot_ts TIMESTAMP_NTZ"
_EXPORT_COLUMNS = """row_id segment_id name name_vn lat lon lane_count frc current_speed free_flow_speed jam_factor
    speed_limit incident_flag time_stamp""".split()


def history_table(
    output: OutputDirectory, history_dir: str | None = None, upkeep: Upkeep = Upkeep()
) -> StoredTable:
    """Return the history table shared by all merge jobs, in ``history_dir`` or, by default, the output directory."""
    path = history_dir or output.path("history")
    return StoredTable(
        output.spark, path, HISTORY_SCHEMA, Rule(READING_KEY, LOAD_ORDER), upkeep=upkeep
    )


def history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upkeep: Upkeep = Upkeep(),
) -> DataFrame:
    """Upsert unprocessed load files into the history table, creating it if needed, and return the full table.

    Cost scales with the new files, not the size of the history. Replaying a load is a no-op.
    """
    table = history_table(OutputDirectory(spark, output_dir), upkeep=upkeep)
    with LoadFiles(
        table, require_path(spark, table_path(data_dir, "traffic_batches"))
    ).folding() as loads_df:
        table.upsert(to_history_schema(loads_df))
    return table.read()


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads_path: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Upsert new load files, compact the history to drop superseded readings, and reconcile row counts by date.

    Loads are read from ``loads_path``, which defaults to ``traffic_batches``. Only changed dates are rewritten.
    Reconciliation uses the history files and a per-row audit log, so loads never need to be reread.
    """
    table = history_table(OutputDirectory(spark, output_dir), history_dir)
    audit_log = StoredTable(
        spark, f"{table.path}/receipts", _RECEIPT_SCHEMA, Rule(["row_id"])
    )
    with LoadFiles(
        audit_log,
        require_path(spark, loads_path or table_path(data_dir, "traffic_batches")),
    ).folding() as loads_df:
        run_concurrently(
            spark,
            lambda: table.upsert(to_history_schema(loads_df)),
            lambda: audit_log.upsert(loads_df),
        )
    table.compact()
    # Only new audit records are written, so the audit log files contain no duplicates.
    return reconcile_counts_by_date(audit_log.stored_rows(), table.stored_rows())


def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_name: str = "history_csv",
    byte_order_mark: bool = False,
) -> DataFrame:
    """Export the merged history, unless empty, as CSV to the ``csv_name`` directory and return the exported rows."""
    loads_df = read_table(spark, data_dir, "traffic_batches")
    export_df = format_for_csv(merge_loads(loads_df).select(*_EXPORT_COLUMNS))
    if loads_df.isEmpty():
        return export_df.toDF(*_EXPORT_COLUMNS)
    output = OutputDirectory(spark, output_dir)
    output.publish_csv(csv_name, export_df, byte_order_mark)
    return output.read_csv([csv_name], export_df.schema).toDF(*_EXPORT_COLUMNS)


def history_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load's rows by merge outcome: repeated, collapsed, inserted or updated."""
    return audit_loads(read_table(spark, data_dir, "traffic_batches"))


def history_regrade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write congestion index, crossing time, level of service and weekday for the whole merged history."""
    graded_df = inputs.load_graded_history(spark, data_dir)
    return OutputDirectory(spark, output_dir).write(
        "graded_history",
        graded_df.select(
            *_READING_COLUMNS, "congestion_index", "cross_time", "los", "day_of_week"
        ),
    )


def traffic_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicles per hour for each graded reading from its lane count and free-flow speed."""
    graded_df = inputs.load_graded_history(spark, data_dir, "lane_count")
    return with_volume(graded_df).select(
        *_READING_COLUMNS, "lane_count", "traffic_volume"
    )


def segment_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment ids shared by multiple roads and count the readings the merge drops as a result."""
    return find_shared_segment_ids(read_table(spark, data_dir, "traffic_batches"))
