"""Incrementally update a history stored only as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.operators.history import CSV_NAMES, upsert_records_into_csv_history
from streetflux.operators.incidents import INCIDENT_RADIUS_KM
from streetflux.operators.roads import POINT_SPACING_KM
from streetflux.operators.segments import ROAD_RUN_KEY, SNAPSHOT_SCHEMA
from streetflux.plans import inputs
from streetflux.plans.collection import collect_records
from streetflux.session import materialize
from streetflux.sources import csv_tables, filesystem
from streetflux.sources.csv_records import RECORD_KEY, no_records
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table, table_path

_LAYOUT = csv_tables.TRAFFIC_LAYOUT | {
    "congestion_index": csv_tables.NUMBER,
    "cross_time": csv_tables.NUMBER,
    "los": csv_tables.TEXT,
    "day_of_week": csv_tables.WEEKDAY,
}
_HEADERS = {
    name: (name, CSV_NAMES.get(name, name)) for name in _LAYOUT
} | csv_tables.TRAFFIC_HEADERS
_RECORD_COLUMNS = sql.column_names(SNAPSHOT_SCHEMA)


def _parse_history_records(records_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return typed history records, with columns outside the layout kept verbatim, and those columns' names."""
    known_headers = {header for headers in _HEADERS.values() for header in headers}
    extra_cols = [
        name
        for name in csv_tables.header_names(records_df)
        if name not in known_headers
    ]
    extra_headers = {f"further_{i}": (name,) for i, name in enumerate(extra_cols)}
    layout = _LAYOUT | dict.fromkeys(extra_headers, csv_tables.VERBATIM)
    return (
        materialize(
            csv_tables.typed_records(records_df, layout, _HEADERS | extra_headers)
        ),
        extra_cols,
    )


def _to_csv_layout(history_df: DataFrame, extra_cols: list[str]) -> DataFrame:
    base_cols = [name for name in _RECORD_COLUMNS if name not in ROAD_RUN_KEY]
    header = csv_tables.distinct_names(
        [*(CSV_NAMES.get(name, name) for name in base_cols), *extra_cols]
    )
    return history_df.select(
        *base_cols, *(f"further_{i}" for i in range(len(extra_cols)))
    ).toDF(*header)


def history_csv_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_csv: str | None = None,
    spacing_km: float = POINT_SPACING_KM,
    incident_radius_km: float = INCIDENT_RADIUS_KM,
    csv_name: str = "continued_history_csv",
    byte_order_mark: bool = False,
) -> DataFrame:
    """Upsert newly collected road records into a CSV history and write it to the ``csv_name`` directory.

    The history is read from ``history_csv``, such as an earlier output or export, and defaults to the published traffic
    files. If none exist, a new history is created. Unknown columns are passed through unchanged, and existing records
    with unparseable cells are written as is to ``bad_history_records``. No history is written if there are no new
    records. The output can safely overwrite the input files, which are replaced only after the write completes.
    """
    output = OutputDirectory(spark, output_dir)
    roads_df = read_table(spark, data_dir, "roads")
    output.finish_publishing()
    has_history = filesystem.exists(
        spark, history_csv or table_path(data_dir, "csv_files")
    )
    raw_df = materialize(
        inputs.load_csv_records(spark, data_dir, history_csv, "traffic")
        if has_history
        else no_records(spark)
    )
    (existing_df, extra_cols), new_df = run_concurrently(
        spark,
        lambda: _parse_history_records(raw_df),
        lambda: collect_records(
            spark, data_dir, roads_df, output, spacing_km, incident_radius_km
        ),
    )
    malformed_df = existing_df.filter("bad_cells > 0").select(*RECORD_KEY, "bad_cells")
    output.write("bad_history_records", raw_df.join(malformed_df, list(RECORD_KEY)))
    history_df = materialize(upsert_records_into_csv_history(existing_df, new_df))
    if not new_df.isEmpty():
        output.publish_csv(
            csv_name, _to_csv_layout(history_df, extra_cols), byte_order_mark
        )
    return history_df.select(*RECORD_KEY, *_RECORD_COLUMNS, "is_new")
