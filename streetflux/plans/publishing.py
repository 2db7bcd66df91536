"""Publish the traffic and weather history as daily CSV files for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.operators.history import format_for_csv
from streetflux.operators.weather import HAS_POSITION, enrich_with_weather
from streetflux.plans import inputs
from streetflux.session import materialize
from streetflux.sources.output import OutputDirectory

_LEADING = ["row_id", "segment_id", "name", "name_vn", "time_stamp"]
_DAY = "lpad(string(year(snapshot_ts) * 10000 + month(snapshot_ts) * 100 + day(snapshot_ts)), 8, '0')"


def daily_dataset_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "daily/data_",
    byte_order_mark: bool = True,
) -> DataFrame:
    """Write graded readings with names and weather as date-partitioned CSV, and return the written rows.

    Each date is written to ``<prefix><yyyyMMdd>`` under the output directory, in files within the spreadsheet row
    limit. Spreadsheets need the byte order mark to display Vietnamese names correctly. Only the dates being written are
    overwritten; other files are left untouched. Readings without coordinates go to ``unlocated_readings``. NULL, NaN
    and empty strings are all read back as NULL. Nothing is written if there are no readings.
    """
    output = OutputDirectory(spark, output_dir)
    graded_df = materialize(
        inputs.load_history_with_measures(spark, data_dir, "name", "name_vn")
    )
    enriched_df = enrich_with_weather(
        graded_df, inputs.load_weather_measures(spark, data_dir), *_LEADING[2:]
    )
    columns = [*_LEADING, *enriched_df.drop(*_LEADING, "snapshot_ts").columns]
    export_df = format_for_csv(enriched_df.selectExpr(*columns, f"{_DAY} AS day"))

    def publish() -> list[str]:
        is_empty = graded_df.filter(HAS_POSITION).isEmpty()
        return (
            []
            if is_empty
            else output.publish_csv_by(prefix, "day", export_df, byte_order_mark)
        )

    partition_dirs = []
    unlocated_df = graded_df.filter(f"NOT {HAS_POSITION}")
    if not graded_df.isEmpty():
        partition_dirs, _ = run_concurrently(
            spark, publish, lambda: output.write("unlocated_readings", unlocated_df)
        )
    written_df = output.read_csv(
        partition_dirs, export_df.drop("day").schema, with_file=True
    ).toDF(*columns, "file")
    day_expr = "right(split_part(file, '/', -2), 8)"
    return written_df.selectExpr(
        f"make_date(int({day_expr}) DIV 10000, int({day_expr}) DIV 100 % 100, int({day_expr}) % 100) AS data_date",
        f"concat({sql.text(prefix)}, {day_expr}, '/', split_part(file, '/', -1)) AS file_path",
        *columns,
    )
