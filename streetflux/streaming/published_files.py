"""Load traffic CSV files as they are published."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.sources.csv_records import records_of_texts
from streetflux.sources.csv_tables import TRAFFIC_HEADERS, TRAFFIC_LAYOUT, typed_records
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import stream_table
from streetflux.streaming.runner import append_exactly_once


def stream_traffic_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate traffic files by ``file_id`` and append their typed records, regardless of CSV layout."""
    files = stream_table(spark, data_dir, "csv_files", files_per_batch).filter(
        "kind = 'traffic'"
    )
    raw_records = records_of_texts(
        files.select("file_id", "csv_text").dropDuplicates(["file_id"])
    )
    traffic_records = typed_records(raw_records, TRAFFIC_LAYOUT, TRAFFIC_HEADERS)
    return append_exactly_once(
        traffic_records, OutputDirectory(spark, output_dir), "traffic_records"
    )
