"""Scan, profile, load and preview published CSV files.

Files are read from the ``csv_files`` table, or from the filesystem when ``csv_path`` is given.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import sql
from streetflux.plans import inputs
from streetflux.session import materialize
from streetflux.sources.csv_records import (
    RECORD_KEY,
    cell_rows,
    read_records,
    records_of_texts,
)
from streetflux.sources.csv_tables import (
    CITY_WEATHER_LAYOUT,
    MAX_COLUMNS,
    TRAFFIC_HEADERS,
    TRAFFIC_LAYOUT,
    inferred_table,
    profile_columns,
    records_at,
    typed_records,
)
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table

PREVIEW_POSITIONS = {"traffic": (0, 1, 2, 3, 4, 49), "weather": (0, 1, 2, 3, 4)}


def csv_scan_strings(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Return every CSV cell as a string, with the column name from its own file's header."""
    return cell_rows(
        inputs.load_csv_records(spark, data_dir, csv_path).select(
            *RECORD_KEY, "header", "cells"
        )
    )


def csv_schema_profile(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Profile each file's shape and inferred column types to detect schema drift."""
    return profile_columns(inputs.load_csv_records(spark, data_dir, csv_path))


def csv_scan_typed(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    kind: str = "traffic",
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read all columns of one ``kind`` of file into one table, inferring numeric types where the cast is lossless."""
    return inferred_table(
        materialize(inputs.load_csv_records(spark, data_dir, csv_path, kind)),
        max_columns,
    )


def _load(output: OutputDirectory, name: str, typed_df: DataFrame) -> DataFrame:
    written_df = output.write(name, typed_df)
    output.write(f"{name}_bad_records", written_df.filter("bad_cells > 0"))
    return written_df


def traffic_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load traffic files of old and new layouts into one typed table and copy malformed records to a separate one."""
    raw_df = inputs.load_csv_records(spark, data_dir, csv_path, "traffic")
    return _load(
        OutputDirectory(spark, output_dir),
        "traffic",
        typed_records(raw_df, TRAFFIC_LAYOUT, TRAFFIC_HEADERS),
    )


def city_weather_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the daily city weather files into one typed table and copy malformed records to a separate one."""
    raw_df = inputs.load_csv_records(spark, data_dir, csv_path, "weather")
    return _load(
        OutputDirectory(spark, output_dir),
        "city_weather",
        typed_records(raw_df, CITY_WEATHER_LAYOUT),
    )


def _read_first_files(
    spark: SparkSession, data_dir: str, path: str | None, kind: str, count: int
) -> tuple[DataFrame, bool]:
    """Read only the first ``count`` files and return their records and whether more files may exist."""
    if path:
        records_df = read_records(spark, path, count)
        return (
            records_df,
            len(spark.read.text(path, recursiveFileLookup=True).inputFiles()) > count,
        )
    files_df = read_table(spark, data_dir, "csv_files").filter(
        f"kind = {sql.text(kind)}"
    )
    num_files, max_id = (
        files_df.select("file_id")
        .orderBy("file_id")
        .limit(count)
        .selectExpr("count(*)", "max(file_id)")
        .first()
    )
    return (
        records_of_texts(files_df.filter(files_df.file_id <= max_id)),
        num_files == count,
    )


def _read_first_records(
    spark: SparkSession, data_dir: str, path: str | None, kind: str, needed: int
) -> DataFrame:
    """Read at least the first ``needed`` records, if available. ``needed`` files suffice unless some are empty."""
    file_limit = needed
    while True:
        records_df, has_more = _read_first_files(
            spark, data_dir, path, kind, file_limit
        )
        if not has_more or records_df.count() >= needed:
            return records_df.selectExpr(
                f"{sql.text(kind)} AS kind", *RECORD_KEY, "header", "cells"
            )
        file_limit *= 4


def dataset_preview(
    spark: SparkSession,
    data_dir: str,
    traffic_path: str | None = None,
    weather_path: str | None = None,
    positions: Mapping[str, Sequence[int]] = PREVIEW_POSITIONS,
) -> DataFrame:
    """Return the cells of the rows at ``positions`` (default: the first five of each kind and the 50th traffic row)."""
    paths = {"traffic": traffic_path, "weather": weather_path}
    head_dfs = (
        _read_first_records(
            spark, data_dir, paths[kind], kind, max(positions[kind]) + 1
        )
        for kind in positions
    )
    preview_df = cell_rows(
        records_at(reduce(DataFrame.unionByName, head_dfs), positions)
    )
    return preview_df.select(
        "kind", "row_position", "file_id", "column_idx", "column_name", "cell"
    )
