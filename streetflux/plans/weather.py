"""Enrich traffic rows, traffic files and the traffic history with daily weather."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.functions.weather import WEATHER_KEY, weather_description
from streetflux.operators import weather
from streetflux.operators.frames import aggregate, cached, lookup_join
from streetflux.operators.history import CSV_NAMES
from streetflux.operators.retries import summarize_attempts, find_unresolved_requests
from streetflux.operators.weather import ENRICHED_COLUMNS
from streetflux.plans import inputs
from streetflux.plans.inputs import DEFAULT_RUN_DATE
from streetflux.session import materialize
from streetflux.sources.csv_files import output_folder, output_name, write_records
from streetflux.sources.csv_records import (
    RECORD_KEY,
    cells_by_name,
    read_files,
    records_of_texts,
)
from streetflux.sources.output import RECORDS_PER_CSV_FILE, OutputDirectory
from streetflux.sources.replies import WEATHER, read_decoded
from streetflux.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error below 1% using at most 16 kB per date.
_SKETCH_BITS = 14
_ENRICHED_FILES_DIR = "enriched_files"


def resolve_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each traffic row's coordinates from its alias columns, and write out the rows that have none."""
    traffic_df = inputs.traffic_rows(spark, data_dir)
    OutputDirectory(spark, output_dir).write(
        "unlocated_rows", weather.unlocated(traffic_df)
    )
    return weather.with_position(traffic_df).selectExpr(
        "row_id",
        "located",
        "found_lat AS lat",
        "found_lon AS lon",
        "lat_source",
        "lon_source",
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each traffic row's compact, hand-edited timestamp as local time."""
    return weather.with_parsed_time(inputs.traffic_rows(spark, data_dir)).select(
        "row_id", "parsed_ts", "stamp_order"
    )


def distinct_weather_keys(
    spark: SparkSession, data_dir: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the distinct weather lookup keys (coordinates and date) required by the traffic rows."""
    return weather.get_required_lookups(inputs.traffic_rows(spark, data_dir), run_date)


def approx_weather_key_count(
    spark: SparkSession, data_dir: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the number of distinct lookup keys per date, shuffling one HLL sketch per date instead of the keys."""
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(latitude_lookup, longitude_lookup), {_SKETCH_BITS})"
    )
    keyed_df = weather.with_lookup_key(inputs.traffic_rows(spark, data_dir), run_date)
    return aggregate(
        keyed_df,
        ["weather_date"],
        row_count="count(*)",
        lookups_estimate=f"hll_sketch_estimate({sketch_expr})",
    )


def weather_retry_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the lookups that were never attempted or always failed, so enrichment resumes without duplicate requests."""
    required_df = distinct_weather_keys(spark, data_dir, run_date).drop("undated_rows")
    attempts_df = summarize_attempts(
        read_decoded(spark, data_dir, WEATHER), WEATHER_KEY
    )
    return OutputDirectory(spark, output_dir).write(
        "weather_worklist",
        find_unresolved_requests(required_df, attempts_df, WEATHER_KEY),
    )


def weather_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's weather with the Vietnamese description of its WMO code."""
    return inputs.load_latest_replies(
        spark, data_dir, WEATHER, "weathercode"
    ).selectExpr(
        *WEATHER_KEY,
        "weathercode",
        f"{weather_description('weathercode')} AS weather_description",
    )


def weather_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    traffic_path: str | None = None,
    csv_name: str = "enriched_csv",
    byte_order_mark: bool = False,
) -> DataFrame:
    """Join daily weather to every traffic row with coordinates and export the non-empty columns as CSV.

    Reads ``traffic_rows``, or the table at ``traffic_path`` if given. The export is written to the ``csv_name``
    directory, and rows without coordinates to ``unlocated_rows``. The returned DataFrame keeps all columns.
    """
    output = OutputDirectory(spark, output_dir)
    traffic_df = inputs.traffic_rows(spark, data_dir, traffic_path)
    enriched_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            weather.enrich(
                traffic_df,
                inputs.load_latest_replies(spark, data_dir, WEATHER),
                run_date,
                ["row_id"],
            )
        ),
        lambda: output.write("unlocated_rows", weather.unlocated(traffic_df)),
    )
    non_empty_columns = (
        weather.find_non_empty_columns(enriched_df, ENRICHED_COLUMNS).first().kept
    )
    if non_empty_columns:
        output.publish_csv(
            csv_name,
            enriched_df.select(*non_empty_columns).withColumnsRenamed(CSV_NAMES),
            byte_order_mark,
        )
    return enriched_df


def _to_traffic_rows(records_df: DataFrame) -> DataFrame:
    """Map CSV records from the traffic files to the traffic row columns."""
    columns = (
        "name",
        "segment_id",
        "time_stamp",
        *weather.POSITION_COLUMNS,
        weather.NOTED_COLUMN,
    )
    return cells_by_name(
        records_df, {name: [CSV_NAMES.get(name, name)] for name in columns}
    )


def _to_pruned_csv_records(enriched_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Convert enriched rows to output CSV records, dropping each file's empty columns."""
    names_expr = sql.array(map(sql.text, ENRICHED_COLUMNS))
    headers_expr = sql.array(
        sql.text(CSV_NAMES.get(name, name)) for name in ENRICHED_COLUMNS
    )
    layouts_df = (
        weather.find_non_empty_columns(enriched_df, ENRICHED_COLUMNS, ["file_id"])
        .selectExpr(
            "file_id",
            f"transform(kept, name -> int(array_position({names_expr}, name)) - 1) AS places",
        )
        .selectExpr("*", f"transform(places, place -> {headers_expr}[place]) AS header")
        .join(files_df.select("file_id", "name"), "file_id")
    )
    string_values_df = enriched_df.selectExpr(
        *RECORD_KEY,
        sql.array(f"string({name})" for name in ENRICHED_COLUMNS) + " AS texts",
    )
    return lookup_join(string_values_df, layouts_df, ["file_id"], "inner").selectExpr(
        "name",
        "record_no",
        "header",
        "transform(places, place -> texts[place]) AS cells",
    )


def _read_traffic_files(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return ``(file_id, file_name, name)`` per traffic file, where ``name`` is the output name, and the records."""
    if csv_path:
        files_df, records_df = read_files(spark, csv_path)
        # Hash the path for a stable name: an on-disk file's ID is its rank, which depends on the other files.
        base_name_expr = (
            "url_decode(replace(split_part(file_name, '/', -1), '+', '%2B'))"
        )
        name_expr = output_name("left(md5(file_name), 16)", base_name_expr)
    else:
        files_df = read_table(spark, data_dir, "csv_files").filter("kind = 'traffic'")
        name_expr = output_name("file_id", "file_name")
        records_df = records_of_texts(files_df)
    return (
        files_df.selectExpr("file_id", "file_name", f"{name_expr} AS name"),
        records_df,
    )


def _enrich_files(
    data_dir: str,
    output: OutputDirectory,
    run_date: datetime.date,
    csv_path: str | None,
    byte_order_mark: bool,
) -> tuple[DataFrame, DataFrame]:
    """Write one output per traffic file plus the skipped records; return the enriched rows and the manifest."""
    spark = output.spark
    files_df, records_df = _read_traffic_files(spark, data_dir, csv_path)
    with cached(_to_traffic_rows(records_df)) as traffic_df:
        enriched_df = materialize(
            weather.enrich(
                traffic_df,
                inputs.load_latest_replies(spark, data_dir, WEATHER),
                run_date,
                RECORD_KEY,
            )
        )
        skipped_df = output.write("unlocated_records", weather.unlocated(traffic_df))
    written_counts_df = aggregate(
        enriched_df,
        ["file_id"],
        written_rows="count(*)",
        failed_rows="count(weather_fetch_failed)",
    )
    total_rows, max_records_per_output = enriched_df.selectExpr(
        "count(*)", "max(record_no) + 1"
    ).first()
    if total_rows:
        num_tasks = max(
            spark.sparkContext.defaultParallelism, total_rows // RECORDS_PER_CSV_FILE
        )
        output_records_df = _to_pruned_csv_records(enriched_df, files_df)
        output.replace(
            _ENRICHED_FILES_DIR,
            lambda path: write_records(
                output_records_df,
                path,
                num_tasks,
                max_records_per_output,
                byte_order_mark=byte_order_mark,
            ),
        )
    counts_df = written_counts_df.join(
        aggregate(skipped_df, ["file_id"], skipped_rows="count(*)"), "file_id", "full"
    )
    manifest_df = (
        files_df.join(counts_df, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            "file_name",
            f"if(written_rows > 0, concat('{_ENRICHED_FILES_DIR}/', {output_folder('name')}), NULL) AS output_name",
            "written_rows + skipped_rows AS record_count",
            "written_rows",
            "skipped_rows",
            "failed_rows",
        )
    )
    return enriched_df, manifest_df


def weather_file_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    csv_path: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Enrich traffic CSV files with any schema, writing one CSV per input file with its empty columns dropped.

    Each output is a directory under ``enriched_files`` named after its input. Records without coordinates are
    written to ``unlocated_records``. The returned DataFrame keeps all columns.
    """
    return _enrich_files(
        data_dir,
        OutputDirectory(spark, output_dir),
        run_date,
        csv_path,
        byte_order_mark,
    )[0]


def weather_output_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    csv_path: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Enrich the traffic files and write a manifest of each file's output and written, skipped and failed row counts.

    An output name depends only on its own input, so it is stable when other files are added or removed.
    """
    output = OutputDirectory(spark, output_dir)
    return output.write(
        "output_manifest",
        _enrich_files(data_dir, output, run_date, csv_path, byte_order_mark)[1],
    )


def prune_empty_columns(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    csv_path: str | None = None,
) -> DataFrame:
    """Return the non-empty enriched columns to write for each traffic file."""
    traffic_df = _to_traffic_rows(
        inputs.load_csv_records(spark, data_dir, csv_path, "traffic")
    )
    enriched_df = weather.enrich(
        traffic_df,
        inputs.load_latest_replies(spark, data_dir, WEATHER),
        run_date,
        RECORD_KEY,
    )
    return weather.find_non_empty_columns(
        enriched_df, ENRICHED_COLUMNS, ["file_id"]
    ).selectExpr(
        "file_id",
        "row_count",
        "size(kept) AS column_count",
        "array_join(kept, ',') AS kept_columns",
    )


def traffic_weather_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide analysis table: the traffic history and its derived measures, joined with daily weather.

    Readings without coordinates are written to ``unlocated_readings``.
    """
    output = OutputDirectory(spark, output_dir)
    history_df = materialize(inputs.load_history_with_measures(spark, data_dir))
    traffic_weather_df, _ = run_concurrently(
        spark,
        lambda: output.write(
            "traffic_weather",
            weather.enrich_with_weather(
                history_df, inputs.load_weather_measures(spark, data_dir)
            ),
        ),
        lambda: output.write(
            "unlocated_readings", history_df.filter(f"NOT {weather.HAS_POSITION}")
        ),
    )
    return traffic_weather_df
