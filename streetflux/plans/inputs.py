"""Shared loaders for decoded and merged views of the input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import sql
from streetflux.functions.weather import WEATHER_MEASURES
from streetflux.operators.frames import repartition_small_input
from streetflux.operators.history import (
    LOAD_ORDER,
    deduplicate_readings,
    regrade,
    to_history_schema,
)
from streetflux.operators.incidents import listed_incidents
from streetflux.operators.kmeans import FitConfig
from streetflux.operators.scores import SamplingConfig
from streetflux.operators.study import Study
from streetflux.operators.ways import current_ways
from streetflux.operators.weather import enrich_with_weather
from streetflux.session import materialize
from streetflux.sources.csv_records import read_records, records_of_texts
from streetflux.sources.replies import (
    INCIDENT,
    WAY,
    WEATHER,
    ServiceSpec,
    get_latest_usable_replies,
    read_decoded,
    filter_usable_replies,
)
from streetflux.sources.tables import read_with_table_schema, read_table, table_path

# Fallback date for traffic rows without a valid timestamp. It is fixed so that reruns are deterministic.
DEFAULT_RUN_DATE = datetime.date(2025, 11, 14)


def load_latest_replies(
    spark: SparkSession, data_dir: str, service: ServiceSpec, *value_cols: str
) -> DataFrame:
    """Load the latest usable reply per request. Pass ``value_cols`` to prune the other values before the shuffle."""
    unused_cols = [
        name for name in service.values if value_cols and name not in value_cols
    ]
    return get_latest_usable_replies(
        read_decoded(spark, data_dir, service).drop(*unused_cols), service
    )


def load_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current map ways that have a speed limit tag."""
    return current_ways(filter_usable_replies(read_decoded(spark, data_dir, WAY)))


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per incident report."""
    return listed_incidents(
        filter_usable_replies(read_decoded(spark, data_dir, INCIDENT))
    )


def load_graded_history(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the deduplicated, graded history. Only keys, speeds and ``extra_cols`` are selected before deduplication."""
    columns = [
        *LOAD_ORDER,
        "snapshot_ts",
        "segment_id",
        "time_stamp",
        "current_speed",
        "free_flow_speed",
        *extra_cols,
    ]
    return regrade(
        deduplicate_readings(
            to_history_schema(read_table(spark, data_dir, "traffic_batches")).select(
                *columns
            )
        )
    )


def load_history_with_measures(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the graded history with coordinates, all measures and ``extra_cols``."""
    return load_graded_history(
        spark,
        data_dir,
        "lat",
        "lon",
        "frc",
        "lane_count",
        "jam_factor",
        "speed_limit",
        "incident_flag",
        *extra_cols,
    )


def load_weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather code and numeric measures for each location and date."""
    return load_latest_replies(
        spark, data_dir, WEATHER, "weathercode", *WEATHER_MEASURES
    )


def load_wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graded history enriched with daily weather."""
    return enrich_with_weather(
        load_history_with_measures(spark, data_dir),
        load_weather_measures(spark, data_dir),
    )


def load_study(
    spark: SparkSession,
    data_dir: str,
    fit_config: FitConfig = FitConfig(),
    sampling: SamplingConfig | None = None,
) -> Study:
    """Build a ``Study`` from the wide ``study_rows`` table."""
    return Study(read_table(spark, data_dir, "study_rows"), sampling, fit_config)


def load_history_study(
    spark: SparkSession,
    data_dir: str,
    fit_config: FitConfig,
    sampling: SamplingConfig | None = None,
) -> Study:
    """Build a ``Study`` from the full weather-enriched history."""
    return Study(materialize(load_wide_history(spark, data_dir)), sampling, fit_config)


def traffic_rows(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the manually edited traffic spreadsheet rows from ``path`` or, by default, the ``traffic_rows`` table."""
    return repartition_small_input(
        read_with_table_schema(
            spark, path or table_path(data_dir, "traffic_rows"), "traffic_rows"
        ),
        "row_id",
    )


def load_csv_records(
    spark: SparkSession, data_dir: str, csv_path: str | None, kind: str | None = None
) -> DataFrame:
    """Load CSV records from ``csv_path`` if given, otherwise from the published files of one ``kind`` or all kinds."""
    if csv_path:
        return read_records(spark, csv_path)
    files_df = read_table(spark, data_dir, "csv_files")
    return records_of_texts(
        files_df.filter(f"kind = {sql.text(kind)}") if kind else files_df
    )
