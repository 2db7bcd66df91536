"""Enrich streaming traffic rows with weather data and queue the lookups they need."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from streetflux.concurrency import run_concurrently
from streetflux.functions.weather import WEATHER_KEY
from streetflux.operators import weather
from streetflux.operators.frames import repartition_small_input
from streetflux.plans import inputs
from streetflux.plans.inputs import DEFAULT_RUN_DATE
from streetflux.session import materialize
from streetflux.sources.ledger import Ledger
from streetflux.sources.output import OutputDirectory
from streetflux.sources.replies import WEATHER, read_decoded, filter_usable_replies
from streetflux.sources.tables import stream_table
from streetflux.streaming.runner import append_exactly_once, for_each_batch


def stream_weather_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append incoming traffic rows enriched with daily weather. Rows without coordinates go to ``skipped_rows``."""
    output = OutputDirectory(spark, output_dir)
    rows = repartition_small_input(
        stream_table(spark, data_dir, "traffic_rows", files_per_batch), "row_id"
    )

    def enrich() -> DataFrame:
        # Force a sort-merge join: Spark decides to broadcast by file size, but decoded weather is many times larger.
        daily_weather = materialize(
            inputs.load_latest_replies(spark, data_dir, WEATHER)
        ).hint("merge")
        return append_exactly_once(
            weather.enrich(rows, daily_weather, run_date, ["row_id"]),
            output,
            "enriched_rows",
        )

    enriched, _ = run_concurrently(
        spark,
        enrich,
        lambda: append_exactly_once(weather.unlocated(rows), output, "skipped_rows"),
    )
    return enriched


def stream_weather_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Queue each weather lookup that has no usable reply exactly once.

    The queue doubles as deduplication state: a micro-batch appends only keys not yet queued, so replays are idempotent.
    """
    output = OutputDirectory(spark, output_dir)
    queue = Ledger(
        spark,
        output.path("weather_requests"),
        WEATHER_KEY,
        partitioning="unix_date(weather_date)",
    )
    fetched_keys = materialize(
        filter_usable_replies(read_decoded(spark, data_dir, WEATHER))
        .select(*WEATHER_KEY)
        .distinct()
    )

    def enqueue(rows: DataFrame) -> None:
        required_keys = (
            weather.with_lookup_key(rows, run_date).select(*WEATHER_KEY).distinct()
        )
        missing_keys = materialize(
            required_keys.join(fetched_keys, required_keys.columns, "left_anti")
        )
        if (scan_scope := queue.reach_of(missing_keys)).partitions:
            queue.append(
                missing_keys.join(
                    queue.read(fetched_keys.schema, scan_scope),
                    required_keys.columns,
                    "left_anti",
                )
            )

    traffic_stream = repartition_small_input(
        stream_table(spark, data_dir, "traffic_rows", files_per_batch), "row_id"
    )
    for_each_batch(traffic_stream, output, "weather_requests", enqueue)
    return queue.read(fetched_keys.schema)
