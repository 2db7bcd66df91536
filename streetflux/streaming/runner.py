"""Run streaming queries over all currently available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from streetflux.sources.output import OutputDirectory


def _run_to_completion(
    writer: DataStreamWriter, output: OutputDirectory, name: str
) -> None:
    query = (
        writer.option("checkpointLocation", output.path(f"{name}_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    output: OutputDirectory,
    name: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``process_batch`` on each new micro-batch. It must be idempotent, as a restart may replay a batch."""
    _run_to_completion(
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch)),
        output,
        name,
    )


def append_exactly_once(
    stream: DataFrame, output: OutputDirectory, name: str
) -> DataFrame:
    """Append a stream to the table ``name`` through Spark's exactly-once file sink, and return the table."""
    _run_to_completion(
        stream.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
    )
    return output.spark.read.schema(stream.schema).parquet(output.path(name))
