"""General-purpose DataFrame operations designed to handle skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from streetflux.functions import sql
from streetflux.session import materialize
from streetflux.sources import filesystem

_MAX_FUSED_COLUMNS = 6
# Inputs smaller than this per core have too few row groups to keep all cores busy.
_BYTES_PER_CORE = 32 * 2**20


def aggregate(frame: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return frame.groupBy(*map(expr, keys)).agg(*map(expr, sql.aliased(columns)))


def with_columns_no_pushdown(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that later filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It cannot do that with the output of a generator.
    """
    row_expr = f"array({sql.struct(columns)})"
    if len(columns) > _MAX_FUSED_COLUMNS:
        # Whole-stage codegen would produce a method too large for the JVM to compile. A lambda opts out of it.
        row_expr = f"transform({row_expr}, _row -> _row)"
    return frame.selectExpr("*", f"inline({row_expr})")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, avoiding the Python workers that ``createDataFrame`` starts."""
    rows_expr = f"cast({sql.literal(list(rows))} AS ARRAY<STRUCT<{schema}>>)"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rows_expr})")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that unions and joins with it are optimized away."""
    null_columns = {
        field.name: f"cast(NULL AS {field.dataType.simpleString()})" for field in schema
    }
    return spark.range(1).selectExpr(*sql.aliased(null_columns)).limit(0)


def repartition_small_input(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files, or a stream's micro-batches, across all cores before CPU-heavy work."""
    spark = frame.sparkSession
    files = [] if frame.isStreaming else frame.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 0 < 2 * len(files) <= cores
    is_small = (
        has_few_files
        and sum(filesystem.size(spark, unquote(file)) for file in files)
        < cores * _BYTES_PER_CORE
    )
    return frame.repartition(cores, key) if frame.isStreaming or is_small else frame


def deduplicate_by_max(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row that sorts last by ``order_by`` for each key. Each task shuffles only one row per key."""
    value_cols = ", ".join(
        sql.quoted(name) for name in frame.columns if name not in keys
    )
    deduplicated_df = aggregate(
        frame,
        keys,
        _winner=f"max_by(struct({value_cols}), struct({', '.join(order_by)}))",
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*frame.columns)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a many-to-one lookup join whose skewed partitions adaptive query execution can split.

    Spark skips skew join optimization if either side, or the next operator, relies on partitioning by the join keys,
    as happens right after an aggregate. Joining on a struct of the keys prevents that. NULL keys match.
    """
    key_expr = sql.struct({key: sql.quoted(key) for key in join_keys})
    values = (sql.quoted(name) for name in lookup_df.columns if name not in join_keys)
    keyed_df = lookup_df.selectExpr(f"{key_expr} AS _lookup_key", *values)
    on = expr(f"{key_expr} = _lookup_key")
    if how != "inner":
        return fact_df.join(keyed_df, on, how).drop("_lookup_key")
    # Use a filtered left join: in an inner join, Spark may broadcast the fact table based on its compressed file size.
    joined_df = with_columns_no_pushdown(
        fact_df.join(keyed_df, on, "left"), _matched="_lookup_key IS NOT NULL"
    )
    return joined_df.filter("_matched").drop("_lookup_key", "_matched")


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return frame.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def with_running_total(
    frame: DataFrame, order_by: Sequence[str], amount: str, output_col: str
) -> DataFrame:
    """Add a global running total of the integer expression ``amount`` without a single-partition window.

    Rows are range-partitioned by ``order_by``, which must be unique. Each partition is summed separately and then
    offset by the total of the preceding partitions.
    """
    ranged_df = materialize(
        frame.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    totals = dict(aggregate(ranged_df, ["_range"], total=f"sum({amount})").collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offsets_expr = sql.array(f"{offset}L" for offset in offsets)
    local_sum = f"sum({amount}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return ranged_df.selectExpr(
        "*", f"{offsets_expr}[_range] + {local_sum} AS {output_col}"
    ).drop("_range")


def with_row_index(
    frame: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must be unique."""
    return with_running_total(frame, order_by, "1", output_col).withColumn(
        output_col, expr(f"{output_col} - 1")
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
