"""Helpers for building input tables and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetflux.sources.tables import SCHEMAS
from streetflux.statements import build_statement


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are NULL."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def corrupt_input_files(data_dir: Path, table_name: str) -> None:
    """Overwrite a table's existing files with zeros so that reads fail, preserving file sizes and timestamps."""
    for file in (data_dir / f"{table_name}.parquet").iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stop_at(monkeypatch, module, function: str, path_part: str) -> Iterator[None]:
    """Inject an ``InterruptedError`` into ``function`` and assert that the block raises it.

    The function must take ``(spark, path, ...)``. It fails only when ``path`` contains ``path_part``.
    """
    original = getattr(module, function)

    def fail_on_matching_path(spark, path, *args):
        if path_part in path:
            raise InterruptedError(path)
        return original(spark, path, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, function, fail_on_matching_path)
        yield


def read_input_table(data_dir: str, table_name: str) -> pa.Table:
    """Read an input table from ``data_dir`` as an Arrow table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql_statement(data_dir: str | Path, statement_name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in (*SCHEMAS, "study_rows"):
            if (Path(data_dir) / f"{table_name}.parquet").exists():
                connection.register(
                    table_name, read_input_table(str(data_dir), table_name)
                )
        return connection.sql(build_statement(statement_name)).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.7g}" for value in floats],
        [value for value in floats if not math.isnan(value)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to eight significant digits."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:8]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        left.column_names == right.column_names
    ), f"{left.column_names} instead of {right.column_names}"
    assert (
        left.schema.types == right.schema.types
    ), f"{left.schema.types} instead of {right.schema.types}"
    assert_rows(left, sorted_rows(right))


def evaluate_expression(
    spark, expression: str, values: Iterable, sql_type: str
) -> list:
    """Evaluate a SQL expression for each of ``values``, exposed as column ``x``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@contextmanager
def setting(spark, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of the block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
