"""An append-only table optimized for selective reads by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetflux.sources import filesystem
from streetflux.sources.stored_table import BY_DAY, by_hash
from streetflux.sources.tables import read_paths

LEDGER_BUCKETS = 4_096


class ScanScope(NamedTuple):
    """The ledger partitions and buckets to scan for a given set of rows."""

    partitions: set[int]
    buckets: set[int]


class Ledger:
    """An append-only partitioned table. Appends are not idempotent: replaying one duplicates its rows.

    Files are sorted by a hash bucket of ``key``, so reads for a few keys skip most row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: str = BY_DAY,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._bucket = by_hash(*key, buckets=LEDGER_BUCKETS)

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        names = filesystem.list_names(self.spark, self.path)
        return {
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        }

    def reach_of(self, df: DataFrame) -> ScanScope:
        """Return the partitions and buckets to scan for the keys in ``df``."""
        scope_row = df.selectExpr(
            f"collect_set({self.partitioning})", f"collect_set({self._bucket})"
        ).first()
        return ScanScope(*map(set, scope_row))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        bucketed_df = df.selectExpr(
            "*", f"{self._bucket} AS _bucket", f"{self.partitioning} AS part"
        )
        # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
        sorted_df = bucketed_df.hint("rebalance", "part").sortWithinPartitions(
            "part", "_bucket"
        )
        sorted_df.write.mode("append").partitionBy("part").parquet(self.path)

    def read(self, schema: StructType, scope: ScanScope | None = None) -> DataFrame:
        """Read the whole table, or only the partitions and buckets in ``scope``, which must be non-empty."""
        selected_partitions = sorted(
            self.partitions() & scope.partitions if scope else self.partitions()
        )
        bucketed_schema = StructType([*schema, *StructType.fromDDL("_bucket INT")])
        df = read_paths(
            self.spark,
            bucketed_schema,
            [f"{self.path}/part={partition}" for partition in selected_partitions],
        )
        return df.filter(
            f"_bucket IN ({', '.join(map(str, scope.buckets))})" if scope else "true"
        ).drop("_bucket")
