"""Sorted hash arrays in shared storage: lookup tables from 64-bit keys to numbers that tasks query without a shuffle.

Each array is range-partitioned by key into shards of bounded size. Executors write and read them, never the driver.
"""

import hashlib
import math
import os
import tempfile
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.arrays import find_sorted
from streetflux.llm.corpus import arrow_uri
from streetflux.operators.frames import create_literal_df, lookup_join
from streetflux.session import fresh_folder


class ShardingConfig(NamedTuple):
    """The number of entries per shard and the number each task caches in memory. Neither affects results."""

    shard_entries: int = 2**18
    kept_entries: int = 2**22


class HashArrays(NamedTuple):
    """Metadata for stored arrays: the shard directory and the range of shard ids for each named array."""

    uri: str
    shards: dict[str, range]
    values: Sequence[str]
    kept_entries: int

    @classmethod
    def write(
        cls,
        entries: DataFrame,
        sizes: dict[str, int],
        sharding: ShardingConfig = ShardingConfig(),
    ) -> "HashArrays":
        """Write ``(name, key, *values)`` rows with uniformly distributed keys. ``sizes`` is the row count per name."""
        spark = entries.sparkSession
        shards = {}
        num_shards = 0
        for name, size in sorted(sizes.items()):
            shards[name] = range(
                num_shards,
                num_shards := num_shards + math.ceil(size / sharding.shard_entries),
            )
        range_rows = [
            (name, shard_ids.start, len(shard_ids))
            for name, shard_ids in shards.items()
        ]
        joined = lookup_join(
            entries,
            create_literal_df(spark, range_rows, "name STRING, first INT, shards INT"),
            ["name"],
        )
        value_columns = entries.drop("name", "key").columns
        shard_expr = (
            f"first + shiftright((shiftright(key, 32) + {2**31}) * shards, 32) AS shard"
        )
        sharded = joined.selectExpr(
            shard_expr, "key", *map(sql.quoted, value_columns)
        ).repartition(max(num_shards, 1), "shard")
        sharded.sortWithinPartitions("shard", "key").write.partitionBy("shard").parquet(
            path := fresh_folder(spark)
        )
        return cls(arrow_uri(spark, path), shards, value_columns, sharding.kept_entries)


def _executor_scratch_dir() -> Path:
    """Return the scratch directory shared by an executor's tasks. Spark clears it when the application ends."""
    return Path(os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")[0])


class ArrayReader:
    """A per-task reader that caches shards in memory until it reaches the configured limit.

    Other shards are decompressed to the executor's disk once and memory-mapped for the duration of a lookup. A lookup
    therefore reads only the pages containing its keys, regardless of the array's size.
    """

    def __init__(self, arrays: HashArrays):
        self._arrays = arrays
        self._kept = {}
        self._room = arrays.kept_entries
        self._system, self._root = FileSystem.from_uri(arrays.uri)

    def _read(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        files = self._system.get_file_info(
            FileSelector(f"{self._root}/shard={shard}", allow_not_found=True)
        )
        keys, values = [np.empty(0, np.int64)], []
        for path in sorted(file.path for file in files if file.extension == "parquet"):
            with self._system.open_input_file(path) as source:
                file_keys, *columns = (
                    column.to_numpy()
                    for column in pq.ParquetFile(source).read(use_threads=False)
                )
            keys.append(file_keys)
            values.append(np.column_stack(columns))
        return np.concatenate(keys), np.concatenate(
            [*values, np.zeros((1, len(self._arrays.values)), np.float32)]
        )

    def _mapped(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        cache_key = hashlib.sha256(f"{self._arrays.uri} {shard}".encode()).hexdigest()
        paths = [
            _executor_scratch_dir() / f"streetflux-{cache_key}-{column}.npy"
            for column in ("keys", "values")
        ]
        if not all(path.exists() for path in paths):
            for path, column in zip(paths, self._read(shard)):
                # Write to a temporary file and rename atomically so other tasks never see a partial file.
                with tempfile.NamedTemporaryFile(
                    dir=path.parent, delete=False
                ) as temp_file:
                    np.save(temp_file, column)
                os.replace(temp_file.name, path)
        return tuple(np.asarray(np.load(path, mmap_mode="r")) for path in paths)

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._kept and self._room > 0:
            self._kept[shard] = self._read(shard)
            self._room -= len(self._kept[shard][0])
        return self._kept[shard] if shard in self._kept else self._mapped(shard)

    def look_up(self, name: str, keys: np.ndarray) -> np.ndarray:
        """Return one row of values per key, with zeros for missing keys."""
        shards = self._arrays.shards[name]
        order = np.argsort(keys)
        shard_indices = ((keys[order] >> 32) + 2**31) * len(shards) >> 32
        values = np.zeros((len(keys), len(self._arrays.values)), np.float32)
        for shard, key_indices in zip(
            shards,
            np.split(order, np.searchsorted(shard_indices, np.arange(1, len(shards)))),
        ):
            if len(key_indices) and len((shard_data := self._shard(shard))[0]):
                values[key_indices] = shard_data[1][
                    find_sorted(shard_data[0], keys[key_indices])
                ]
        return values
