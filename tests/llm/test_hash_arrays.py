"""Test lookups in hash arrays that exceed a task's cache capacity."""

from collections import Counter

import numpy as np

from streetflux.llm.hash_arrays import ArrayReader, HashArrays, ShardingConfig


def test_shards_exceeding_cache_are_fetched_once_across_lookups_and_tasks(
    spark, tmp_path, monkeypatch
):
    entries = spark.range(800).selectExpr(
        "'model' AS name", "xxhash64(id) AS key", "float(id + 1) AS value"
    )
    arrays = HashArrays.write(
        entries, {"model": 800}, ShardingConfig(shard_entries=100, kept_entries=1)
    )
    expected = entries.toArrow()
    fetch_counts = Counter()
    original_read = ArrayReader._read

    def counting_read(reader, shard):
        fetch_counts[shard] += 1
        return original_read(reader, shard)

    monkeypatch.setattr(ArrayReader, "_read", counting_read)
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    for reader in (ArrayReader(arrays), ArrayReader(arrays)):
        for _ in range(3):
            actual = reader.look_up("model", np.r_[expected["key"].to_numpy(), 7])
            assert list(actual[:, 0]) == [*expected["value"].to_pylist(), 0]
    assert fetch_counts == {0: 2, **dict.fromkeys(range(1, 8), 1)}
