"""Peak memory for merging a partition's partial sums is independent of the number of contributing tiles."""

import tracemalloc

import numpy as np

from streetflux.operators.distance_sums import merge_partial_sums
from streetflux.operators.kernels import to_batch, to_rows


def measure_peak_bytes(num_tiles: int) -> int:
    sums = dict(
        point_id=np.arange(10_000),
        label=0,
        weight=1.0,
        own=True,
        total=1.5,
        size=1.0,
        whole=float(num_tiles),
    )
    batch = to_batch({"home": 0, "labeling": 0, "sums": sums})
    tracemalloc.start()
    try:
        (merged,) = map(to_rows, merge_partial_sums(iter([batch] * num_tiles)))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(merged["total"]) == [1.5 * num_tiles] * 10_000
    return peak


def test_peak_memory_does_not_grow_with_tile_count():
    assert measure_peak_bytes(6) * 1.5 > measure_peak_bytes(60)
