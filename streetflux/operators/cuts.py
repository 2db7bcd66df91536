"""Sample-based k-d trees that split vectors into compact partitions of roughly equal size."""

import math

import numpy as np

from streetflux.operators.kernels import Rows

_MIN_SAMPLES_TO_SPLIT = 16
_MAX_SAMPLES_PER_SPLIT = 8_192


def _find_best_split(
    vectors: np.ndarray, counts: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis and threshold of a balanced split through a sparse region, or None if all vectors are equal."""
    if len(vectors) < 2:
        return None
    # Cap each weight at the number of distinct vectors so that one frequent vector cannot dominate the subsample.
    cum_weights = np.cumsum(np.minimum(counts, len(vectors)))
    subsample = np.searchsorted(
        cum_weights,
        np.arange(
            0, cum_weights[-1], math.ceil(cum_weights[-1] / _MAX_SAMPLES_PER_SPLIT)
        ),
        side="right",
    )
    values = np.sort(vectors[subsample], axis=0)
    count = len(values)
    left_sizes = np.arange(1, count)
    window = count // 30
    gaps = np.diff(values, axis=0)
    sparsity = (
        gaps
        + values[np.minimum(left_sizes + window, count - 1)]
        - values[np.maximum(left_sizes - 1 - window, 0)]
    )
    scores = (
        (gaps > 0)
        * sparsity
        * ((left_sizes / count * (1 - left_sizes / count)) ** 2)[:, None]
    )
    if not scores.any():
        return None
    split_idx, axis = np.unravel_index(scores.argmax(), scores.shape)
    lower, upper = values[split_idx : split_idx + 2, axis]
    return axis, min((lower + upper) / 2, np.nextafter(upper, lower))


def plan_tree(
    sample: np.ndarray, counts: np.ndarray, samples_per_partition: float
) -> Rows:
    """Build a tree from distinct sampled vectors and their ``counts``, with one row per node and the root first.

    ``step`` is the row offset from a node to its two adjacent children. A leaf holds ``parts`` partitions, more than
    one only if it cannot be split. They are numbered from ``first_part`` so that nearby leaves get nearby ids.
    """
    nodes = [None]
    stack = [(0, np.arange(len(sample)))]
    next_partition_id = 0
    while stack:
        node, rows = stack.pop()
        num_samples = counts[rows].sum()
        if num_samples > max(1.5 * samples_per_partition, _MIN_SAMPLES_TO_SPLIT) and (
            split := _find_best_split(sample[rows], counts[rows])
        ):
            left_mask = sample[rows, split[0]] <= split[1]
            stack += [(len(nodes), rows[left_mask]), (len(nodes) + 1, rows[~left_mask])]
            nodes[node] = (*split, len(nodes) - node, 0, 0)
            nodes += [None, None]
        else:
            num_partitions = max(1, round(num_samples / samples_per_partition))
            nodes[node] = (0, 0.0, 0, next_partition_id, num_partitions)
            next_partition_id += num_partitions
    return dict(
        zip(
            ("axis", "threshold", "step", "first_part", "parts"),
            map(np.array, zip(*nodes)),
        )
    )


SINGLE_LEAF_TREE = plan_tree(np.empty(0), np.empty(0), 1)


def find_leaves(tree: Rows, vectors: np.ndarray) -> np.ndarray:
    """Return the row index of the leaf that contains each vector."""
    node = np.zeros(len(vectors), np.int64)
    while len(active := np.flatnonzero(tree["step"][node])):
        current = node[active]
        node[active] += tree["step"][current] + (
            vectors[active, tree["axis"][current]] > tree["threshold"][current]
        )
    return node
