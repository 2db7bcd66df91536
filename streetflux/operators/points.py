"""Point sets with schema ``(point_id, weight, vector)``, the input to the neighbour and clustering operators.

A point represents ``weight`` rows and takes the lowest of their ids. A *variant* selects the features used for
distances: either all of them or all but one. Points are stored once, however many variants an operator evaluates.
"""

import numpy as np
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.operators.frames import aggregate, lookup_join

POINT_SCHEMA = "point_id BIGINT, weight DOUBLE, vector ARRAY<DOUBLE>"
POINT_COLUMNS = sql.column_names(POINT_SCHEMA)
# The variant that keeps all features. Any other variant is the index of the excluded feature.
ALL_FEATURES = -1
# Sentinel label for points that belong to no cluster. Other labels are arbitrary and may be row ids.
NOISE = -(2**63)


def rows_to_points(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert each row to a point with weight 1."""
    return vectors.selectExpr(
        "row_id AS point_id", "1D AS weight", "vector", *keep_cols
    )


def without_feature(vectors: np.ndarray, variant: int) -> np.ndarray:
    """Return the vectors with the variant's excluded feature, if any, set to 0."""
    return (
        vectors
        if variant == ALL_FEATURES
        else vectors * (np.arange(vectors.shape[1]) != variant)
    )


def deduplicate_points(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate points by vector and ``extra_keys``, summing their weights, to avoid redundant work downstream."""
    deduplicated = aggregate(
        points, ["vector", *extra_keys], point_id="min(point_id)", weight="sum(weight)"
    )
    return deduplicated.select(*POINT_COLUMNS, *extra_keys)


def expand_to_rows(
    vectors: DataFrame, deduplicated: DataFrame, *extra_keys: str
) -> DataFrame:
    """Reverse ``deduplicate_points`` by joining each point's computed columns back to its original rows."""
    return lookup_join(vectors, deduplicated, ["vector", *extra_keys], "inner").drop(
        "vector"
    )
