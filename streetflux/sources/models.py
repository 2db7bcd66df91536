"""Save and load fitted features and cluster centroids as small tables."""

from collections.abc import Sequence
from dataclasses import astuple

import numpy as np

from streetflux.operators.features import Feature
from streetflux.operators.frames import create_literal_df
from streetflux.sources.output import OutputDirectory

_FEATURE_SCHEMA = (
    "feature_idx INT, feature STRING, median DOUBLE, mean DOUBLE, deviation DOUBLE"
)
_CENTRE_SCHEMA = "cluster_id INT, centre ARRAY<DOUBLE>"


def write_features(output: OutputDirectory, features: Sequence[Feature]) -> None:
    """Write the selected features and their statistics to the ``features`` table."""
    rows = [(index, *astuple(feature)) for index, feature in enumerate(features)]
    output.write("features", create_literal_df(output.spark, rows, _FEATURE_SCHEMA))


def save_model(
    output: OutputDirectory, features: Sequence[Feature], centroids: np.ndarray
) -> None:
    """Write the ``features`` and ``centres`` tables needed to assign new rows to clusters."""
    write_features(output, features)
    output.write(
        "centres",
        create_literal_df(
            output.spark, list(enumerate(centroids.tolist())), _CENTRE_SCHEMA
        ),
    )


def load_model(output: OutputDirectory) -> tuple[list[Feature], np.ndarray]:
    """Load the features and centroids written by ``save_model``."""
    feature_rows, centroid_rows = (
        sorted(output.spark.read.schema(schema).parquet(output.path(name)).collect())
        for name, schema in (("features", _FEATURE_SCHEMA), ("centres", _CENTRE_SCHEMA))
    )
    return [Feature(*row[1:]) for row in feature_rows], np.array(
        [row.centre for row in centroid_rows]
    )
