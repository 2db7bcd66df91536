"""Build feature vectors from a wide table: column selection, median imputation, standardization and correlation."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from streetflux.functions import sql
from streetflux.operators.frames import aggregate
from streetflux.operators.medians import exact_medians

# Identifier, geometry and time columns are never features. Both their table names and CSV names are listed.
EXCLUDED_COLUMNS = frozenset(
    (
        "row_id",
        "segment_id",
        "segmentId",
        "name_vn",
        "geometry",
        "time_stamp",
        "timeStamp",
        "time",
        "sunrise",
        "sunset",
    )
)
HIGH_CORRELATION = 0.8


def finite_value_expr(name: str) -> str:
    """Return a SQL expression for a numeric column as a double, with NaN and infinities replaced by NULL."""
    return sql.finite_or_null(sql.quoted(name))


@dataclass(frozen=True)
class Feature:
    """A numeric column's median, plus its mean and population standard deviation after median imputation."""

    name: str
    median: float
    mean: float
    deviation: float

    @property
    def filled(self) -> str:
        """SQL expression for the column with missing values replaced by the median."""
        return f"coalesce({finite_value_expr(self.name)}, {sql.double(self.median)})"

    @property
    def scaled(self) -> str:
        """SQL expression for the z-score of the imputed column. A constant column is only centred."""
        return f"(({self.filled} - {sql.double(self.mean)}) / {sql.double(self.deviation or 1)})"


def candidate_columns(
    df: DataFrame, excluded: Collection[str] = EXCLUDED_COLUMNS
) -> list[str]:
    """Return the numeric columns that are not excluded, in schema order. Booleans do not count as numeric."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric ``columns`` into ``(place, value)`` rows, where ``place`` is the column index.

    The query plan stays small for any number of columns.
    """
    values = sql.array(f"double({sql.quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(cast({values} AS ARRAY<DOUBLE>)) AS (place, raw)"
    )
    return unpivoted_df.selectExpr("place", f"{sql.finite_or_null('raw')} AS value")


def fit_features(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[list[Feature], int]:
    """Return statistics for each non-empty column, and the row count. ``columns`` defaults to ``candidate_columns``."""
    columns = candidate_columns(df) if columns is None else columns
    unpivoted_df = unpivot_columns(df, columns)
    moments = aggregate(
        unpivoted_df,
        ["place"],
        rows="count(*)",
        values="count(value)",
        constant="min(value) = max(value)",
        mean="avg(value)",
        variance="var_pop(value)",
    ).collect()
    non_empty = sorted(row for row in moments if row["values"])
    medians = exact_medians(
        unpivoted_df.filter("value IS NOT NULL"),
        {row.place: row["values"] for row in non_empty},
    )
    features = []
    for idx, row_count, value_count, is_constant, mean, variance in non_empty:
        # All imputed values are equal, so the moments can be updated without another scan.
        null_rate = 1 - value_count / row_count
        shift = medians[idx] - mean
        imputed_stats = mean + null_rate * shift, math.sqrt(
            (1 - null_rate) * (variance + null_rate * shift * shift)
        )
        features.append(
            Feature(
                columns[idx],
                medians[idx],
                *((medians[idx], 0.0) if is_constant else imputed_stats),
            )
        )
    return features, moments[0].rows if moments else df.count()


def scaled_vector_expr(features: Sequence[Feature]) -> str:
    """Return a SQL array expression of a row's standardized feature values."""
    return f"cast({sql.array(feature.scaled for feature in features)} AS ARRAY<DOUBLE>)"


def vectorize(
    df: DataFrame, features: Sequence[Feature], *extra_cols: str
) -> DataFrame:
    """Select ``row_id``, ``extra_cols`` and the feature ``vector``, which is ``[0.0]`` if there are no features."""
    return df.selectExpr(
        "row_id",
        *extra_cols,
        f"{scaled_vector_expr(features) if features else 'array(0D)'} AS vector",
    )


def feature_names_expr(features: Sequence[Feature]) -> str:
    """Return a SQL array expression of the feature names."""
    return f"cast({sql.array(sql.text(feature.name) for feature in features)} AS ARRAY<STRING>)"


def impute_medians(
    df: DataFrame, columns: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Select ``row_id``, the median-imputed ``columns``, and each row's imputed value count as ``filled_count``."""
    imputed = dict.fromkeys(columns, sql.double(None)) | {
        feature.name: feature.filled for feature in features
    }
    missing_count = " + ".join(
        [
            "0",
            *(
                f"int({finite_value_expr(feature.name)} IS NULL)"
                for feature in features
            ),
        ]
    )
    return df.selectExpr(
        "row_id", *sql.aliased(imputed), f"{missing_count} AS filled_count"
    )


def profile_table(
    df: DataFrame,
    features: Sequence[Feature],
    excluded: Collection[str] = EXCLUDED_COLUMNS,
) -> DataFrame:
    """Return one row per column with its role in the analysis, missing value count and, for features, statistics."""
    features_by_name = {feature.name: feature for feature in features}
    entries = []
    for idx, field in enumerate(df.schema):
        numeric, feature = isinstance(
            field.dataType, NumericType
        ), features_by_name.get(field.name)
        roles = {
            "excluded": field.name in excluded,
            "not_numeric": not numeric,
            "empty": not feature,
            "feature": True,
        }
        entry = {
            "column_name": sql.text(field.name),
            "column_idx": str(idx),
            "role": sql.text(next(role for role, applies in roles.items() if applies)),
            "row_count": "count(*)",
            "missing_count": f"count(*) - count({finite_value_expr(field.name) if numeric else sql.quoted(field.name)})",
            "median_value": sql.double(feature and feature.median),
            "mean_value": sql.double(feature and feature.mean),
            "deviation": sql.double(feature and feature.deviation),
        }
        entries.append(sql.struct(entry))
    return df.selectExpr(f"{sql.array(entries)} AS entries").selectExpr(
        "inline(entries)"
    )


def correlate(
    df: DataFrame, columns: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of imputed ``columns``, indexed by ``idx_a`` and ``idx_b``.

    Products of the standardized values are aggregated in one scan. ``r`` is NULL if either column is constant or empty.
    """
    non_constant = {feature.name: feature for feature in features if feature.deviation}
    slots = {name: slot for slot, name in enumerate(non_constant)}
    scaled_df = df.selectExpr(
        f"{scaled_vector_expr(list(non_constant.values()))} AS vector"
    )
    products_df = aggregate(
        scaled_df.selectExpr("vector", "posexplode(vector) AS (slot, value)"),
        ["slot"],
        means=f"cast({sql.array(f'avg(value * vector[{slot}])' for slot in slots.values())} AS ARRAY<DOUBLE>)",
    )
    matrix_df = products_df.selectExpr(
        "sort_array(collect_list(struct(slot, means))).means AS matrix"
    )
    columns_expr = sql.array(
        f"({idx}, {sql.text(name)}, {slots.get(name, -1)})"
        for idx, name in enumerate(columns)
    )
    for side in "ab":
        entries = f"cast({columns_expr} AS ARRAY<STRUCT<idx_{side}: INT, feature_{side}: STRING, slot_{side}: INT>>)"
        matrix_df = matrix_df.selectExpr("*", f"inline({entries})")
    r = """CASE WHEN least(slot_a, slot_b) < 0 THEN NULL
                WHEN slot_a = slot_b THEN 1D
                ELSE least(1D, greatest(-1D, matrix[least(slot_a, slot_b)][greatest(slot_a, slot_b)])) END"""
    return matrix_df.selectExpr("feature_a", "feature_b", f"{r} AS r", "idx_a", "idx_b")


def rank_correlated_pairs(
    correlations_df: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Rank the pairs from ``correlate`` with an absolute correlation of at least ``threshold``, strongest first."""
    correlated_df = correlations_df.filter(
        f"idx_a < idx_b AND abs(r) >= {sql.double(threshold)}"
    )
    # A single-partition window is safe: the row count is below the column count squared, regardless of table size.
    rank_expr = "row_number() OVER (ORDER BY round(abs(r), 9) DESC, idx_a, idx_b)"
    return correlated_df.selectExpr(
        f"{rank_expr} AS pair_rank", "feature_a", "feature_b", "r"
    )
