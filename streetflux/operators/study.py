"""Cluster analysis of a wide table: clustering, parameter sweeps and drop-one feature importance."""

from collections.abc import Callable, Collection, Sequence
from copy import copy
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.functions.vectors import zero_at_index
from streetflux.operators import features as prepare
from streetflux.operators.blocks import Blocks
from streetflux.operators.dbscan import (
    DbscanSetting,
    dbscan,
    build_param_grid,
    with_cluster_ids,
    snap_to_grid,
)
from streetflux.operators.frames import (
    aggregate,
    create_literal_df,
    with_row_index,
    repartition_small_input,
)
from streetflux.operators.kmeans import (
    FitConfig,
    ClusteringSpec,
    Split,
    fit_kmeans,
    with_clusters,
    with_labels,
)
from streetflux.operators.neighbors import (
    NeighborSearch,
    choose_join_block_size,
    pairs_within,
)
from streetflux.operators.points import (
    ALL_FEATURES,
    NOISE,
    POINT_COLUMNS,
    expand_to_rows,
    deduplicate_points,
    rows_to_points,
)
from streetflux.operators.scores import SamplingConfig, Scores, label_points_by
from streetflux.session import materialize

# Default hyperparameters and sweep ranges.
CLUSTERS = 4
K_VALUES = (2, 3, 4, 5, 6, 7, 8)
EPS = 0.5
MIN_SAMPLES = 10
STRICT_MIN_SAMPLES = 20
EPS_VALUES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
MIN_SAMPLES_VALUES = (5, 10, 15, 20)
NEIGHBORS = 20
TOP_FEATURES = 20

_MAX_SINGLE_CORE_ROWS = 20_000
# An approximate search first calibrates its recall on a sample of about this many rows.
_TUNING_ROWS = 1_000

SCORES = ("silhouette", "davies_bouldin", "calinski_harabasz")
GRID_COLUMNS = ("eps", "min_samples", "n_clusters", "core_rows", "noise_rows", *SCORES)


class Study:
    """Reports on a wide table with a unique ``row_id``. Statistics and point sets are computed once and shared.

    With ``sampling``, silhouettes are estimated. All rows are still clustered, and all other results stay exact.
    """

    def __init__(
        self,
        table: DataFrame,
        sampling: SamplingConfig | None = None,
        fit_config: FitConfig = FitConfig(),
    ):
        self.table = table
        self.sampling = sampling
        self.fitting = fit_config
        self.features, self.row_count = prepare.fit_features(table)

    @property
    def dimensions(self) -> int:
        """The length of a feature vector."""
        return max(1, len(self.features))

    @property
    def _without(self) -> list[int]:
        """The drop-one variant for each feature. Constant features scale to 0, so dropping them has no effect."""
        return [
            i if feature.deviation else ALL_FEATURES
            for i, feature in enumerate(self.features)
        ]

    @property
    def variants(self) -> list[int]:
        """The distinct variants compared when ranking features."""
        return sorted({ALL_FEATURES, *self._without})

    def narrowed(self, feature_names: Collection[str]) -> "Study":
        """Return a copy of this study restricted to the given features."""
        study = copy(self)
        study.features = [
            feature for feature in self.features if feature.name in feature_names
        ]
        vars(study).pop("points", None)
        return study

    def vectors(self, *keep_cols: str) -> DataFrame:
        """Return ``row_id``, ``keep_cols`` and the imputed, scaled ``vector`` for each row."""
        table = (
            repartition_small_input(self.table, "row_id")
            if self.row_count > _MAX_SINGLE_CORE_ROWS
            else self.table
        )
        return prepare.vectorize(table, self.features, *keep_cols)

    @cached_property
    def points(self) -> DataFrame:
        """The distinct vectors with their weights."""
        return materialize(deduplicate_points(rows_to_points(self.vectors())))

    def profile(self) -> DataFrame:
        """Report the table's shape and which of its columns are features."""
        return prepare.profile_table(self.table, self.features)

    def correlations(self) -> DataFrame:
        """Compute the correlation of every ordered pair of candidate columns."""
        return prepare.correlate(
            self.table, prepare.candidate_columns(self.table), self.features
        )

    def _blocks(self, points: DataFrame) -> Blocks:
        return Blocks.pack(points, self.row_count, self.dimensions)

    def close_pairs(self, eps: float = EPS) -> DataFrame:
        """Return every pair of rows at most ``eps`` apart."""
        points = rows_to_points(self.vectors())
        num_points = self.row_count
        return pairs_within(
            Blocks.pack(
                points, num_points, self.dimensions, choose_join_block_size(num_points)
            ),
            eps,
        )

    def neighbors(
        self, k: int = NEIGHBORS, recall: float = 1.0, query_share: float = 1.0
    ) -> DataFrame:
        """Return each row's ``k`` nearest neighbours at about the given ``recall``; empty with fewer than ``k`` rows."""
        search = NeighborSearch(self._blocks(rows_to_points(self.vectors())), k)
        reach = (
            search.reach_for(recall, _TUNING_ROWS / max(self.row_count, 1))
            if recall < 1
            else 1.0
        )
        return search.nearest(reach, query_share if self.row_count >= k else 0.0)

    def k_distances(self, k: int = NEIGHBORS, query_share: float = 1.0) -> DataFrame:
        """Return the exact distance to the k-th nearest neighbour (``k_distance``) for all rows or a sample."""
        kth_neighbors = self.neighbors(k, query_share=query_share).filter(
            f"neighbor_rank = {k}"
        )
        return kth_neighbors.selectExpr("row_id", "distance AS k_distance")

    def k_distance_curve(self, k: int = NEIGHBORS) -> DataFrame:
        """Return all ``k_distances`` indexed in ascending order."""
        curve = with_row_index(
            materialize(self.k_distances(k)), ["k_distance", "row_id"], "curve_position"
        )
        return curve.select("curve_position", "k_distance")

    def scores_of(self, column: str) -> Scores:
        """Score the clustering defined by ``column``, treating NULL as noise."""
        return Scores(
            materialize(label_points_by(self.vectors(column), column)), self.dimensions
        )

    def fit(self, goals: Sequence[ClusteringSpec]) -> dict[ClusteringSpec, Split]:
        """Fit the best k-means model for each spec in ``goals``. An empty table yields a single empty cluster."""
        origin = np.zeros((1, self.dimensions))
        empty_models = dict.fromkeys(goals, Split(origin, origin, 0.0))
        return empty_models | fit_kmeans(self.points, list(empty_models), self.fitting)

    def kmeans_clusters(self, k: int = CLUSTERS, *keep_cols: str) -> DataFrame:
        """Return each row's k-means ``cluster_id`` and its ``distance`` to that cluster's centroid."""
        model = self.fit([ClusteringSpec(k)])[ClusteringSpec(k)]
        return with_clusters(self.vectors(*keep_cols), model.anchors, model.means)

    def dbscan_clusters(
        self, eps: float = EPS, min_samples: int = MIN_SAMPLES, tolerance: float = 0.0
    ) -> DataFrame:
        """Return each row's DBSCAN ``cluster_id`` and ``role``. Rows within ``eps + tolerance`` may be neighbours."""
        vectors = (
            snap_to_grid(self.vectors(), tolerance / 2) if tolerance else self.vectors()
        )
        points = materialize(deduplicate_points(rows_to_points(vectors)))
        clustered = dbscan(
            self._blocks(points), [DbscanSetting(eps + tolerance / 2, min_samples)]
        )
        return expand_to_rows(vectors, with_cluster_ids(clustered))

    def describe(self, clusters: DataFrame) -> DataFrame:
        """Return the row count and mean, in scaled and original units, for each ``cluster_id`` and feature."""
        feature_structs = sql.array(
            f"({sql.text(f.name)}, {f.scaled}, {f.filled})" for f in self.features
        )
        typed_structs = f"cast({feature_structs} AS ARRAY<STRUCT<feature: STRING, scaled: DOUBLE, filled: DOUBLE>>)"
        labelled = self.table.join(clusters.select("row_id", "cluster_id"), "row_id")
        return aggregate(
            labelled.selectExpr("cluster_id", f"inline({typed_structs})"),
            ["cluster_id", "feature"],
            row_count="count(*)",
            mean_scaled="avg(scaled)",
            mean_value="avg(filled)",
        )

    def labelled(
        self,
        settings: Sequence[DbscanSetting] = (),
        goals: Sequence[ClusteringSpec] = (),
    ) -> DataFrame:
        """Return the points with a ``core`` flag per DBSCAN setting, and ``labels`` per setting, then per k-means spec."""
        points = self.points
        empty_array_exprs = (
            "cast(array() AS ARRAY<BOOLEAN>) AS core",
            "cast(array() AS ARRAY<BIGINT>) AS labels",
        )
        dbscan_points, models = run_concurrently(
            points.sparkSession,
            lambda: (
                dbscan(self._blocks(points), settings)
                if settings
                else points.selectExpr("*", *empty_array_exprs)
            ),
            lambda: self.fit(goals) if goals else {},
        )
        return (
            materialize(with_labels(dbscan_points, [models[spec] for spec in goals]))
            if goals
            else dbscan_points
        )

    def score(
        self,
        labelled: DataFrame,
        settings: Sequence[DbscanSetting] = (),
        goals: Sequence[ClusteringSpec] = (),
    ) -> DataFrame:
        """Score all clusterings of the ``labelled`` points in one pass over the distances.

        Each row is the ``Scores.summary`` of one ``variant`` for either DBSCAN (``eps`` and ``min_samples``, plus
        ``core_rows`` and ``noise_rows``) or k-means (``k``). An empty table still yields one row per clustering.
        """
        role_counts = aggregate(
            labelled.selectExpr(
                "weight", "labels", "posexplode(core) AS (labeling, is_core)"
            ),
            ["labeling"],
            core_rows="bigint(sum(if(is_core, weight, 0)))",
            noise_rows=f"bigint(sum(if(labels[labeling] = {NOISE}L, weight, 0)))",
        )
        params = [
            *((*setting, None) for setting in settings),
            *((None, None, variant, k) for k, variant in goals),
        ]
        schema = "labeling BIGINT, eps DOUBLE, min_samples INT, variant BIGINT, k INT"
        params_df = create_literal_df(
            self.table.sparkSession,
            [(i, *values) for i, values in enumerate(params)],
            schema,
        )
        variants = [config.variant for config in (*settings, *goals)]
        scores = Scores(labelled, self.dimensions, variants).summary(self.sampling)
        zero_fill_cols = [
            "row_count",
            "n_clusters",
            "core_rows",
            "noise_rows",
            "inertia",
            "total_ss",
        ]
        return params_df.join(
            scores.join(role_counts, "labeling", "left"), "labeling", "left"
        ).fillna(0, zero_fill_cols)

    def sweep(
        self,
        settings: Sequence[DbscanSetting] = (),
        goals: Sequence[ClusteringSpec] = (),
    ) -> DataFrame:
        """Run every DBSCAN setting and k-means spec, and ``score`` the results."""
        return self.score(self.labelled(settings, goals), settings, goals)

    def kmeans_sweep(self, k_values: Sequence[int] = K_VALUES) -> DataFrame:
        """Score the best k-means model for each ``k``."""
        return self.sweep(goals=[ClusteringSpec(k) for k in k_values])

    def dbscan_grid(
        self, eps_values: Sequence[float], min_samples_values: Sequence[int]
    ) -> DataFrame:
        """Return cluster counts, role counts and scores for every combination of ``eps`` and ``min_samples``."""
        return self.sweep(build_param_grid(eps_values, min_samples_values)).select(
            *GRID_COLUMNS
        )

    def drop_one_kmeans(self, k: int = CLUSTERS) -> DataFrame:
        """Run ``rank_features`` for k-means, including the inertia of each drop-one model."""
        return self.rank_features(
            self.sweep(goals=[ClusteringSpec(k, variant) for variant in self.variants])
        )

    def drop_one_dbscan(
        self,
        eps: float = EPS,
        min_samples: int = STRICT_MIN_SAMPLES,
        top_n: int = TOP_FEATURES,
    ) -> DataFrame:
        """Run ``rank_features`` for DBSCAN."""
        scores = self.sweep(
            [DbscanSetting(eps, min_samples, variant) for variant in self.variants]
        )
        return self.rank_features(scores, top_n).drop("inertia")

    def drop_one(
        self,
        cluster_func: Callable[..., DataFrame],
        keep_cols: Sequence[str] = (),
        **kwargs,
    ) -> DataFrame:
        """Run ``rank_features`` for a custom ``cluster_func(df, **kwargs)``, which must return ``(row_id, cluster_id)``.

        ``df`` has ``row_id``, the table's ``keep_cols`` and ``vector``. The function is called concurrently, once with
        all features and once with each feature set to 0. Rows that it labels -1 or omits are treated as noise.
        """
        spark = self.table.sparkSession
        variants = self.variants
        vectors = materialize(self.vectors(*map(sql.quoted, keep_cols)))

        def cluster_variant(labeling: int) -> DataFrame:
            masked = vectors.selectExpr(
                "* EXCEPT (vector)",
                f"{zero_at_index('vector', variants[labeling])} AS vector",
            )
            label_expr = "bigint(nullif(cluster_id, -1)) AS label"
            return cluster_func(masked, **kwargs).selectExpr(
                "row_id AS point_id", f"{labeling} AS labeling", label_expr
            )

        labelings = range(len(variants))
        assignments = reduce(
            DataFrame.unionByName,
            run_concurrently(spark, *(partial(cluster_variant, i) for i in labelings)),
        )
        point_labels = aggregate(
            assignments,
            ["point_id"],
            own=sql.array(f"min(if(labeling = {i}, label, NULL))" for i in labelings),
        )
        labels_expr = (
            f"{sql.array(f'coalesce(own[{i}], {NOISE}L)' for i in labelings)} AS labels"
        )
        points = (
            rows_to_points(vectors)
            .join(point_labels, "point_id", "left")
            .selectExpr(*POINT_COLUMNS, labels_expr)
        )
        scores = Scores(
            materialize(deduplicate_points(points, "labels")), self.dimensions, variants
        ).summary(self.sampling)
        return self.rank_features(
            scores.selectExpr("*", f"{sql.literal(variants)}[labeling] AS variant")
        )

    def rank_features(self, scores: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
        """Rank features by the silhouette decrease when dropped, given one row of scores for each of ``self.variants``.

        A delta is NULL if either score is missing or exactly 0.
        """
        scores = materialize(scores)
        baseline = scores.filter(f"variant = {ALL_FEATURES}").first()
        columns = {
            f"base_{metric}": sql.double(baseline and baseline[metric])
            for metric in SCORES
        }
        columns |= {f"{metric}_drop": metric for metric in SCORES}
        for metric in SCORES:
            delta_expr = (
                f"nullif({metric}, 0D) - nullif({columns[f'base_{metric}']}, 0D)"
            )
            columns[f"delta_{metric}"] = (
                f"if(abs({delta_expr}) < 1e-9D, 0D, {delta_expr})"
            )
        feature_rows = [
            (i, feature.name, self._without[i])
            for i, feature in enumerate(self.features)
        ]
        features = create_literal_df(
            self.table.sparkSession,
            feature_rows,
            "place INT, feature STRING, variant BIGINT",
        )
        feature_scores = features.join(scores, "variant").selectExpr(
            "*", *sql.aliased(columns)
        )
        # The unpartitioned window is safe because there is only one row per feature.
        return feature_scores.selectExpr(
            "feature",
            "row_number() OVER (ORDER BY round(delta_silhouette, 9) NULLS LAST, place) AS importance_rank",
            "n_clusters",
            *columns,
            "inertia",
        ).filter(f"importance_rank <= {top_n}")
