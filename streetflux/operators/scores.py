"""Cluster validity metrics: silhouette (Rousseeuw 1987), Davies-Bouldin (1979) and Calinski-Harabasz (1974).

The input is a point set with ``labels``, an array with one entry per *labeling*, so that one pass over the
distances scores many clusterings. ``NOISE`` is not counted as a cluster but is scored as an additional group. Each
labeling may use its own feature variant; all labelings still share the same shuffle of the points.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from streetflux.functions import sql
from streetflux.functions.vectors import distance, zero_at_index
from streetflux.operators.distance_sums import (
    MEANS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    mean_distances,
    parcels_from_afar,
    parcels_of_sums,
    prepared_part,
    sums_to_groups,
)
from streetflux.operators.frames import aggregate, with_columns_no_pushdown, lookup_join
from streetflux.operators.kernels import (
    Distances,
    Rows,
    map_batches,
    map_part_pairs,
    map_tiles,
    runs,
    take,
    to_rows,
)
from streetflux.operators.points import (
    ALL_FEATURES,
    NOISE,
    POINT_COLUMNS,
    deduplicate_points,
    rows_to_points,
    without_feature,
)
from streetflux.session import materialize

# Maximum number of points on either side of a distance matrix tile.
TILE_POINTS = 65_536
_TILE_CENTRES = 2_048
_MIN_TILE_DISTANCES = 4_000_000
_MIN_PART_POINTS = 4_096
# Smaller tables are split into up to this many partitions to keep all cores busy.
_MAX_PARTS_FOR_CORES = 16
# Centroids are broadcast if their total coordinate count is within this threshold, and joined otherwise.
MAX_BROADCAST_VALUES = 2_000_000
# Maximum number of distance sums returned per strip of queries.
_MAX_TILE_SUMS = 2**21
# In standardized units, distances this small are floating-point error from computing a mean.
_COINCIDENT = 1e-12

LABELING_KEY = ["labeling"]
_GROUP_KEY = [*LABELING_KEY, "label"]
_GROUP_SCHEMA = "labeling BIGINT, label BIGINT"
_SUMS_SCHEMA = f"{_GROUP_SCHEMA}, point_id BIGINT, weight DOUBLE, own BOOLEAN, total DOUBLE, size DOUBLE"
_POINT_KEY = [*LABELING_KEY, "point_id", "weight"]


class SamplingConfig(NamedTuple):
    """Silhouette sample sizes: about ``queries`` rows, each compared with about ``per_group`` rows of every group."""

    queries: int = 16_384
    per_group: int = 32_768


def label_points_by(vectors: DataFrame, column: str) -> DataFrame:
    """Return one point per distinct vector and ``column`` value, labelled by the value's lowest row id; NULL is noise."""
    points = deduplicate_points(rows_to_points(vectors, column), column)
    first_ids = aggregate(vectors, [column], first_id="min(row_id)")
    labels_expr = f"array(if({column} IS NULL, {NOISE}L, first_id)) AS labels"
    return lookup_join(points, first_ids, [column], "inner").selectExpr(
        *points.columns, labels_expr
    )


def _group_sums(variants: Sequence[int], points: Rows) -> Iterator[dict]:
    """Yield each group's partial counts and weighted vector sum for one batch."""
    for labeling, (variant, labels) in enumerate(
        zip(variants, points["labels"].T, strict=True)
    ):
        order, starts, unique_labels = runs(labels)
        weights = points["weight"][order]
        yield {
            "labeling": labeling,
            "label": unique_labels,
            "points": np.diff(starts, append=len(order)),
            "first_id": np.minimum.reduceat(points["point_id"][order], starts),
            "size": np.add.reduceat(weights, starts),
            "total": without_feature(
                np.add.reduceat(points["vector"][order] * weights[:, None], starts),
                variant,
            ),
        }


def _distances_to_centres(
    variants: Sequence[int], groups: Rows, points: Rows
) -> Iterator[dict]:
    """Yield each point's distance to its centroid in every labeling. ``groups`` must be sorted by label."""
    for labeling, (variant, labels) in enumerate(zip(variants, points["labels"].T)):
        labeling_rows = np.flatnonzero(groups["labeling"] == labeling)
        group_indices = labeling_rows[
            np.searchsorted(groups["label"][labeling_rows], labels)
        ]
        offsets = (
            without_feature(points["vector"], variant) - groups["centre"][group_indices]
        )
        yield {
            "labeling": labeling,
            "label": labels,
            "point_id": points["point_id"],
            "weight": points["weight"],
            "size": groups["size"][group_indices],
            "gap": np.sqrt(np.einsum("ij,ij->i", offsets, offsets)),
        }


def _compare_groups(overall: dict, groups: Rows, others: Rows) -> Iterator[dict]:
    """Yield one labeling's groups with their ``between_ss`` and maximum Davies-Bouldin ``ratio`` against ``others``."""
    distances = np.sqrt(Distances(groups["centre"], others["centre"]).squared())
    ratios = (groups["scatter"][:, None] + others["scatter"]) / np.where(
        distances > _COINCIDENT, distances, np.inf
    )
    ratios[groups["label"][:, None] == others["label"]] = -1
    offsets = groups["centre"] - overall[groups["labeling"][0]]
    yield {
        **{
            name: groups[name]
            for name in (*_GROUP_KEY, "first_id", "size", "scatter", "within_ss")
        },
        "between_ss": groups["size"] * (offsets**2).sum(axis=1),
        "ratio": ratios.max(axis=1),
    }


def _merge_tile_sums(sums: DataFrame) -> DataFrame:
    return aggregate(
        sums, [*_POINT_KEY, "label", "own"], total="sum(total)", size="sum(size)"
    )


def _compute_mean_distances(sums: DataFrame) -> DataFrame:
    intra_expr = "max(if(own AND size > 1, total / (size - 1), NULL))"
    nearest_expr = "min(if(own, NULL, total / size))"
    return aggregate(
        sums, _POINT_KEY, own_distance=intra_expr, other_distance=nearest_expr
    )


def _is_sampled(seed: int) -> str:
    return f"{sql.uniform('point_id', seed=seed)} <= chance"


def _reweight_sample(sampled: DataFrame) -> DataFrame:
    return sampled.selectExpr(
        "point_id", "weight / least(1D, chance) AS weight", "vector", "labels"
    )


def _summarize_labelings(groups: DataFrame, **extra_aggs: str) -> DataFrame:
    """Count rows and clusters per labeling. ``scorable`` requires at least two clusters and a group with multiple rows."""
    n_clusters = f"count_if(label <> {NOISE}L)"
    scorable = f"{n_clusters} >= 2 AND count(*) < sum(size)"
    return aggregate(
        groups,
        LABELING_KEY,
        row_count="bigint(sum(size))",
        n_clusters=n_clusters,
        scorable=scorable,
        **extra_aggs,
    )


@dataclass(frozen=True)
class Scores:
    """Validity scores for each labeling of ``points``, which should be materialized or cheap to recompute.

    ``variants`` has one entry per labeling.
    """

    points: DataFrame
    dimensions: int
    variants: Sequence[int] = (ALL_FEATURES,)
    tile_points: int = TILE_POINTS
    max_broadcast_values: int = MAX_BROADCAST_VALUES

    @cached_property
    def _groups(self) -> DataFrame:
        schema = f"{_GROUP_SCHEMA}, points BIGINT, first_id BIGINT, size DOUBLE, total ARRAY<DOUBLE>"
        sums = aggregate(
            map_batches(
                self.points.select(*POINT_COLUMNS, "labels"),
                partial(_group_sums, self.variants),
                schema,
            ),
            _GROUP_KEY,
            points="sum(points)",
            first_id="min(first_id)",
            size="sum(size)",
            total=sql.aggregate_elementwise("sum", "total", self.dimensions),
        )
        return materialize(
            sums.selectExpr("*", "transform(total, x -> x / size) AS centre").drop(
                "total"
            )
        )

    @cached_property
    def _totals(self) -> list[Row]:
        """Totals collected to the driver: one row per labeling, regardless of the number of groups."""
        mean = sql.array(
            f"sum(centre[{i}] * size) / sum(size)" for i in range(self.dimensions)
        )
        totals = aggregate(
            self._groups,
            LABELING_KEY,
            points="sum(points)",
            rows="sum(size)",
            groups="count(*)",
            mean=mean,
        )
        return totals.collect()

    def _most(self, total: str) -> float:
        return max((row[total] for row in self._totals), default=1)

    @cached_property
    def _members(self) -> DataFrame:
        """One row per point and labeling, with the group ``size`` and the distance to the centroid (``gap``)."""
        points = self.points.select(*POINT_COLUMNS, "labels")
        groups = self._groups.select(*_GROUP_KEY, "size", "centre")
        if self._are_few_groups:
            centroids_bc = points.sparkSession.sparkContext.broadcast(
                to_rows(groups.toArrow().sort_by("label"))
            )
            schema = f"{_GROUP_SCHEMA}, point_id BIGINT, weight DOUBLE, size DOUBLE, gap DOUBLE"
            compute_distances = partial(_distances_to_centres, self.variants)
            return map_batches(
                points,
                lambda batch: compute_distances(centroids_bc.value, batch),
                schema,
            )
        exploded = points.selectExpr(
            *POINT_COLUMNS, "posexplode(labels) AS (place, label)"
        )
        joined = lookup_join(
            exploded.selectExpr("*", "bigint(place) AS labeling"),
            groups,
            _GROUP_KEY,
            "inner",
        )
        masked_vector = zero_at_index(
            "vector", f"{sql.literal(list(self.variants))}[place]"
        )
        return with_columns_no_pushdown(joined, gap=distance(masked_vector, "centre"))

    @cached_property
    def _scattered(self) -> DataFrame:
        """The groups with their mean distance to the centroid (``scatter``) and sum of squares (``within_ss``)."""
        has_spread = f"if(max(gap) > {_COINCIDENT}, 1, 0)"
        scatter = f"{has_spread} * sum(gap * weight) / sum(weight)"
        within_ss = f"{has_spread} * sum(gap * gap * weight)"
        groups = self._groups.join(
            aggregate(self._members, _GROUP_KEY, scatter=scatter, within_ss=within_ss),
            _GROUP_KEY,
        )
        return materialize(groups)

    @property
    def _are_few_groups(self) -> bool:
        return (
            sum(row.groups for row in self._totals) * self.dimensions
            <= self.max_broadcast_values
        )

    def _outlines(self) -> list[Rows]:
        """Collect, per labeling, the size, centroid and variance of the largest groups that fit the broadcast limit."""
        groups = self._scattered
        if not self._are_few_groups:
            groups = groups.orderBy(groups["size"].desc(), *_GROUP_KEY).limit(
                self.max_broadcast_values // self.dimensions
            )
        stats_df = groups.selectExpr(
            *_GROUP_KEY, "size", "centre AS vector", "within_ss / size AS spread"
        )
        stats = to_rows(stats_df.toArrow().sort_by("label"))
        return [
            take(stats, stats["labeling"] == labeling)
            for labeling in range(len(self.variants))
        ]

    def separation(self) -> DataFrame:
        """Return ``first_id``, ``size``, ``scatter``, ``within_ss``, ``between_ss`` and ``worst_ratio`` per group."""
        groups = self._scattered
        num_parts = self._most("groups") / min(self.tile_points, _TILE_CENTRES)
        global_means = {row.labeling: np.array(row.mean) for row in self._totals}
        metrics = ("size", "scatter", "within_ss", "between_ss")
        schema = f"{_GROUP_SCHEMA}, first_id BIGINT, {', '.join(f'{name} DOUBLE' for name in (*metrics, 'ratio'))}"
        kernel = partial(_compare_groups, global_means)
        comparisons = map_tiles(
            groups,
            groups,
            LABELING_KEY,
            "label",
            (1, num_parts, num_parts),
            kernel,
            schema,
        )
        tile_invariant_aggs = {name: f"max({name})" for name in ("first_id", *metrics)}
        return aggregate(
            comparisons,
            _GROUP_KEY,
            **tile_invariant_aggs,
            worst_ratio="nullif(max(ratio), -1D)",
        )

    def _sample_of_groups(self, per_group: int) -> DataFrame:
        """Sample each point at a rate set by its smallest group, oversampling outliers that could skew a mean."""
        probability_expr = (
            f"weight * {per_group} / size * greatest(1D, gap / sqrt({self.dimensions}))"
        )
        sampled = self._members.selectExpr(
            "point_id", f"{probability_expr} AS chance"
        ).filter(_is_sampled(seed=4))
        probabilities = aggregate(sampled, ["point_id"], chance="max(chance)")
        return materialize(
            _reweight_sample(self.points.join(probabilities, "point_id"))
        )

    def _bundled(self, others: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a partition key to rows that need multiple partitions, and list the groups that may span several.

        The key, ``bundle``, is the row's largest small group, so nested small groups are co-located and can be fully
        aggregated in one partition. ``sizes`` lets a tile detect complete groups; ``gaps`` holds the centroid distances.
        """
        join_keys = ["point_id"]
        is_small_group = f"size <= {self.tile_points // 8}"
        sorted_groups_expr = (
            "sort_array(collect_list(struct(labeling, size, float(gap) AS gap)))"
        )
        partition_keys = aggregate(
            self._members.join(others.select(*join_keys), join_keys, "left_semi"),
            join_keys,
            bundle=f"coalesce(max_by(label, struct(size, labeling)) FILTER (WHERE {is_small_group}), point_id)",
            sizes=f"{sorted_groups_expr}.size",
            gaps=f"{sorted_groups_expr}.gap",
        )
        keyed_points = materialize(others.hint("merge").join(partition_keys, join_keys))
        memberships = keyed_points.selectExpr(
            "bundle", "posexplode(labels) AS (labeling, label)"
        )
        return keyed_points, aggregate(
            memberships, _GROUP_KEY, spans="min(bundle) < max(bundle)"
        ).filter("spans")

    def _strips_to_fill_cores(
        self, num_distances: float, num_parts: float = 1
    ) -> float:
        cores = self.points.sparkSession.sparkContext.defaultParallelism
        return min(
            cores / max(num_parts, 1),
            num_distances * len(set(self.variants)) / _MIN_TILE_DISTANCES,
        )

    def _shares(self, points_per_part: float) -> list[dict]:
        """Split the variants round-robin so each task costs about as much as one variant on a full tile."""
        unique_variants = sorted(set(self.variants))
        num_tasks = math.ceil(
            len(unique_variants) * (points_per_part / self.tile_points) ** 2
        )
        return [{"only": unique_variants[i::num_tasks]} for i in range(num_tasks)]

    def _exact_means(self) -> DataFrame:
        """Compute each point's exact mean distances from tiles of partition pairs, or from strips for small inputs.

        Tiles emit a partial sum for each partition that holds members of a point's candidate nearest groups. Points are
        therefore range-partitioned by label, coarsest labeling first, so each group spans as few partitions as possible.
        """
        points = self.points.select(*POINT_COLUMNS, "labels")
        num_points = self._most("points")
        sc = points.sparkSession.sparkContext
        variants = self.variants
        cores = sc.defaultParallelism
        num_parts = max(
            math.ceil(num_points / self.tile_points),
            min(cores, _MAX_PARTS_FOR_CORES, num_points // _MIN_PART_POINTS),
        )
        if num_parts == 1:
            num_strips = max(
                self._strips_to_fill_cores(num_points**2),
                2 * num_points * len(variants) / _MAX_TILE_SUMS,
            )
            kernel = partial(sums_to_groups, variants)
            return _compute_mean_distances(
                map_tiles(
                    points,
                    points,
                    [],
                    "point_id",
                    (1, num_strips, 1),
                    kernel,
                    _SUMS_SCHEMA,
                )
            )
        group_stats_bc = sc.broadcast(self._outlines())

        def bind_group_stats(func: Callable) -> Callable:
            return lambda *args, **kwargs: func(
                variants, group_stats_bc.value, *args, **kwargs
            )

        coarsest_first = sorted(
            self._totals, key=lambda row: (row.groups, row.labeling)
        )
        partial_sums = map_part_pairs(
            points if self._are_few_groups else self._bundled(points)[0].drop("bundle"),
            sql.array(
                [*(f"labels[{row.labeling}]" for row in coarsest_first), "point_id"]
            ),
            num_parts,
            bind_group_stats(parcels_of_sums),
            PARTIAL_SUMS_SCHEMA,
            bind_group_stats(prepared_part),
            bind_group_stats(parcels_from_afar),
            self._shares(num_points / num_parts),
        )
        partition_cols = ["home", *LABELING_KEY]
        shuffled = partial_sums.repartition(
            4 * max(cores, num_parts), *partition_cols
        ).sortWithinPartitions(*partition_cols)
        return shuffled.mapInArrow(mean_distances, MEANS_SCHEMA)

    def _sampled_sums(self, sampling: SamplingConfig) -> DataFrame:
        """Sum distances from sampled queries to sampled group members, with inverse probability weighting on both."""
        queries = references = self.points.select(*POINT_COLUMNS, "labels")
        num_queries = num_references = self._most("points")
        if num_queries > sampling.queries:
            candidates = queries.selectExpr(
                "*", f"weight * {sampling.queries / self._most('rows')}D AS chance"
            )
            queries = _reweight_sample(candidates.filter(_is_sampled(seed=3)))
            num_queries = sampling.queries
        if num_references > 2 * sampling.per_group:
            references = self._sample_of_groups(sampling.per_group)
            num_references = references.count()

        num_parts = num_references / self.tile_points
        queries = queries.selectExpr("*", "point_id AS bundle")
        references, spanning_groups = (
            self._bundled(references)
            if num_parts > 1
            else (references.selectExpr("*", "0L AS bundle"), None)
        )
        sums_per_query = 2 * len(self._totals) + (
            spanning_groups.count() if num_parts > 1 else 0
        )
        min_strips = self._strips_to_fill_cores(num_queries * num_references, num_parts)
        num_strips = max(
            num_queries / self.tile_points,
            num_queries * sums_per_query / _MAX_TILE_SUMS,
            min_strips,
        )
        kernel = partial(sums_to_groups, self.variants)
        sums = map_tiles(
            queries,
            references.drop("gaps"),
            [],
            "bundle",
            (1, num_strips, num_parts),
            kernel,
            _SUMS_SCHEMA,
        )
        return _merge_tile_sums(sums) if num_parts > 1 else sums

    def silhouettes(self, sampling: SamplingConfig | None = None) -> DataFrame:
        """Return ``own_distance``, ``other_distance`` and ``silhouette`` for each point and labeling.

        The exact value requires all pairwise distances. They are summed per group within tiles of bounded size,
        but the computation is still quadratic; ``sampling`` makes its cost independent of the table size.
        """
        means = (
            _compute_mean_distances(self._sampled_sums(sampling))
            if sampling
            else self._exact_means()
        )
        ratio = "try_divide(other_distance - own_distance, greatest(other_distance, own_distance))"
        return means.selectExpr(
            "*",
            f"if(other_distance IS NULL, NULL, coalesce({ratio}, 0D)) AS silhouette",
        )

    def _with_silhouette(
        self, labelings: DataFrame, sampling: SamplingConfig | None
    ) -> DataFrame:
        means = aggregate(
            self.silhouettes(sampling),
            LABELING_KEY,
            mean="sum(silhouette * weight) / sum(weight)",
        )
        return labelings.join(means, LABELING_KEY, "left").selectExpr(
            "*", "if(scorable, mean, NULL) AS silhouette"
        )

    def mean_silhouette(self, sampling: SamplingConfig | None = None) -> DataFrame:
        """Return ``row_count``, ``n_clusters`` and the mean ``silhouette`` (NULL if undefined) for each labeling."""
        return self._with_silhouette(_summarize_labelings(self._groups), sampling).drop(
            "scorable", "mean"
        )

    def summary(self, sampling: SamplingConfig | None = None) -> DataFrame:
        """Return ``mean_silhouette`` plus ``davies_bouldin``, ``calinski_harabasz``, ``inertia`` and ``total_ss``."""
        dispersion = _summarize_labelings(
            self.separation(),
            k="count(*)",
            ratio="avg(worst_ratio)",
            apart="sum(between_ss)",
            inertia="sum(within_ss)",
        )
        return self._with_silhouette(dispersion, sampling).selectExpr(
            *LABELING_KEY,
            "row_count",
            "n_clusters",
            "silhouette",
            "if(scorable, ratio, NULL) AS davies_bouldin",
            """CASE WHEN NOT scorable THEN NULL WHEN inertia = 0 THEN 1D
                    ELSE (apart / (k - 1)) / (inertia / (row_count - k)) END AS calinski_harabasz""",
            "inertia",
            "inertia + apart AS total_ss",
        )
