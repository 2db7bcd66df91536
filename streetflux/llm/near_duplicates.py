"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts are joined by an edge if they share an LSH band and their exact weighted Jaccard similarity meets the
threshold. A duplicate class is a connected component of that graph. A bucket's pairs are never materialized:

1. Exact duplicates are collapsed, and texts that provably have no match are filtered out (see ``shingles``).
2. Each text is compared with its pivot, the most typical text in its buckets. This resolves most of a group in
   linear time.
3. Buckets that still contain several classes are pooled and split into bounded tiles, in which all remaining pairs
   are compared. A tile returns at most one edge per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.arrays import (
    lengths_to_offsets,
    distinct,
    flatten_list_array,
    concat_ranges,
    to_list_array,
)
from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    IdSet,
    map_large_rows,
    ensure_unique_doc_ids,
    materialize,
)
from streetflux.llm.shards import SHARD_TEXT_BYTES
from streetflux.llm.shingles import TOLERANCE, compute_weighted_shingles
from streetflux.llm.weighted_minhash import compute_band_keys
from streetflux.operators.components import connected_components
from streetflux.operators.frames import aggregate, lookup_join

_EDGE_SCHEMA = "a BIGINT, b BIGINT"
# Approximate cap on members per tile side. Sides are compared pairwise, so the cap applies even to short texts.
_TILE_MEMBERS = 128
_VECTOR_COLUMNS = ("shingles", "weights", "total")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    Shingles are case-insensitive runs of ``width`` whitespace-separated words. Their IDF is raised to ``idf_power``.
    With the default bands, the false negative rate for a pair exactly at the threshold is three in a million.
    """

    width: int = 5
    threshold: float = 0.8
    idf_power: float = 0.5
    bands: int = 24
    rows: int = 4
    seed: int = 0

    def idf(self, n_texts: int, doc_frequency: str) -> str:
        """Return SQL for the IDF weight of a shingle that occurs in ``doc_frequency`` of ``n_texts`` texts."""
        return f"pow(1 + ln({n_texts} / {doc_frequency}), {self.idf_power}D)"

    def is_reached(
        self, intersection: np.ndarray, total: np.ndarray, other_total: np.ndarray
    ) -> np.ndarray:
        """Check whether weighted Jaccard similarity meets the threshold, given the intersection and total weights."""
        return intersection >= (self.threshold - TOLERANCE) * (
            total + other_total - intersection
        )


def _add_band_keys(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add LSH band keys and total weights, keeping only the shared shingles needed for verification."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (shingles, offsets), (weights, _) = flatten_list_array(
                batch["shingles"]
            ), flatten_list_array(batch["weights"])
            n_shared, total = batch["n_shared"].to_numpy(), np.add.reduceat(
                weights, offsets[:-1]
            )
            shared_weight = np.array(
                [
                    weights[start : start + count].sum()
                    for start, count in zip(offsets, n_shared)
                ]
            )
            rows = np.flatnonzero(
                similarity.is_reached(shared_weight, total, shared_weight)
            )
            keys = np.empty((len(rows), similarity.bands), np.int64)
            for i, row_slice in enumerate(map(slice, offsets[rows], offsets[rows + 1])):
                keys[i] = compute_band_keys(
                    shingles[row_slice],
                    weights[row_slice],
                    similarity.bands,
                    similarity.rows,
                    similarity.seed,
                )
            shared_indices = concat_ranges(offsets[rows], n_shared[rows])
            shared_offsets = lengths_to_offsets(n_shared[rows])
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("doc_id", "rarity", "n_shared")
                    },
                    "buckets": to_list_array(
                        keys.ravel(), np.arange(len(rows) + 1) * similarity.bands
                    ),
                    "shingles": to_list_array(shingles[shared_indices], shared_offsets),
                    "weights": to_list_array(weights[shared_indices], shared_offsets),
                    "total": total[rows],
                }
            )

    schema = """doc_id BIGINT, rarity DOUBLE, n_shared INT, buckets ARRAY<BIGINT>,
        shingles ARRAY<BIGINT>, weights ARRAY<DOUBLE>, total DOUBLE"""
    return map_large_rows(vectors, compute_signatures, schema)


def _select_pivots(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, pivot)``, where ``pivot`` is the lowest ``(rarity, doc_id)`` across the text's buckets."""
    bucket_pivots = aggregate(members, ["bucket"], pivot="min(struct(rarity, doc_id))")
    return aggregate(
        lookup_join(members, bucket_pivots, ["bucket"]), ["doc_id"], pivot="min(pivot)"
    )


def _verify_pivot_pairs(
    pivots: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each text with its pivot and return the pairs that meet the similarity threshold."""
    pairs = pivots.selectExpr("doc_id AS a", "pivot.doc_id AS b").filter("a <> b")
    for side in "ab":
        side_vectors = vectors.selectExpr(
            f"doc_id AS {side}",
            *(f"{name} AS {side}_{name}" for name in _VECTOR_COLUMNS),
        )
        pairs = lookup_join(pairs, side_vectors.hint("merge"), [side])

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection = np.empty(len(batch))
            list_columns = batch.select(
                ["a_shingles", "a_weights", "b_shingles", "b_weights"]
            ).columns
            for row, cells in enumerate(zip(*list_columns)):
                a, a_weights, b, b_weights = (cell.values.to_numpy() for cell in cells)
                _, a_indices, b_indices = np.intersect1d(
                    a, b, assume_unique=True, return_indices=True
                )
                intersection[row] = np.minimum(
                    a_weights[a_indices], b_weights[b_indices]
                ).sum()
            is_match = similarity.is_reached(
                intersection, batch["a_total"].to_numpy(), batch["b_total"].to_numpy()
            )
            yield batch.select(["a", "b"]).filter(is_match)

    return map_large_rows(pairs, verify_pairs, _EDGE_SCHEMA)


def _link_classes_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare cross-class pairs between a tile's two sides, and link each class to its lowest connected class."""
    (shingles, offsets), (weights, _) = flatten_list_array(
        tile["shingles"]
    ), flatten_list_array(tile["weights"])
    initial_classes = tile["class_id"].to_numpy()
    total = tile["total"].to_numpy()
    is_left, pending_right = (
        tile["part"].to_numpy() == tile[side].to_numpy()
        for side in ("left_part", "right_part")
    )
    vocabulary, term_ids = distinct(shingles)
    sizes = np.diff(offsets)
    shared_weight = np.add.reduceat(weights, offsets[:-1])
    classes = initial_classes.copy()
    dense_weights = np.zeros(len(vocabulary))
    for member in np.flatnonzero(is_left):
        pending_right[member] = False
        can_match = similarity.is_reached(
            np.minimum(shared_weight, shared_weight[member]), total, total[member]
        )
        candidates = np.flatnonzero(
            pending_right & can_match & (classes != classes[member])
        )
        if len(candidates):
            member_slice = slice(offsets[member], offsets[member + 1])
            candidate_indices = concat_ranges(offsets[candidates], sizes[candidates])
            dense_weights[term_ids[member_slice]] = weights[member_slice]
            intersection = np.add.reduceat(
                np.minimum(
                    dense_weights[term_ids[candidate_indices]],
                    weights[candidate_indices],
                ),
                lengths_to_offsets(sizes[candidates])[:-1],
            )
            dense_weights[term_ids[member_slice]] = 0
            matched_classes = classes[
                np.r_[
                    member,
                    candidates[
                        similarity.is_reached(
                            intersection, total[candidates], total[member]
                        )
                    ],
                ]
            ]
            classes[np.isin(classes, matched_classes)] = matched_classes.min()
    changed_rows = np.flatnonzero(initial_classes != classes)
    changed_rows = changed_rows[distinct(initial_classes[changed_rows])[0]]
    return pa.table({"a": initial_classes[changed_rows], "b": classes[changed_rows]})


def _find_unresolved_pools(members: DataFrame) -> DataFrame:
    """Return ``(pool, doc_id, class_id, n_shared)`` for members of buckets that still contain several classes.

    The same texts collide in many bands. Buckets with the same minimum pivot form one pool, so those texts are
    shuffled and compared once instead of once per band.
    """
    pools = aggregate(
        members,
        ["bucket"],
        pool="min(pivot).doc_id",
        is_open="min(class_id) < max(class_id)",
    )
    pooled = lookup_join(members, pools.filter("is_open"), ["bucket"], "inner")
    return pooled.select("pool", "doc_id", "class_id", "n_shared").distinct()


def _find_remaining_edges(
    members: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between the classes in each pool.

    Members of a pool's largest class by load need not be compared with each other. All other members (those in
    ``stray_parts``) are compared with the whole pool.
    """
    layouts = aggregate(
        aggregate(
            members,
            ["pool", "class_id"],
            load=f"sum(greatest(n_shared, {tile_shingles // _TILE_MEMBERS}))",
        ),
        ["pool"],
        main_class="max(struct(load, class_id)).class_id",
        stray_parts=f"ceil((sum(load) - max(load)) / {tile_shingles})",
        main_parts=f"ceil(max(load) / {tile_shingles})",
    )
    part_expr = """if(class_id = main_class, stray_parts + pmod(xxhash64(doc_id), main_parts),
        pmod(xxhash64(doc_id), stray_parts))"""
    paired_parts_expr = (
        "sequence(0, stray_parts + if(class_id = main_class, 0, main_parts) - 1)"
    )
    tiles_expr = f"""transform({paired_parts_expr}, other ->
        struct(pool, least(part, other) AS left_part, greatest(part, other) AS right_part, part))"""
    partitioned = lookup_join(members, layouts, ["pool"]).selectExpr(
        "*", f"{part_expr} AS part"
    )
    tile_assignments = aggregate(
        partitioned,
        ["doc_id", "class_id"],
        tiles=f"flatten(collect_list({tiles_expr}))",
    )
    tile_rows = tile_assignments.join(vectors.hint("merge"), "doc_id").selectExpr(
        "class_id", *_VECTOR_COLUMNS, "inline(tiles)"
    )
    by_tile = tile_rows.groupBy("pool", "left_part", "right_part")
    return by_tile.applyInArrow(
        lambda tile: _link_classes_in_tile(tile, similarity), _EDGE_SCHEMA
    )


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    components = connected_components(
        materialize(edges).selectExpr("0L AS graph", "a", "b"), ["graph"]
    )
    return materialize(components.selectExpr("node AS class_id", "root"))


def _merge_classes(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with the root of its connected component."""
    return lookup_join(df, roots, ["class_id"]).selectExpr(
        "* EXCEPT (class_id, root)", "coalesce(root, class_id) AS class_id"
    )


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**17,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return ``(doc_id, class_id, is_duplicate)`` for each document.

    ``class_id`` is the lowest document id in the class, and every other member is flagged as a duplicate. Identical
    texts always share a class and count once in the IDF. NULL is treated as empty text, and a text without words
    matches only identical texts. Document ids are handled by ``ensure_unique_doc_ids``.

    ``tile_shingles`` and ``shard_text_bytes`` control task size and do not affect the result. Each text is loaded in
    full regardless of length, using about 50 bytes of task memory per character.
    """
    texts = ensure_unique_doc_ids(docs.selectExpr(DOC_ID_EXPR, "text")).selectExpr(
        "doc_id", TEXT
    )
    digests = materialize(
        texts.selectExpr(
            "doc_id",
            "unhex(sha2(text, 256)) AS digest",
            "octet_length(text) AS n_bytes",
        )
    )
    canonical_ids = aggregate(digests, ["digest"], class_id="min(doc_id)")
    exact_classes = materialize(
        lookup_join(digests, canonical_ids, ["digest"]).drop("digest")
    )
    n_texts, n_bytes = (
        exact_classes.filter("doc_id = class_id")
        .selectExpr("count(*)", "coalesce(sum(n_bytes), 0)")
        .first()
    )

    unique_texts = IdSet(exact_classes.filter("doc_id <> class_id")).outside(texts)
    idf_fn = partial(similarity.idf, n_texts)
    weighted_shingles = compute_weighted_shingles(
        unique_texts,
        n_bytes,
        similarity.width,
        similarity.threshold,
        idf_fn,
        shard_text_bytes,
    )
    signatures = materialize(_add_band_keys(weighted_shingles, similarity))
    doc_buckets = signatures.selectExpr(
        "doc_id", "doc_id AS class_id", "rarity", "n_shared", "buckets"
    )
    vectors = signatures.select("doc_id", *_VECTOR_COLUMNS)
    pivots = materialize(_select_pivots(_explode_buckets(doc_buckets)))

    pivot_roots = _find_component_roots(
        _verify_pivot_pairs(pivots, vectors, similarity)
    )
    pools = materialize(
        _find_unresolved_pools(
            _explode_buckets(
                _merge_classes(doc_buckets.join(pivots, "doc_id"), pivot_roots)
            )
        )
    )
    remaining_roots = _find_component_roots(
        _find_remaining_edges(pools, vectors, similarity, tile_shingles)
    )
    return _merge_classes(
        _merge_classes(exact_classes, pivot_roots), remaining_roots
    ).selectExpr("doc_id", "class_id", "doc_id <> class_id AS is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each duplicate class, preserving all columns."""
    docs = ensure_unique_doc_ids(docs)
    return IdSet(
        materialize(find_duplicate_classes(docs, similarity).filter("is_duplicate"))
    ).outside(docs)
