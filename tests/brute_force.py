"""Brute-force NumPy reference implementations of the study's algorithms, used to verify the Spark operators."""

import numpy as np
import pandas as pd

from streetflux.operators.features import EXCLUDED_COLUMNS


def standardise_features(
    table: pd.DataFrame, fit_mask: pd.Series | None = None
) -> pd.DataFrame:
    """Return the median-imputed, standardised features, indexed by ascending ``row_id``."""
    features = table.select_dtypes("number").drop(
        columns=list(EXCLUDED_COLUMNS), errors="ignore"
    )
    features = features.astype(float).replace([np.inf, -np.inf], np.nan)
    fit_rows = slice(None) if fit_mask is None else fit_mask
    imputed = features.fillna(features[fit_rows].median())[
        features[fit_rows].dropna(axis=1, how="all").columns
    ]
    std = imputed[fit_rows].std(ddof=0).where(imputed[fit_rows].nunique() > 1, 1)
    return (
        ((imputed - imputed[fit_rows].mean()) / std)
        .set_index(table["row_id"])
        .sort_index()
    )


def pairwise_distances(
    vectors: np.ndarray, others: np.ndarray | None = None
) -> np.ndarray:
    others = vectors if others is None else others
    chunks = np.array_split(vectors, 1 + len(vectors) * others.size // 2**20)
    return np.vstack(
        [np.linalg.norm(chunk[:, None] - others[None], axis=2) for chunk in chunks]
    )


def dbscan(
    vectors: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run DBSCAN in row order and return the cluster labels (-1 for noise) and the core point mask."""
    adjacency = pairwise_distances(vectors) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(vectors), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed], stack = labels.max() + 1, [seed]
            while stack:
                neighbours = np.flatnonzero(adjacency[stack.pop()] & (labels < 0))
                labels[neighbours] = labels[seed]
                stack.extend(neighbours[is_core[neighbours]])
    return labels, is_core


def silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    distances = pairwise_distances(vectors)
    scores = []
    unique_labels = set(labels)
    for row, label in enumerate(labels):
        in_cluster = labels == label
        intra = distances[row, in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter = min(
            distances[row, labels == other].mean() for other in unique_labels - {label}
        )
        scores.append(
            0.0
            if in_cluster.sum() == 1 or max(intra, inter) == 0
            else (inter - intra) / max(intra, inter)
        )
    return np.array(scores)


def means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (
            (
                vectors
                - means(vectors, labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()
    )


def compute_cluster_scores(vectors: np.ndarray, labels: np.ndarray) -> tuple:
    """Return the cluster count and the silhouette, Davies-Bouldin and Calinski-Harabasz scores. Label -1 is noise."""
    groups = np.unique(labels, return_inverse=True)[1]
    n_clusters = len(set(labels) - {-1})
    k = groups.max() + 1
    n = len(labels)
    if n_clusters < 2 or k == n:
        return n_clusters, None, None, None
    centroids = means(vectors, groups)
    scatter = np.array(
        [
            pairwise_distances(vectors[groups == group], centroids[[group]]).mean()
            for group in range(k)
        ]
    )
    distances = pairwise_distances(centroids)
    max_similarity = (
        (scatter[:, None] + scatter) / np.where(distances > 0, distances, np.inf)
    ).max(axis=1)
    within_ss = inertia(vectors, groups)
    between_ss = inertia(vectors, np.zeros(n)) - within_ss
    variance_ratio = between_ss / (k - 1) / (within_ss / (n - k)) if within_ss else 1.0
    return (
        n_clusters,
        float(silhouettes(vectors, labels).mean()),
        float(max_similarity.mean()),
        float(variance_ratio),
    )


def best_inertia(vectors: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the lowest inertia over ``restarts`` runs of Lloyd's algorithm with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(restarts):
        centroids = vectors[[rng.integers(len(vectors))]]
        while (
            len(centroids) < k
            and (costs := pairwise_distances(vectors, centroids).min(axis=1) ** 2).any()
        ):
            centroids = np.vstack(
                [centroids, vectors[rng.choice(len(vectors), p=costs / costs.sum())]]
            )
        for _ in range(40):
            labels = pairwise_distances(vectors, centroids).argmin(axis=1)
            centroids = means(vectors, labels)
        inertias.append(inertia(vectors, labels))
    return min(inertias)
