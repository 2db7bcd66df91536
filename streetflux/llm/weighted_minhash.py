"""Weighted MinHash using improved consistent weighted sampling (Ioffe 2010). Two weighted sets produce the same
sample with a probability equal to their weighted Jaccard similarity."""

import numpy as np

from streetflux.llm.arrays import mix64

# Elements processed per iteration, sized to keep temporary arrays in the CPU cache.
_SLICE_SIZE = 256


def _bits_to_uniforms(bits: np.ndarray) -> np.ndarray:
    """Convert a matrix of random 64-bit integers into four matrices of uniform values in (0, 1)."""
    uint16_parts = np.moveaxis(bits.view(np.uint16).reshape(*bits.shape, 4), -1, 0)
    return (uint16_parts.astype(np.float32, order="C") + 0.5) / 2**16


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute the weighted MinHash signature of a non-empty set with positive weights.

    Each of the ``n_samples`` values is a hash of the sampled element and its quantization level.
    """
    elements = elements.view(np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    sample_idx = np.arange(n_samples)
    salts = mix64(
        np.arange(seed * n_samples + 1, (seed + 1) * n_samples + 1, dtype=np.uint64)
    )[:, None]
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), _SLICE_SIZE):
        chunk = slice(start, start + _SLICE_SIZE)
        bits = mix64(elements[chunk] ^ salts)
        u = _bits_to_uniforms(bits)
        # Notation follows the paper: r and c are drawn from Gamma(2, 1), and beta is uniform.
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = (mix64(bits) >> 40).astype(np.float32) / 2**24
        level = np.floor(log_weights[chunk] / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        sample = mix64(elements[chunk][min_idx]) + level[sample_idx, min_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(log_a[sample_idx, min_idx] < min_log_a, sample, signature)
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return signature


def compute_band_keys(
    elements: np.ndarray, weights: np.ndarray, bands: int, rows: int, seed: int = 0
) -> np.ndarray:
    """Compute one LSH key per band of ``rows`` samples. Samples are salted by position so keys differ across bands."""
    salted = mix64(
        compute_signature(elements, weights, bands * rows, seed)
        ^ mix64(np.arange(bands * rows, dtype=np.uint64))
    )
    return salted.reshape(bands, rows).sum(axis=1).view(np.int64)
