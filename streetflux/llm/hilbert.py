"""Sort keys that order vectors along randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_BITS = 8
# Grid width (_SPAN) and maximum random shift (_SHIFT), in standard deviations of a projected coordinate.
_SPAN = 8.0
_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit grid coordinates, as big-endian bytes (Skilling 2004)."""
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & lower_bits & ~invert_mask
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    gray_code = (
        axes.T[:, None, :] >> np.arange(bits - 1, -1, -1, dtype=np.uint8)[:, None] & 1
    )
    return np.packbits(
        np.bitwise_xor.accumulate(gray_code.reshape(len(cells), -1), axis=1), axis=1
    )


@dataclass(frozen=True)
class Curve:
    """An affine map from vectors to a grid indexed by a Hilbert curve."""

    projection: np.ndarray
    offset: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: float, num_axes: int, rng: np.random.Generator
    ) -> "Curve":
        """Sample a curve over random orthogonal directions, given the per-coordinate mean and standard deviation."""
        directions = np.linalg.qr(
            rng.normal(size=(len(mean), min(num_axes, len(mean))))
        ).Q
        projection = directions * 2**_BITS / (_SPAN * std)
        center = 2**_BITS * (
            0.5 + rng.uniform(-_SHIFT, _SHIFT, directions.shape[1]) / _SPAN
        )
        return cls(projection, center - mean @ projection)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key as a row of bytes. Vectors outside the grid are clipped to the nearest cell."""
        return hilbert_keys(
            np.clip(vectors @ self.projection + self.offset, 0, 2**_BITS - 1)
        )
