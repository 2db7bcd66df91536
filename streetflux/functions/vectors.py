"""Arithmetic on vectors stored as arrays of doubles.

Higher-order functions keep the expression size independent of the number of features. Unrolled expressions
produce generated methods too large for the JVM to compile.
"""


def squared_norm(vector: str) -> str:
    """Compute the squared L2 norm of a vector."""
    return f"aggregate({vector}, 0D, (_sum, _x) -> _sum + _x * _x)"


def distance(left: str, right: str) -> str:
    """Compute the Euclidean distance between two vectors."""
    return f"sqrt({squared_norm(f'zip_with({left}, {right}, (_a, _b) -> _a - _b)')})"


def zero_at_index(vector: str, index: str) -> str:
    """Set the element at ``index`` to 0. An out-of-range index leaves the vector unchanged."""
    return f"transform({vector}, (_x, _at) -> if(_at = {index}, 0D, _x))"
