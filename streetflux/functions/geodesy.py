"""Positions and distances on the WGS-84 ellipsoid, in kilometres.

Nearby points are compared by the chord distance between their earth-centred, earth-fixed (ECEF) coordinates. This
needs no trigonometry per pair and has no discontinuity at the poles or the antimeridian. At half a kilometre the
chord is 0.0001 mm shorter than the geodesic.
"""

from collections.abc import Sequence

from streetflux.functions.sql import double, let

# The WGS-84 ellipsoid.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

AXES = ("x", "y", "z")
# Up to this chord length, a circular arc approximates the geodesic to within 0.1 mm.
_ARC_LIMIT_KM = 200
_BISECTIONS = 48

_A = double(EQUATOR_RADIUS_KM)
_F = double(FLATTENING)
_E2 = double(FLATTENING * (2 - FLATTENING))
_SECOND_E2 = double(1 / (1 - FLATTENING) ** 2 - 1)


def is_valid_position(lat: str, lon: str) -> str:
    """Check whether coordinates are in range. Returns false, never NULL, for missing or NaN values."""
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def _normal_radius(lat: str) -> str:
    return f"({_A} / sqrt(1 - {_E2} * pow(sin(radians({lat})), 2)))"


def to_ecef(lat: str, lon: str) -> dict[str, str]:
    """Convert a surface position to ECEF ``x``, ``y`` and ``z`` coordinates."""
    axis_distance = f"{_normal_radius(lat)} * cos(radians({lat}))"
    return {
        "x": f"({axis_distance} * cos(radians({lon})))",
        "y": f"({axis_distance} * sin(radians({lon})))",
        "z": f"({_normal_radius(lat)} * (1 - {_E2}) * sin(radians({lat})))",
    }


def ecef_components(point: str) -> list[str]:
    """Return the three coordinates of a struct built from ``to_ecef``."""
    return [f"{point}.{axis}" for axis in AXES]


def _subtract(left: Sequence[str], right: Sequence[str]) -> list[str]:
    return [f"({a} - {b})" for a, b in zip(left, right)]


def _dot(left: Sequence[str], right: Sequence[str]) -> str:
    return "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right)) + ")"


def chord_km(point1: str, point2: str) -> str:
    """Compute the straight-line distance between two ECEF points."""
    delta = _subtract(ecef_components(point1), ecef_components(point2))
    return f"sqrt{_dot(delta, delta)}"


def distance_to_segment_km(point: str, start: str, end: str) -> str:
    """Compute the minimum distance from an ECEF point to a short segment, which may have zero length."""
    offset = _subtract(ecef_components(point), ecef_components(start))
    direction = _subtract(ecef_components(end), ecef_components(start))
    fraction = f"least(1D, greatest(0D, {_dot(offset, direction)} / greatest({_dot(direction, direction)}, 1e-300D)))"
    delta = _subtract(offset, [f"{fraction} * {component}" for component in direction])
    return "sqrt(" + " + ".join(f"pow({component}, 2)" for component in delta) + ")"


def _vincenty_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Solve Vincenty's (1975) inverse problem by bisection, which also converges for antipodal points."""
    endpoint_bindings = {
        "_u1": f"atan((1 - {_F}) * tan(radians({lat1})))",
        # The azimuth is undefined for exactly opposite latitudes, so shift one endpoint by a few millimetres.
        "_u2": f"atan((1 - {_F}) * tan(radians({lat2}))) + if(abs({lat1} + {lat2}) < 1e-8D, 5e-10D, 0D)",
        "_span": f"radians(180 - abs(180 - abs({lon2} - {lon1})))",
    }
    sphere_bindings = {
        "_to": """named_struct('east', cos(_u2) * sin(_lambda),
                               'north', cos(_u1) * sin(_u2) - sin(_u1) * cos(_u2) * cos(_lambda),
                               'up', sin(_u1) * sin(_u2) + cos(_u1) * cos(_u2) * cos(_lambda))""",
        "_arc": "atan2(hypot(_to.east, _to.north), _to.up)",
        "_sin0": "cos(_u1) * sin(atan2(_to.east, _to.north))",
        "_mid": "cos(2 * atan2(tan(_u1), cos(atan2(_to.east, _to.north))) + _arc)",
    }
    bisection_step = let(
        {
            "_lambda": f"least(pi(), _low + pi() * {_F} / pow(2, _step))",
            **sphere_bindings,
            "_c": f"{_F} / 16 * (1 - _sin0 * _sin0) * (4 + {_F} * (1 + 3 * _sin0 * _sin0))",
        },
        f"""if(_lambda - _span < (1 - _c) * {_F} * _sin0
                  * (_arc + _c * sin(_arc) * (_mid + _c * cos(_arc) * (2 * _mid * _mid - 1))), _lambda, _low)""",
    )
    return let(
        {
            **endpoint_bindings,
            "_lambda": f"aggregate(sequence(1, {_BISECTIONS}), _span, (_low, _step) -> {bisection_step})",
            **sphere_bindings,
            "_k": f"1 - 2 / (sqrt(1 + {_SECOND_E2} * (1 - _sin0 * _sin0)) + 1)",
            "_b": "_k * (1 - 3 * _k * _k / 8)",
        },
        f"""{_A} * (1 - {_F}) * (1 + _k * _k / 4) / (1 - _k)
            * (_arc - _b * sin(_arc) * (_mid + _b / 4 * (cos(_arc) * (2 * _mid * _mid - 1)
                  - _b / 6 * _mid * (4 * pow(sin(_arc), 2) - 3) * (4 * _mid * _mid - 3))))""",
    )


def geodesic_km(
    lat1: str, lon1: str, lat2: str, lon2: str, point1: str, point2: str
) -> str:
    """Compute the geodesic distance between two positions, given as both latitude/longitude and ECEF points.

    Road-scale distances use a circular arc with the surface curvature in the chord's direction. Only much longer
    distances fall back to the more expensive iterative solution.
    """
    chord = chord_km(point1, point2)
    z_ratio_sq = f"pow(({point1}.z - {point2}.z) / {chord}, 2)"
    diameter = f"(2 * {_normal_radius(f'({lat1} + {lat2}) / 2')} / (1 + {_SECOND_E2} * {z_ratio_sq}))"
    return f"""CASE WHEN {chord} = 0 THEN 0D
                    WHEN {chord} <= {_ARC_LIMIT_KM} THEN {diameter} * asin({chord} / {diameter})
                    ELSE {_vincenty_km(lat1, lon1, lat2, lon2)} END"""
