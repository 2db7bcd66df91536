"""Traffic metrics derived from speeds."""

from streetflux.functions.sql import double

# Minimum congestion index for each level of service; anything lower is F.
GRADE_THRESHOLDS = {"A": 0.9, "B": 0.7, "C": 0.5, "D": 0.3, "E": 0.1}
# Reference distance for crossing time, regardless of the road's length.
CROSSING_KM = 0.5
# Vehicles per hour, per lane, per km/h of free-flow speed.
VOLUME_FACTOR = 0.8


def congestion_index(speed: str, free_flow: str) -> str:
    """Compute the ratio of speed to free-flow speed: uncapped, lower is worse, and 1 if free-flow speed is 0."""
    return f"CASE WHEN {free_flow} = 0 THEN 1D ELSE {speed} / {free_flow} END"


def crossing_time_seconds(speed: str) -> str:
    """Compute the seconds needed to travel ``CROSSING_KM``, or NULL if the speed is 0."""
    return f"CASE WHEN {speed} <> 0 THEN {double(CROSSING_KM)} / {speed} * 3600 END"


def level_of_service(index: str) -> str:
    """Map a congestion index to a level of service from A to F."""
    cases = " ".join(
        f"WHEN {index} >= {double(threshold)} THEN '{grade}'"
        for grade, threshold in GRADE_THRESHOLDS.items()
    )
    return f"CASE {cases} ELSE 'F' END"


def is_congested(grade: str) -> str:
    """Check whether a level of service indicates heavy congestion."""
    return f"({grade} IN ('E', 'F'))"


def traffic_volume(speed: str, free_flow: str, lanes: str) -> str:
    """Estimate vehicles per hour. Returns 0 if either speed is zero or negative, and NULL on BIGINT overflow."""
    volume = f"rint({lanes} * {free_flow} * {double(VOLUME_FACTOR)})"
    return f"""CASE WHEN {speed} <= 0 OR {free_flow} <= 0 THEN 0L
                    WHEN {volume} < {double(2.0**63)} THEN try_cast({volume} AS BIGINT) END"""
