"""Identify requests that have not yet received a valid response."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetflux.operators.frames import aggregate


def summarize_attempts(decoded: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return each request's attempt count (``tries``), ``last_status`` and whether any reply was valid (``settled``)."""
    replies = decoded.selectExpr(
        *request_keys, "reply_id", "status", "rejection IS NULL AS usable"
    ).distinct()
    return aggregate(
        replies,
        request_keys,
        tries="count(*)",
        last_status="max_by(status, reply_id)",
        settled="bool_or(usable)",
    )


def find_unresolved_requests(
    expected: DataFrame, attempts: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the ``expected`` requests that have no successful attempt, with their ``tries`` and ``last_status``."""
    unresolved = expected.join(
        attempts.hint("merge"), list(request_keys), "left"
    ).filter("settled IS NOT TRUE")
    return unresolved.selectExpr(
        *expected.columns, "coalesce(tries, 0) AS tries", "last_status"
    )
