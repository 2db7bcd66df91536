"""Forecast the congestion index with an additive model of lookup tables.

Each ``Term`` is fitted to the residuals of the previous terms, using one partial aggregate and one join over all
training rows. Lookup tables may have a row per segment, so they stay distributed. Huber weights downweight large
residuals, so the model approximately minimizes the absolute error.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.operators.frames import aggregate, lookup_join
from streetflux.session import materialize


class Term(NamedTuple):
    """An effect per value of the SQL ``keys``, shrunk towards 0 by ``prior`` pseudo-observations with zero effect.

    The effect is added directly or, if ``scales_profile`` is set, multiplied by the ``profile`` terms' prediction.
    """

    keys: tuple[str, ...]
    prior: float
    profile: bool = False
    scales_profile: bool = False


_HOUR = "hour(snapshot_ts)"
# Ordered from coarse to fine, so that an unseen segment still gets the effects of its hour, weather and area.
TERMS = (
    Term((_HOUR,), 5, profile=True),
    Term((_HOUR, "minute(snapshot_ts) DIV 15"), 20, profile=True),
    Term((_HOUR, "weekday(snapshot_ts) > 4"), 50, profile=True),
    Term((f"floor(log2(1 + {sql.finite_or_null('precipitation_sum')}))",), 20),
    Term(("frc",), 50),
    Term(("rint(lat * 100)", "rint(lon * 100)"), 20),
    Term(("lat", "lon"), 3),
    Term(("lat", "lon"), 5, scales_profile=True),
    Term(("segment_id",), 10),
)
# Residuals up to this magnitude get full weight.
_HUBER_DELTA = 0.15
# Normalizes the profile so that priors have the same scale for additive and profile-scaling terms.
_PROFILE_UNIT = 0.1


def _exact_sum(expr: str) -> str:
    """Return a SQL expression for a fixed-point sum, whose result is independent of row order."""
    return f"double(sum(cast({expr} AS DECIMAL(18, 9))))"


def _scale_factor_expr(term: Term) -> str:
    return f"(_profile / {_PROFILE_UNIT}D)" if term.scales_profile else "1D"


def _with_term_key(df: DataFrame, term: Term) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{sql.struct({f'k{idx}': key for idx, key in enumerate(term.keys)})} AS _key",
    )


def _with_effect(df: DataFrame, term: Term, effects_df: DataFrame) -> DataFrame:
    effect = f"coalesce(_effect, 0D) * {_scale_factor_expr(term)}"
    return lookup_join(_with_term_key(df, term), effects_df, ["_key"]).selectExpr(
        "* EXCEPT (_key, _effect, _profile, predicted_index)",
        f"_profile + {effect if term.profile else 0} AS _profile",
        f"predicted_index + {effect} AS predicted_index",
    )


class Forecaster:
    """Fits a model of ``congestion_index`` to ``training_df``, using ``baseline`` as the initial prediction.

    NULL is treated as a regular key, and keys not seen in training have no effect. Fitting is deterministic and does
    not depend on how the input is partitioned.
    """

    def __init__(
        self, training_df: DataFrame, baseline: float, terms: Sequence[Term] = TERMS
    ):
        self._start = (
            "0D AS _profile",
            f"coalesce({sql.finite_or_null(sql.double(baseline))}, 1D) AS predicted_index",
        )
        self._tables: list[tuple[Term, DataFrame]] = []
        df = training_df.filter(
            f"{sql.finite_or_null('congestion_index')} IS NOT NULL"
        ).selectExpr("*", *self._start)
        residual = "(congestion_index - predicted_index)"
        weight = f"({_HUBER_DELTA}D / greatest(abs({residual}), {_HUBER_DELTA}D))"
        for term in terms:
            if self._tables:
                df = materialize(_with_effect(df, *self._tables[-1]))
            numerator, denominator = (
                _exact_sum(f"{weight} * {expr} * {_scale_factor_expr(term)}")
                for expr in (residual, _scale_factor_expr(term))
            )
            effects_df = aggregate(
                _with_term_key(df, term),
                ["_key"],
                _effect=f"{numerator} / ({denominator} + {sql.double(term.prior)})",
            )
            self._tables.append((term, materialize(effects_df)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite ``predicted_index``, which depends only on the columns referenced by the terms."""
        df = df.selectExpr("*", *self._start)
        for term, effects_df in self._tables:
            df = _with_effect(df, term, effects_df)
        return df.drop("_profile")
