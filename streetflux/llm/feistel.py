"""A keyed permutation of strings of mixed-radix symbols, as a Spark SQL expression."""

from streetflux.functions import sql

STEPS = 10


def permute(symbols: str, radices: str, key: str, inverse: bool = False) -> str:
    """Build SQL that permutes the BIGINT array ``symbols``, where ``symbols[i]`` is less than ``radices[i]``.

    Uses an alternating Feistel network whose halves are the even and odd indices. Each round adds to every symbol of
    one half, modulo its radix, a SHA-256 digest of ``key``, the round number, the index and the entire other half.
    With ``inverse``, the rounds run in reverse order and subtract instead.
    """
    rounds = f"sequence({STEPS - 1}, 0)" if inverse else f"sequence(0, {STEPS - 1})"
    other_half = (
        "array_join(filter(_state, (_symbol, _place) -> _place % 2 <> _step % 2), ',')"
    )
    shift = f"bigint(conv(left(sha2(concat_ws('|', {key}, _step, _place, size(_state), _other), 256), 15), 16, 10))"
    shifted_symbol = (
        f"pmod(_symbol {'-' if inverse else '+'} {shift}, {radices}[_place])"
    )
    round_expr = f"transform(_state, (_symbol, _place) -> if(_place % 2 = _step % 2, {shifted_symbol}, _symbol))"
    initial_state = f"cast({symbols} AS ARRAY<BIGINT>)"
    return f"aggregate({rounds}, {initial_state}, (_state, _step) -> {sql.let({'_other': other_half}, round_expr)})"
