"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions and no shuffle.

Each value is matched by regex, validated, encoded as symbols, permuted by a keyed Feistel network, and rendered in
its original format. The pseudonym is also valid and depends only on the value and the key. Equal values therefore
remain linkable across documents and runs regardless of spacing, and distinct values never collide.

PII kinds are applied sequentially. Replacements are escaped with private-use characters until all kinds have run, so
they cannot be matched again. Matches that fail validation remain available to later kinds.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.feistel import permute
from streetflux.llm.pseudonym_formats import PII_KINDS, PiiKind
from streetflux.operators.frames import with_columns_no_pushdown

_ESCAPE_MARKER = sql.text(chr(0xE000))
_HEX = "'0123456789ABCDEF'"
_SEALED_HEX = sql.text("".join(map(chr, range(0xE001, 0xE011))))


def _escape_value(kind_expr: str, text_expr: str) -> str:
    return f"concat({_ESCAPE_MARKER}, translate(hex(concat({kind_expr}, ':', {text_expr})), {_HEX}, {_SEALED_HEX}), {_ESCAPE_MARKER})"


def _build_replacement(kind: PiiKind, key: str, inverse: bool) -> str:
    """Build SQL for the escaped pseudonym of ``_value``, or NULL if invalid. Unchanged values get an empty kind."""
    derived_key = sql.text(hashlib.sha256(f"{kind.name}:{key}".encode()).hexdigest())
    pseudonym = kind.pseudonym(
        "_value",
        lambda symbols, radices: permute(symbols, radices, derived_key, inverse),
    )
    return sql.let(
        {"_pseudonym": pseudonym},
        _escape_value(f"if(_pseudonym = _value, '', '{kind.name}')", "_pseudonym"),
    )


def _replace_valid_spans(kind: PiiKind, replacement: str) -> str:
    """Build SQL that scans the groups of ``_match`` left to right, greedily replacing the longest valid spans."""
    span_text = "btrim(array_join(transform(sequence(_from, _to), _group -> _groups[_group]), ''), ' -')"
    replaced_span = sql.let(
        {"_value": span_text},
        f"if(_value RLIKE {sql.text(f'^{kind.pattern}$')}, {replacement}, NULL)",
    )
    candidate = sql.struct(
        {
            "text": f"concat({replaced_span}, regexp_extract(_groups[_to], '[ -]?$', 0))",
            "next": "_to + 1",
        }
    )
    candidates = f"transform(sequence(least(_from + {kind.groups}, size(_groups)) - 1, _from), _to -> {candidate})"
    fallback = sql.struct({"text": "_groups[_from]", "next": "_from + 1"})
    step = sql.let(
        {
            "_taken": f"coalesce(get(filter({candidates}, _one -> _one.text IS NOT NULL), 0), {fallback})"
        },
        sql.struct({"text": "concat(_done.text, _taken.text)", "next": "_taken.next"}),
    )
    scan = f"""aggregate(sequence(0, size(_groups) - 1), {sql.struct({"text": "''", "next": "0"})},
        (_done, _from) -> if(_from < _done.next, _done, {step})).text"""
    return sql.let({"_groups": "regexp_extract_all(_match, '[^ -]+[ -]?', 0)"}, scan)


def _pseudonymise_kind(text_expr: str, kind: PiiKind, key: str, inverse: bool) -> str:
    """Build SQL that replaces the valid values of one PII kind in ``text_expr`` with escaped pseudonyms."""
    replacement = _build_replacement(kind, key, inverse)
    if kind.more:
        pattern = sql.text(f"{kind.pattern}(?:{kind.more})*+")
        replace_fn = f"_match -> {_replace_valid_spans(kind, replacement)}"
    else:
        pattern = sql.text(kind.pattern)
        replace_fn = f"_value -> coalesce({replacement}, _value)"
    interleaved = f"zip_with(split({text_expr}, {pattern}), transform(_found, {replace_fn}), (_a, _b) -> concat_ws('', _a, _b))"
    matches = f"regexp_extract_all({text_expr}, {pattern}, 0)"
    return sql.let(
        {"_found": matches},
        f"if(size(_found) > 0, array_join({interleaved}, ''), {text_expr})",
    )


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    inverse: bool = False,
) -> DataFrame:
    """Replace every valid value of ``kinds`` in each row's ``text`` with its pseudonym.

    Adds or overwrites the columns ``pii_kinds`` (the kind of each changed value, in order) and ``n_pii``. Numbers that
    fail validation and texts without PII, including NULL, are left unchanged. Each text is processed in full and
    needs a few times its size in memory.

    Some parts of a value are intentionally preserved: all but the last nine digits of a phone number, the first digit
    of a card number, an IBAN's letters, an email domain and a key's prefix. Dates of any year stay within their
    200-year range (starting at 1900, 1700 and so on).

    Setting ``inverse`` with the same ``key`` restores the original text, except where a format or number sequence is
    ambiguous, such as 03/04/2020. Query plans contain keys derived from ``key``, so protect them like the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    char_classes = list(dict.fromkeys(kind.sign for kind in kinds))
    bindings = {
        "_has": sql.array(
            f"text RLIKE {sql.text(f'[{char_class}]')}" for char_class in char_classes
        )
    }
    when_clauses = (
        f"WHEN _turn = {i} AND _has[{char_classes.index(kind.sign)}] THEN {_pseudonymise_kind('_text', kind, key, inverse)}"
        for i, kind in enumerate(kinds)
    )
    escaped_input = f"replace(text, {_ESCAPE_MARKER}, {_escape_value(sql.text(''), _ESCAPE_MARKER)})"
    apply_kind_fn = f"(_text, _turn) -> CASE {' '.join(when_clauses)} ELSE _text END"
    escaped_output = (
        f"aggregate(sequence(0, {len(kinds) - 1}), {escaped_input}, {apply_kind_fn})"
    )
    unescaped_part = f"if(_at % 2 = 0, concat(':', _part), string(unhex(translate(_part, {_SEALED_HEX}, {_HEX}))))"
    bindings["_parts"] = (
        f"transform(split({escaped_output}, {_ESCAPE_MARKER}), (_part, _at) -> {unescaped_part})"
    )
    bindings["_kinds"] = (
        "array_remove(transform(_parts, _part -> substring_index(_part, ':', 1)), '')"
    )
    output_text = "array_join(transform(_parts, _part -> substr(_part, instr(_part, ':') + 1)), '')"
    result = sql.struct(
        {"text": f"if(size(_kinds) > 0, {output_text}, text)", "pii_kinds": "_kinds"}
    )
    prefilter = sql.text(f"[{''.join(char_classes)}]")
    unchanged = sql.struct({"text": "text", "pii_kinds": "array()"})
    input_df = docs.drop("pii_kinds", "n_pii").selectExpr(
        "struct(* EXCEPT (text)) AS others", "text"
    )
    return with_columns_no_pushdown(
        input_df,
        outcome=f"if(text RLIKE {prefilter}, {sql.let(bindings, result)}, {unchanged})",
    ).selectExpr("others.*", "outcome.*", "bigint(size(outcome.pii_kinds)) AS n_pii")
