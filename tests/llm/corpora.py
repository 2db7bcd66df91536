"""Small synthetic corpora for the tests."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu na se lo pi an ta".split(),
    "bb": "sch ung ber ein ach ge heit ür ver ß".split(),
    "cc": "eau que oi ré ment ier aux è ou ç".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\0\x02",
    "😀 e\u0301 İ \u2028 \u00a0",
    "a" * 100_000,
    "one two " * 30_000,
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate random words in one language, separated by single spaces."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words in ``text`` with unique placeholder words."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING"
    ).repartition(partitions)


def make_dirty_documents(spark, *conflicting_columns: str) -> DataFrame:
    """Create documents with exact duplicates (id 1), conflicting texts (id 2), a null id and all-null values (id 3)."""
    rows = [(1, generate_text(1, 80), "aa")] * 2 + [
        (2, "a", None),
        (2, "b", None),
        (None, "c", "aa"),
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in conflicting_columns))


def normalise_generated_ids(result: DataFrame) -> DataFrame:
    """Set the ids generated for texts "a" and "c" to 0 in a result derived from ``make_dirty_documents``."""
    return result.selectExpr(
        f"if(doc_id >= {2**62}, 0, doc_id) AS doc_id", "* EXCEPT (doc_id)"
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
