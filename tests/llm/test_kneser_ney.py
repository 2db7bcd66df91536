"""Test the Spark Kneser-Ney models against a recursive reference implementation."""

import math
import re
import sys
from collections import Counter, defaultdict

import pytest
from pytest import approx

from streetflux.llm.hash_arrays import ShardingConfig
from streetflux.llm.kneser_ney import LanguageModels
from tests.llm.corpora import generate_text

ORDER = 3
TRAINING_TEXTS = {
    "aa": [generate_text(1, 60), generate_text(2, 9), "😀 1984"],
    "bb": [generate_text(3, 200, "bb")],
    "tiny": ["x"],
}
EVALUATION_TEXTS = [
    generate_text(4, 30),
    generate_text(5, 30, "bb"),
    "x",
    "never seen: ж😀 2/9",
]


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str], modified: bool):
        counts = {ORDER: Counter(ngram for text in texts for ngram in self.grams(text))}
        for order in range(ORDER - 1, 0, -1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.after, self.discounts = defaultdict(dict), {}
        for order, ngram_counts in counts.items():
            n = Counter(ngram_counts.values())
            for count_bucket in (1, 2, 3):
                k = count_bucket if modified else 1
                estimate = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1]
                    else 0
                )
                self.discounts[order, count_bucket] = (
                    estimate if 0 < estimate < k else k / 2
                )
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def grams(text: str) -> list[str]:
        padded = "^" * (ORDER - 1) + re.sub("[0-9]", "0", text)
        return [padded[start : start + ORDER] for start in range(len(text))]

    def probability(self, ngram: str) -> float:
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = {
            char: self.discounts[len(ngram), min(count, 3)]
            for char, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (
            (discounted_count + sum(discounts.values()) * lower_order_prob)
            / sum(counts.values())
            if counts
            else lower_order_prob
        )

    def entropy(self, text: str) -> float:
        return -sum(
            math.log2(self.probability(ngram)) for ngram in self.grams(text)
        ) / len(text)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS["aa"], modified=True)
    vocabulary = set(model.after[""])
    unseen_mass = (sys.maxunicode + 1 - len(vocabulary)) * model.probability("kaж")
    assert sum(
        model.probability("ka" + char) for char in vocabulary
    ) + unseen_mass == approx(1)


@pytest.mark.parametrize(
    "modified, sharding",
    [
        (False, ShardingConfig()),
        (True, ShardingConfig()),
        (True, ShardingConfig(25, 60)),
    ],
)
def test_entropies_match_reference_regardless_of_shard_and_cache_size(
    spark, modified, sharding
):
    rows = [
        (model, text)
        for model, texts in TRAINING_TEXTS.items()
        for text in [*texts, ""]
    ]
    models = LanguageModels(
        spark.createDataFrame(rows, "model STRING, text STRING"),
        ORDER,
        modified,
        sharding,
    )
    model_names = ["aa", "aa", "unknown", "bb", "bb"]
    docs = spark.createDataFrame(
        zip(range(5), model_names, [*EVALUATION_TEXTS, ""]),
        "doc_id BIGINT, model STRING, text STRING",
    )
    expected = {
        (doc_id, model): ReferenceKneserNeyModel(texts, modified).entropy(text)
        for model, texts in TRAINING_TEXTS.items()
        for doc_id, text in enumerate(EVALUATION_TEXTS)
    }
    for method, expected_keys in (models.all_entropies, expected), (
        models.own_entropies,
        [(0, "aa"), (1, "aa"), (3, "bb")],
    ):
        actual = {
            (row.doc_id, row.model): row.entropy for row in method(docs).collect()
        }
        assert actual == approx({key: expected[key] for key in expected_keys}, rel=1e-6)
