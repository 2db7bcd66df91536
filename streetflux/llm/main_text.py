"""Main-text extraction: a decision tree classifies each text block as content or boilerplate. No shuffle is needed."""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.block_features import extract_block_features
from streetflux.llm.corpus import map_large_rows, split_batches
from streetflux.llm.decision_tree import Tree
from streetflux.llm.html_blocks import extract_text_blocks
from streetflux.llm.labelled_pages import generate_labelled_pages

MAX_LABELLED_PAGES = 1000
MAX_DEPTH = 14
MIN_LEAF_BLOCKS = 3

_HTML_EXPR = "make_valid_utf8(coalesce(html, '')) AS html"


def _fit(pages: Iterable[tuple[str, str]], max_depth: int, min_leaf: int) -> Tree:
    features = [extract_block_features([])]
    labels = []
    for html, text in pages:
        blocks, content_lines = extract_text_blocks(html), {
            " ".join(line.split()) for line in text.split("\n")
        }
        features.append(extract_block_features(blocks))
        labels += [block.text in content_lines for block in blocks]
    return Tree.fit(
        np.concatenate(features), np.array(labels, bool), max_depth, min_leaf
    )


@cache
def default_classifier() -> Tree:
    """Return the decision tree trained on the synthetic pages from ``generate_labelled_pages``."""
    return _fit(generate_labelled_pages(), MAX_DEPTH, MIN_LEAF_BLOCKS)


def train_classifier(
    labelled: DataFrame,
    max_pages: int = MAX_LABELLED_PAGES,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = MIN_LEAF_BLOCKS,
) -> Tree:
    """Train a block classifier on ``(html, text)`` rows, where ``text`` lists the main content blocks, one per line.

    At most ``max_pages`` pages are used, sampled by hash. Rows with NULL ``text`` are skipped as unlabelled.
    """
    hashed = labelled.filter("text IS NOT NULL").selectExpr(
        "xxhash64(html, text) AS draw", _HTML_EXPR, "text"
    )
    return _fit(
        hashed.orderBy("draw").limit(max_pages).drop("draw").collect(),
        max_depth,
        min_leaf,
    )


def extract_page_text(html: str, classifier: Tree) -> str:
    """Return the blocks of a page that ``classifier`` predicts are main content, one per line."""
    blocks = extract_text_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, classifier.predict(extract_block_features(blocks))
        )
    )


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, even if its id is NULL or duplicated.

    Character references are decoded, whitespace within a block is collapsed, and blocks are output in page order, one
    per line. NULL, empty and boilerplate-only pages produce an empty string. Malformed HTML never raises an error.
    Other columns are ignored. Each page is loaded in full, using about ten times its size in memory.
    """
    classifier = classifier or default_classifier()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = [
                extract_page_text(html, classifier)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", _HTML_EXPR
    )
    return map_large_rows(
        input_df, extract_partition, "page_id BIGINT, url STRING, text STRING"
    )
