"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a graph node, connected to the source or sink according to a classifier's log odds that it is
content. Smoothness edges connect blocks that are consecutive or close in the DOM tree, so the cut keeps a single
link between two paragraphs but drops an adjacent list of links. Extraction runs in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stridelake.llm.arrays import Batches, slice_batches
from stridelake.llm.html_blocks import UNMARKED, Block, text_blocks
from stridelake.llm.logistic import SparseMatrix, fit_logistic
from stridelake.llm.min_cut import solve_min_cut
from stridelake.llm.words import cast_id_to_long, sanitize_text

# Log-odds weights for `_extract_block_features`: intercept, log length, link density, sentence-ending punctuation.
DEFAULT_WEIGHTS = (-0.5, 1.0, -5.0, 1.0)

# Log-odds adjustments from markup, and the bounds used to clamp a block's feature score.
_IN_MAIN_REGION, _OUTSIDE_MAIN_REGION = 4.0, -6.0
_IN_DENSEST_PART = 3.5
_OUTSIDE_DENSEST_PART = -2.5
_IN_PROSE_TAG, _IN_FURNITURE = 1.0, -20.0
_LEAST_FOR_LINKS = -6.0
_LEAST_FOR_TEXT = -3.0
_LEAST_FOR_HEADINGS = -1.5
_MOST_SHAPE = 3.0

# Penalties for labelling a block differently from the previous block in the same page, parent and grandparent.
_SMOOTHNESS_COSTS = (0.4, 1.0, 0.2)
_CAPACITY_UNIT = 0.05
_RIDGE = 10.0


def _extract_block_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        math.log(len(block.text) / 60),
        block.link_share,
        float(block.text[-1] in '.!?"”。'),
    )


def _compute_markup_log_odds(blocks: list[Block]) -> Iterator[float]:
    """Yield each block's log-odds adjustment from markup. The main region is the page's articles, falling back to
    its declared main section. If neither exists, the area with the highest text density is the likely content.
    """
    main_region = max(
        (block.box.region for block in blocks if not block.box.furniture),
        default=UNMARKED,
    )
    for block in blocks:
        if block.box.furniture:
            yield _IN_FURNITURE
        elif main_region == UNMARKED:
            yield _IN_DENSEST_PART if block.box.in_densest else _OUTSIDE_DENSEST_PART
        elif block.box.region == UNMARKED:
            yield _OUTSIDE_MAIN_REGION
        else:
            yield _IN_MAIN_REGION if block.box.region == main_region else 0.0


def _score_block(block: Block, markup_score: float, weights: Sequence[float]) -> int:
    score = sum(
        weight * value for weight, value in zip(weights, _extract_block_features(block))
    )
    min_score = (
        _LEAST_FOR_LINKS
        if block.link_share > 0.5
        else _LEAST_FOR_HEADINGS if block.is_heading else _LEAST_FOR_TEXT
    )
    return round(
        (
            min(max(score, min_score), _MOST_SHAPE)
            + markup_score
            + _IN_PROSE_TAG * block.is_prose
        )
        / _CAPACITY_UNIT
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    containers = [[None] * len(blocks), [block.box.container for block in blocks]]
    containers.append([parent.container for parent in containers[-1]])
    for level, cost in zip(containers, _SMOOTHNESS_COSTS):
        previous_idx = {}
        capacity = round(cost / _CAPACITY_UNIT)
        for block_idx, container in enumerate(level):
            if container in previous_idx:
                yield previous_idx[container], block_idx, capacity
            previous_idx[container] = block_idx


def extract_page_text(page: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    """Return a page's content blocks in document order, joined by single spaces."""
    blocks = text_blocks(page)
    scores = [
        _score_block(block, markup_score, weights)
        for block, markup_score in zip(blocks, _compute_markup_log_odds(blocks))
    ]
    labels = solve_min_cut(scores, _build_smoothness_edges(blocks))
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 100_000
) -> tuple[float, ...]:
    """Fit the block classifier, using the pages' own main-content and boilerplate markup as labels.

    Training data is sampled by hash and capped at `max_pages` and `max_blocks`. The weights are regularized towards
    `DEFAULT_WEIGHTS`, so they stay near the defaults with few labelled blocks and equal them with none.
    """

    def extract_examples(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            labelled = []
            for blocks in map(text_blocks, batch["html"].to_pylist()):
                for block, markup_score in zip(
                    blocks, _compute_markup_log_odds(blocks)
                ):
                    if markup_score in (_IN_MAIN_REGION, _IN_FURNITURE):
                        labelled.append(
                            [*_extract_block_features(block), float(markup_score > 0)]
                        )
            yield pa.record_batch(
                {"example": pa.array(labelled, pa.list_(pa.float64()))}
            )

    page_hash = xxhash64("html")
    sampled_pages = (
        pages.select(sanitize_text("html"))
        .filter(pmod(page_hash, lit(pages.count() + 1)) < max_pages)
        .distinct()
    )
    examples = (
        sampled_pages.orderBy(page_hash)
        .limit(max_pages)
        .mapInArrow(extract_examples, "example array<double>")
    )
    sample = (
        examples.orderBy(xxhash64("example"))
        .limit(max_blocks)
        .toArrow()["example"]
        .combine_chunks()
    )
    matrix = sample.flatten().to_numpy().reshape(-1, len(DEFAULT_WEIGHTS) + 1)
    return tuple(
        fit_logistic(
            SparseMatrix.of(matrix[:, :-1]),
            matrix[:, -1],
            _RIDGE,
            np.array(DEFAULT_WEIGHTS),
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for every row of `pages` (page_id, url, html).

    The text is empty if the page is null or has no content. Null ids, null URLs and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """

    def extract_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(page, weights) for page in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitized_pages = pages.select(
        cast_id_to_long("page_id"), col("url").cast("string"), sanitize_text("html")
    )
    return sanitized_pages.mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )
