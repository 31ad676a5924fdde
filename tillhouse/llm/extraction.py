"""Extract the main text of web pages by minimum-cut labelling.

Each block of a page is a graph node. The classifier's costs for labelling it boilerplate or content are the capacities
of its source and sink edges. Smoothness edges penalize different labels on blocks that are adjacent or share a DOM
path. The minimum cut gives the lowest-cost labelling, which keeps a bare link or short line inside an article and
drops an isolated sentence among menus. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, make_valid_utf8, xxhash64

from tillhouse.llm.documents import (
    bounded_sample,
    make_rowwise_arrow_udf,
    text_or_empty,
)
from tillhouse.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    HEADER,
    PARAGRAPH_TAGS,
    Block,
    parse_page,
)
from tillhouse.llm.html_layout import find_article, classify_regions
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.min_cut import find_min_cut_source_side

# Classifier features and their prior weights in log-odds, used as the starting point for fitting.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "in_main_element": 4.5,
    "is_title": 4.5,
    "is_paragraph": 0.5,
    "log_words": 0.4,
    "ends_sentence": 0.4,
    "link_share": -7.0,
    "is_notice": -6.0,
}

# Log-odds adjustment by markup label: content (True), boilerplate (False) or unlabelled (None).
_MARKUP_LOG_ODDS = {True: 2.0, False: -20.0, None: 0.0}
_ADJACENT, _NESTED_ALIKE = 0.5, 1.5
_UNITS_PER_COST = 16
_PRIOR_STRENGTH = 0.05

_MAX_NOTICE_CHARS = 200
_NOTICE_PATTERN = re.compile(
    r"(?i)©|all rights reserved|uses? cookies|our newsletter|^(?:advertisement|sponsored|share this|read more)\b"
)


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit the block classifier to a crawl, starting from `PRIOR_WEIGHTS` and using labels derived from the markup.

    Args:
        pages: Web pages with `page_id` and `html` columns.
        max_pages: Maximum number of page IDs to sample. Bounds the broadcast size.
        max_blocks: Maximum number of blocks to train on. Bounds the data collected to the driver.
    """
    sampled_ids = broadcast(
        bounded_sample(pages.select("page_id"), max_pages, "page_id")
    )
    labelled = make_rowwise_arrow_udf(_extract_labelled_blocks, "array<array<double>>")(
        make_valid_utf8(text_or_empty("html"))
    )
    blocks = pages.join(sampled_ids, "page_id", "left_semi").select(
        explode(labelled).alias("block")
    )
    sampled_rows = blocks.orderBy(xxhash64("block")).limit(max_blocks).collect()
    examples = np.array([row.block for row in sampled_rows]).reshape(
        -1, 1 + len(PRIOR_WEIGHTS)
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    return tuple(
        fit_logistic(
            examples[:, 1:], examples[:, 0], prior, 1 + _PRIOR_STRENGTH * len(examples)
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html`, in page order and separated by one space.

    The text is empty if the page is null or contains only boilerplate.
    """
    extract_udf = make_rowwise_arrow_udf(
        partial(main_text, weights=tuple(weights)), "string"
    )
    return pages.withColumn("text", extract_udf(make_valid_utf8(text_or_empty("html"))))


def main_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Extract the main text of a single page."""
    blocks, features, labels = _extract_block_features(html)
    if not blocks:
        return ""
    log_odds = np.array(features) @ weights + [
        _MARKUP_LOG_ODDS[label] for label in labels
    ]
    costs = np.rint(
        _UNITS_PER_COST * np.logaddexp(0, np.column_stack([log_odds, -log_odds]))
    ).astype(int)
    content_mask = find_min_cut_source_side(costs.tolist(), _smoothness(blocks, labels))
    return " ".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _extract_labelled_blocks(html: str) -> list[list[float]]:
    _, features, labels = _extract_block_features(html)
    return [
        [float(label), *map(float, row)]
        for row, label in zip(features, labels, strict=True)
        if label is not None
    ]


def _smoothness(
    blocks: list[Block], labels: list[bool | None]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block and the last block with the same DOM path, skipping labelled boilerplate."""
    previous, last_by_path = None, {}
    for index, block in enumerate(blocks):
        if labels[index] is not False:
            for neighbor, weight in (
                (previous, _ADJACENT),
                (last_by_path.get(block.element.path), _NESTED_ALIKE),
            ):
                if neighbor is not None:
                    yield neighbor, index, round(_UNITS_PER_COST * weight)
            # Cells of a layout table share a DOM path but have unrelated content, so don't link them by path.
            previous, last_by_path[block.element.path] = index, (
                None if block.element.tag == "td" else index
            )


def _extract_block_features(
    html: str,
) -> tuple[list[Block], list[tuple], list[bool | None]]:
    """Return a page's blocks, features and markup labels (True for content, False for boilerplate, else None)."""
    blocks, elements = parse_page(html)
    if not blocks:
        return [], [], []
    regions = classify_regions(blocks, elements)
    main_element, span = find_article(blocks, elements, regions)
    preceding_h1s = (
        block for block in reversed(blocks[: span.start]) if block.element.tag == "h1"
    )
    title = (
        blocks[span.start]
        if blocks[span.start].is_heading
        else next(preceding_h1s, None)
    )
    features, labels = [], []
    for index, block in enumerate(blocks):
        text = block.text
        tag = block.element.tag
        region = regions[block.element]
        # Within an article's own header, only headings count as content.
        is_headline = (
            region == HEADER
            and block.is_heading
            and index in span
            and regions[main_element] == ARTICLE
        )
        is_excluded = region in (BOILERPLATE, HEADER) and not is_headline
        in_main = index in span and not is_excluded
        is_notice = len(text) < _MAX_NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text))
        text_features = (
            tag in PARAGRAPH_TAGS,
            math.log(text.count(" ") + 1),
            text[-1] in ".!?。",
            block.link_share,
            is_notice,
        )
        features.append((1.0, in_main, block is title, *text_features))
        labels.append(
            False
            if is_excluded
            else True if in_main and regions[main_element] == ARTICLE else None
        )
    return blocks, features, labels
