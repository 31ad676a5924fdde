"""DOM layout heuristics for locating a page's article. The block classifier uses the results as features."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, takewhile

from tillhouse.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    HEADER,
    PARAGRAPH_TAGS,
    Block,
    Element,
)

Regions = dict[Element, str | None]

# Score multipliers for text that is marked up as an article and for text that directly follows a title.
_ARTICLE_TRUST, _TITLE_TRUST = 20, 5

# Elements that are parts of an article rather than standalone containers.
_ARTICLE_PART_TAGS = (
    frozenset("section ul ol dl blockquote figure".split()) | PARAGRAPH_TAGS
)

_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|responses?|replies|related (?:articles|posts|stories))(?: \(\d+\))?:?"
)


def classify_regions(blocks: list[Block], elements: list[Element]) -> Regions:
    """Return each element's effective role, given its ancestors. Descendants of boilerplate are always boilerplate.

    An element that starts with a heading such as "12 comments" is also boilerplate. A wrapper that contains the title
    and most of the text is not, even if it is a form or is named like a sidebar.
    """
    text_lengths = Counter()
    title_containers = {
        element for element in elements if element.tag in ("h1", "main")
    }
    boilerplate_sections = set()
    first_child = {element.parent: element for element in reversed(elements)}
    for block in blocks:
        element = block.element
        text_lengths[element] += len(block.text) * (element.tag != "h1")
        if block.is_heading and first_child[element.parent] is element:
            boilerplate_sections.update(
                [element.parent]
                if _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
                else []
            )
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in title_containers:
            title_containers.add(element.parent)
    regions = {}
    for element in elements:
        parent_role = regions.get(element.parent)
        role = element.role
        if element in boilerplate_sections and element not in title_containers:
            role = BOILERPLATE
        elif (
            role in (BOILERPLATE, HEADER)
            and element in title_containers
            and 2 * text_lengths[element] > text_lengths[None]
        ):
            role = {"article": ARTICLE, "div": None, "form": None, "section": None}.get(
                element.tag, role
            )
        regions[element] = (
            parent_role
            if parent_role == BOILERPLATE or (parent_role == HEADER and role == ARTICLE)
            else role or parent_role
        )
    return regions


def find_article(
    blocks: list[Block], elements: list[Element], regions: Regions
) -> tuple[Element, range]:
    """Return the most likely article element and the index range of its blocks.

    The search starts from the element whose direct paragraphs score highest. It walks up the tree to include the other
    parts of the same article, and then to an ancestor that is marked up as an article.
    """
    body = _find_top_text_container(blocks, elements, regions)
    title_parents = {element.parent for element in elements if element.tag == "h1"}
    sibling_counts = Counter(
        (element.parent, element.path) for element in elements if element.has_class
    )

    def is_standalone(element: Element) -> bool:
        return element in title_parents or (
            element.tag not in _ARTICLE_PART_TAGS
            and sibling_counts[element.parent, element.path] < 2
        )

    article = next(filter(is_standalone, _iter_self_and_ancestors(body)))
    candidates = [
        element
        for element in _iter_self_and_ancestors(article)
        if element.role == ARTICLE or element.tag == "article"
    ]
    article = max(
        candidates, key=lambda element: element.tag == "article", default=article
    )
    subtree = {article}
    subtree.update(element for element in elements if element.parent in subtree)
    block_indices = [
        index for index, block in enumerate(blocks) if block.element in subtree
    ]
    span = range(block_indices[0], block_indices[-1] + 1)
    return article, (
        span if article.tag == "article" else _trim_article_span(span, blocks, body)
    )


def _find_top_text_container(
    blocks: list[Block], elements: list[Element], regions: Regions
) -> Element:
    """Return the element whose direct paragraphs have the most non-link text. A single-line `div` is a paragraph."""
    parents = {element.parent for element in elements}
    scores = Counter()
    after_title = False
    containers_after_title = set()
    for block in blocks:
        element = block.element
        is_single_line = (
            element.tag == "div" and element not in parents and not element.has_breaks
        )
        container = (
            element.parent
            if element.tag in PARAGRAPH_TAGS
            or (is_single_line and element.parent.tag != "body")
            else element
        )
        score = (
            {ARTICLE: _ARTICLE_TRUST, None: 1}.get(regions[element], 0)
            * len(block.text)
            * (1 - block.link_share)
        )
        scores[container] += score
        if element.tag == "h1":
            after_title = score > 0
        elif after_title and score and not block.is_heading:
            after_title = False
            containers_after_title.add(container)
    return max(
        scores,
        key=lambda element: scores[element]
        * (_TITLE_TRUST if element in containers_after_title else 1),
    )


def _trim_article_span(span: range, blocks: list[Block], body: Element) -> range:
    """Trim the span to run from the title through the body's last paragraph and any prose directly after it."""

    def is_body_block(index: int) -> bool:
        return any(
            element.path == body.path
            for element in islice(_iter_self_and_ancestors(blocks[index].element), 2)
        )

    def is_prose(index: int) -> bool:
        return blocks[index].element.tag != "div" and blocks[index].link_share < 0.5

    body_indices = list(filter(is_body_block, span))
    last = max(
        (index for index in body_indices if blocks[index].element.tag == "p"),
        default=body_indices[-1],
    )
    last = max(
        (
            index
            for index in takewhile(is_prose, range(last, span.stop))
            if not blocks[index].is_heading
        ),
        default=last,
    )
    first = next(
        (
            index
            for index in range(span.start, last)
            if blocks[index].element.tag == "h1"
        ),
        span.start,
    )
    return range(first, last + 1)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
