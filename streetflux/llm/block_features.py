"""Classifier features for a text block: statistics for it and its neighbours, DOM position, and element names.

No feature is a hard rule. In particular, class, id and role names affect only the last three features.
"""

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

from streetflux.llm.html_blocks import Block, Element

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_heading",
    "is_prose",
    "in_side_tag",
    "outside_form",
    "main_level",
    "below_page_level",
    "container_share",
    "container_is_page",
    "own_container_share",
    "title_is_elsewhere",
    "side_naming",
    "outside_named",
    "main_naming",
)

# HTML tags grouped by semantic role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = frozenset("p pre blockquote".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_TEXT_STRUCTURE_TAGS = frozenset("blockquote dd dl figure li ol p pre ul".split())
_MAIN_LEVELS = {"main": 1, "article": 2}

# Keywords in a class, id or role that indicate main content, boilerplate and generic layout, respectively.
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split()
)
_LAYOUT_KEYWORDS = frozenset(
    """area articles bar block bottom box buttons container inline item left links list panel posts right section site
    slot stories thread top unit wrap wrapper""".split()
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Container score bonus, in words, for a title or ``<main>``. A page's articles share twice this amount.
_MARKUP_WEIGHT = 25


def _boilerplate_name_score(names: str) -> float:
    """How much of an element's plainest name speaks of boilerplate: all of "ad-slot", half of "side-effects"."""
    scores = [0.0]
    for parts in (
        set(map(str.lower, _NAME_PART.findall(name))) for name in names.split()
    ):
        if parts & _BOILERPLATE_KEYWORDS:
            scores.append(
                1 - len(parts - _BOILERPLATE_KEYWORDS - _LAYOUT_KEYWORDS) / len(parts)
            )
    return max(scores)


class _Place(NamedTuple):
    """An element's inherited DOM context. ``container`` is the nearest element that groups blocks, or its article."""

    container: Element
    in_side_tag: bool = False
    form: Element | None = None
    main_level: int = 0
    side_naming: float = 0.0
    named: Element | None = None
    main_naming: bool = False

    def enter(self, element: Element, n_blocks: int) -> "_Place":
        tag = element.tag
        name_score = _boilerplate_name_score(element.names) if element.names else 0.0
        groups_blocks = (
            n_blocks > 1 and tag not in _TEXT_STRUCTURE_TAGS and self.main_level < 2
        )
        return _Place(
            (
                element
                if groups_blocks or tag in _MAIN_LEVELS or tag in _BOILERPLATE_TAGS
                else self.container
            ),
            (self.in_side_tag and tag != "main")
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not self.main_level),
            element if tag == "form" else self.form,
            max(self.main_level, _MAIN_LEVELS.get(tag, 0)),
            *(
                (name_score, element)
                if name_score and name_score >= self.side_naming
                else (self.side_naming, self.named)
            ),
            self.main_naming
            or not _CONTENT_KEYWORDS.isdisjoint(
                map(str.lower, _NAME_PART.findall(element.names))
            ),
        )


def _ancestors_top_down(blocks: list[Block]) -> list[Element]:
    """Return all elements that contain a block, with parents before their children."""
    ordered = {}
    for block in blocks:
        path, element = [], block.element
        while element and element not in ordered:
            path.append(element)
            element = element.parent
        ordered.update(dict.fromkeys(reversed(path)))
    return list(ordered)


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per block, in time linear in page size regardless of nesting depth.

    A block's non-link words add to its container's score. ``own_container_share`` is that score relative to the page's
    highest, and ``container_share`` is the same ratio for the block's highest-scoring enclosing container.
    ``outside_form`` and ``outside_named`` are the fractions of the page's blocks outside the block's form and its
    boilerplate-named element, so they are 0 for an element that wraps the whole page.
    """
    if not blocks:
        return np.empty((0, len(FEATURES)))
    (root, *elements), n_blocks = _ancestors_top_down(blocks), Counter(
        block.element for block in blocks
    )
    for element in reversed(elements):
        n_blocks[element.parent] += n_blocks[element]
    contexts = {root: _Place(root)}
    for element in elements:
        contexts[element] = contexts[element.parent].enter(element, n_blocks[element])

    block_contexts = [contexts[block.element] for block in blocks]
    scores = Counter()
    content = [
        (block, context)
        for block, context in zip(blocks, block_contexts)
        if not context.in_side_tag
    ]
    for block, context in content:
        scores[context.container] += block.words * (1 - block.link_density)
    title_scope = {
        context.container for block, context in content if block.element.tag == "h1"
    }
    scores.update(dict.fromkeys(title_scope, _MARKUP_WEIGHT))
    for tag, level in _MAIN_LEVELS.items():
        tag_containers = [container for container in scores if container.tag == tag]
        scores.update(
            {
                container: level * _MARKUP_WEIGHT / len(tag_containers)
                for container in tag_containers
            }
        )
    best_containers = {root: root}
    for element in elements:
        candidate = (
            element
            if contexts[element].in_side_tag
            else best_containers[element.parent]
        )
        best_containers[element] = max(candidate, element, key=scores.__getitem__)
        if element.parent in title_scope:
            title_scope.add(element)
    max_score = max(scores.values(), default=0) or 1
    page_level = max((context.main_level for _, context in content), default=0)

    text_features = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    )
    markup_features = [
        (
            block.element.tag == "h1",
            block.element.tag in _HEADINGS,
            block.element.tag in _PROSE,
            context.in_side_tag,
            1 - n_blocks[context.form or root] / len(blocks),
            context.main_level,
            page_level - context.main_level,
            scores[best_containers[block.element]] / max_score,
            n_blocks[best_containers[block.element]] == len(blocks),
            scores[context.container] / max_score,
            bool(title_scope) and block.element not in title_scope,
            context.side_naming,
            1 - n_blocks[context.named or root] / len(blocks),
            context.main_naming,
        )
        for block, context in zip(blocks, block_contexts)
    ]
    return np.column_stack(
        [text_features[1:-1], text_features[:-2], text_features[2:], markup_features]
    )
