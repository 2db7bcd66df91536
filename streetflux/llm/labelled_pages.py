"""A small synthetic training set for the default block classifier.

Pages are generated from common layouts: semantic HTML5, named ``<div>`` elements, anonymous ``<div>`` elements, tables,
and flat markup, where a block can only be classified from its neighbours. The classifier uses only counts and markup
as features, so the words are placeholders. Like real pages, some have misleading markup: inaccurate class names or
ids, a form that wraps the whole page, an unclosed link, or a heading that is a link or sits outside its article. A few
pages have no article, and a few contain only an article.
"""

from itertools import count
from random import Random

# Each layout maps a page region to the opening tags that can wrap it.
_SEMANTIC_LAYOUT = {
    "top": ["header", 'div role="banner"'],
    "menu": ["nav"],
    "side": ["aside", 'section class="related"'],
    "notice": ['div class="cookie-notice"', 'div class="ad"', "div", "aside"],
    "comments": ['section id="comments"', "section", 'div class="replies"'],
    "bottom": ["footer"],
    "article": [
        "article",
        "article",
        "main",
        'article class="entry comments-closed"',
        'article class="tag-social"',
    ],
    "frame": ["div", "main", 'div id="page"'],
}
_NAMED_LAYOUT = {
    "top": ['div id="header"', 'div class="masthead"', 'div class="top"'],
    "menu": ['div class="menu"', 'div id="navigation"', "div"],
    "side": ['div class="sidebar"', 'div class="widget"', 'div class="right"'],
    "notice": ['div class="promo"', 'div id="consent"', 'div class="box"'],
    "comments": ['div class="comments"', 'div id="discussion"'],
    "bottom": ['div id="footer"', 'div class="bottom"'],
    "article": [
        'div class="post"',
        'div id="content"',
        'div class="entry-content"',
        'div class="story no-ads"',
    ],
    "frame": [
        "div",
        'div class="wrapper"',
        'div id="main"',
        'div class="with-sidebar"',
        'div class="menu-closed"',
    ],
}
_ANONYMOUS_LAYOUT = {
    region: ["div", 'div class="c1"', "section"] for region in _SEMANTIC_LAYOUT
}
_TABLE_LAYOUT = _ANONYMOUS_LAYOUT | {
    "side": ["td"],
    "article": ["td"],
    "frame": ["table"],
}
_FLAT_LAYOUT = _ANONYMOUS_LAYOUT | {
    "article": [""],
    "frame": [""],
    "bottom": ["", "div"],
}
_WRAPPERS = [
    "<form>",
    '<form id="body-form">',
    '<div class="main-wrapper">',
    '<div id="nav-and-content">',
]
# Article section ids, as slugified from their headings.
_SECTION_IDS = [
    "methods",
    "search-strategy",
    "social-impact",
    "share-prices",
    "west-side",
    "a-short-notice-period",
]


class _PageGenerator:
    def __init__(self, rng: Random, layout: dict[str, list[str]]):
        self.random = rng
        self.markup = layout
        self.serial = count()
        self.main = []

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.serial):05}"
            for _ in range(self.random.randint(min_words, max_words))
        )

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def part(self, region: str, inner_html: str) -> str:
        open_tag = self.random.choice(self.markup[region])
        return (
            f"<{open_tag}>{inner_html}</{open_tag.split()[0]}>"
            if open_tag
            else inner_html
        )

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        return self.random.choice(
            [
                f"<ul><li>{'</li><li>'.join(links)}</li></ul>",
                f"<p>{' | '.join(links)}</p>",
            ]
        )

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link_text = self.maybe(0.3, self.words(1, min(2 * len(text.split()), 12)))
        self.main.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def heading(self, tag: str) -> str:
        self.main.append(text := self.words(1, self.random.choice([2, 12])))
        return (
            f'<{tag}><a href="#">{text}</a></{tag}>'
            if self.random.random() < 0.3
            else f"<{tag}>{text}</{tag}>"
        )

    def insert(self) -> str:
        open_tags = [
            'p class="advert"',
            'div class="ad-unit"',
            'ins class="ads"',
            'div class="share"',
            "aside",
            "form",
        ]
        open_tag = self.random.choice(open_tags)
        has_hints = self.markup in (_SEMANTIC_LAYOUT, _NAMED_LAYOUT)
        return self.maybe(
            0.8 * has_hints, f"<{open_tag}>{self.words(2, 90)}</{open_tag.split()[0]}>"
        ) or self.links(6)

    def article_section(self) -> str:
        weights = {
            "long": 9,
            "short": 4,
            "heading": 2,
            "section": 2,
            "list": 1,
            "quote": 1,
            "insert": 3,
        }
        kind = self.random.choices(list(weights), weights.values())[0]
        if kind == "list":
            return f"<ul>{''.join(self.main_block('li', 1, 14) for _ in range(3))}</ul>"
        if kind in ("heading", "section"):
            html = self.heading("h2") + self.main_block("p", 4, 90)
            return (
                f'<section id="{self.random.choice(_SECTION_IDS)}">{html}</section>'
                if kind == "section"
                else html
            )
        block_specs = {
            "long": ("p", 4, 120),
            "short": ("p", 1, 8),
            "quote": ("blockquote", 4, 50),
        }
        return (
            self.main_block(*block_specs[kind])
            if kind in block_specs
            else self.insert()
        )

    def article(self, comments: str) -> str:
        # Very short articles, and comments nested in an article, can only be identified from explicit markup hints.
        has_hints = self.markup in (_SEMANTIC_LAYOUT, _NAMED_LAYOUT)
        style = self.random.choice(
            ["plain", "scattered", "brief" if has_hints else "plain"]
        )
        title = (
            self.heading(self.random.choice(["h1", "h1", "h2"]))
            if self.random.random() < 0.75
            else ""
        )
        lead_word_ranges = [(1, 2), (1, 25)] if style == "brief" else [(40, 120)]
        is_title_only = style == "brief" and title and self.random.random() < 0.3
        sections = (
            []
            if is_title_only
            else [self.main_block("p", *self.random.choice(lead_word_ranges))]
        )
        sections += [
            self.article_section()
            for _ in range(0 if style == "brief" else self.random.choice([1, 2, 4, 9]))
        ]
        body = "".join(
            f"<div>{section}</div>" if style == "scattered" else section
            for section in sections
        )
        if self.markup is _SEMANTIC_LAYOUT and body and self.random.random() < 0.2:
            return f"<main>{title}<article>{body}</article></main>{comments}"
        nested_comments = self.maybe(
            0.3 * (self.markup is _SEMANTIC_LAYOUT),
            f'<div id="comments">{comments}</div>',
        )
        return self.part("article", title + body + nested_comments) + (
            "" if nested_comments else comments
        )

    def comment(self) -> str:
        tag = (
            self.random.choice(["div", "article"])
            if self.markup in (_SEMANTIC_LAYOUT, _NAMED_LAYOUT)
            else "div"
        )
        author = f'<div><a href="/">{self.words(1, 2)}</a> {self.words(0, 4)}</div>'
        return f"<{tag}>{author}<p>{self.words(3, 100)}</p></{tag}>"

    def page(self) -> tuple[str, str]:
        header = self.part(
            "top",
            self.random.choice(["<div>{}</div>", "<h1>{}</h1>"]).format(
                self.words(1, 8)
            ),
        )
        notices = [
            self.part(
                "notice",
                self.random.choice(["{}", "<p>{}</p>"]).format(self.words(3, 35)),
            )
            for _ in "ab"
        ]
        sidebar = self.part(
            "side",
            f"<h3>{self.words(1, 3)}</h3>{self.links(10)}<p>{self.words(0, 45)}</p>",
        )
        form = f'<form><label>{self.words(2, 12)}</label><input name="q"></form>'
        comments = self.part(
            "comments", f"<h3>{self.words(1, 3)}</h3>{self.comment()}{self.comment()}"
        )
        footer = self.part(
            "bottom", self.maybe(0.5, self.links(2)) + f"<p>{self.words(3, 30)}</p>"
        )
        ends_with_article = self.random.random() < 0.4
        p_extra = 0 if ends_with_article or self.markup is _FLAT_LAYOUT else 0.8
        teaser_title = self.random.choice(['<a href="/">{}</a>', "{}"]).format(
            self.words(1, 8)
        )
        teaser = f"<article><h3>{teaser_title}</h3><p>{self.words(8, 60)}</p></article>"
        sidebar += self.maybe(
            0.4 * (self.markup in (_SEMANTIC_LAYOUT, _NAMED_LAYOUT)),
            teaser * self.random.choice([1, 1, 3]),
        )
        content = "".join(
            self.random.sample(
                [
                    self.article(self.maybe(p_extra, comments)),
                    self.maybe(p_extra, sidebar),
                ],
                2,
            )
        )
        before = (
            self.maybe(0.6, header)
            + self.maybe(0.9, self.part("menu", self.links(2)))
            + self.maybe(0.4, notices[0])
        )
        after = self.maybe(0.3, form) + self.maybe(0.3, notices[1]) + footer
        wrapped = self.maybe(0.1, '<a href="/">') + self.random.choice(
            [content, self.part("frame", content)]
        )
        body = self.maybe(0.75, before) + wrapped + ("" if ends_with_article else after)
        if (random_value := self.random.random()) < 0.06:
            body, self.main = (
                before + f'<div class="promo">{self.words(1, 20)}</div>',
                [],
            )
        elif random_value < 0.12:
            self.main = []
            body = self.article("")
        return (
            f"<html><body>{self.maybe(0.3, self.random.choice(_WRAPPERS))}{body}</body></html>",
            "\n".join(self.main),
        )


def generate_labelled_pages(
    pages_per_layout: int = 200, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(html, text)`` pairs, where ``text`` is the page's main text with one block per line."""
    rng = Random(seed)
    layouts = (
        _SEMANTIC_LAYOUT,
        _NAMED_LAYOUT,
        _ANONYMOUS_LAYOUT,
        _TABLE_LAYOUT,
        _FLAT_LAYOUT,
    )
    return [
        _PageGenerator(rng, layout).page()
        for layout in layouts
        for _ in range(pages_per_layout)
    ]
