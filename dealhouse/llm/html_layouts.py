"""Synthetic training pages for the block classifier: corpus text in random layouts with known main content."""

import random
from collections.abc import Sequence
from html import escape
from typing import NamedTuple


class Region(NamedTuple):
    """The typical markup of a page region: its semantic ``tags``, CSS class ``names`` and boilerplate ``phrases``."""

    tags: str
    names: str
    phrases: str = ""


# Common markup and wording for each page region.
ARTICLE = Region("article article main", "article content entry main post story")
BOILERPLATE = {
    "header": Region(
        "header",
        "banner brand header logo masthead topbar",
        "welcome to|sign in|skip to content",
    ),
    "menu": Region(
        "nav nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags",
        "home|about",
    ),
    "notice": Region(
        "dialog",
        "alert consent cookie cookies gdpr modal notice popup",
        "we use cookies|accept|privacy",
    ),
    "advert": Region(
        "",
        "ad ad ads advert advertisement promo sponsor sponsored",
        "advertisement|sponsored|buy now",
    ),
    "sidebar": Region(
        "aside",
        "aside complementary popular recommended related side sidebar widget",
        "read more|related",
    ),
    "sharing": Region("", "follow share sharing social", "share on|follow us"),
    "form": Region(
        "form",
        "form login newsletter search signup subscribe",
        "subscribe|your email|search|submit",
    ),
    "comments": Region(
        "",
        "comment comment comments comments discussion replies reply",
        "reply|wrote:|comments|says:",
    ),
    "footer": Region(
        "footer",
        "colophon contentinfo copyright foot footer legal",
        "©|all rights reserved|terms|·",
    ),
}
_CONTENT_TAGS = "a b blockquote button dd div dl dt em figcaption figure h1 h2 h3 h4 label li ol option p pre section"
_OTHER_TAGS = "select span strong table td textarea th tr ul"
_ENCLOSING = {
    "li": ("ul", "ol"),
    "td": ("table tr",),
    "th": ("table tr",),
    "dd": ("dl",),
    "dt": ("dl",),
}
_ENCLOSING |= {"figcaption": ("figure",), "option": ("select",)}


def get_path_vocabulary() -> list[str]:
    """Return the tags and dot-prefixed class names used in synthetic pages."""
    regions = [ARTICLE, *BOILERPLATE.values()]
    tags = " ".join(
        [_CONTENT_TAGS, _OTHER_TAGS, *(region.tags for region in regions)]
    ).split()
    return sorted(
        {*tags, *(f".{name}" for region in regions for name in region.names.split())}
    )


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int, seed: int = 0
) -> list[tuple[str, list[str]]]:
    """Generate ``num_pages`` pages from spans of ``words``, and return each page's HTML and main content blocks."""
    rng = random.Random(seed)
    pages = (_SyntheticPage(words, rng) for _ in range(num_pages))
    return [(page.html(), page.main_blocks) for page in pages]


class _SyntheticPage:
    """A random page. Like real sites, some use semantic markup for every region and others only generic containers."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self.main_blocks: list[str] = []
        self._words, self._chance = words, rng
        self._unmarked = rng.choice([0, 0, 0, 0.3, 0.5, 1, 1])

    def html(self) -> str:
        region_prob = self._chance.choice([0, 0.3, 0.5, 0.5, 0.7, 0.9])
        before = self._regions(
            ["notice", "header", "menu", "advert", "sidebar"], region_prob
        )
        after = self._regions(
            ["sharing", "comments", "form", "sidebar", "advert", "footer", "notice"],
            region_prob,
        )
        article = self._article() if self._unmarked or self._happens(0.95) else ""
        if article and self._happens(0.25):
            article = self._marked(
                ARTICLE._replace(tags="main"), article + self._asides(0.2)
            )
        wrapper_tags = self._chance.choice(
            ["html body", "html body", "html body div", ""]
        )
        return _wrap_in_tags(wrapper_tags, before + article + after)

    def _article(self) -> str:
        title = (
            self._block(self._chance.choice(["h1", "h1", "h1", "h2"]), 14, main=True)
            if self._happens(0.85)
            else ""
        )
        parts = [
            (
                _wrap_in_tags("header", title)
                if not self._unmarked and self._happens(0.15)
                else title
            )
        ]
        paragraphs_only = self._happens(0.5)
        paragraph_tag = self._chance.choice(["p"] * 7 + ["div"])
        for _ in range(
            self._chance.choice(
                [0 if title and not self._unmarked else 1, 1, 2, 3, 4, 6, 8, 12, 24]
            )
        ):
            if paragraphs_only or self._happens(0.6):
                parts.append(
                    self._block(
                        paragraph_tag,
                        self._chance.choice([4, 20, 60, 60, 250]),
                        main=True,
                    )
                )
            else:
                tag = self._chance.choice(
                    "h2 h3 h4 li li blockquote pre td th dd dt figcaption section".split()
                )
                parts.append(
                    self._list(
                        tag,
                        self._chance.randint(1, 4 if tag in _ENCLOSING else 1),
                        16,
                        main=True,
                    )
                )
            parts.append(self._asides(0.02))
        return self._marked(ARTICLE, "".join(parts), self._unmarked)

    def _asides(self, region_prob: float) -> str:
        """Generate boilerplate inside the main content, always with semantic markup as nothing else distinguishes it."""
        kinds = [
            "advert",
            "sidebar",
            "sharing",
            "form",
            "notice",
            "menu",
            "comments",
            "footer",
        ]
        return "".join(
            self._marked(BOILERPLATE[kind], self._filling(kind))
            for kind in kinds
            if self._happens(region_prob)
        )

    def _regions(self, kinds: list[str], region_prob: float) -> str:
        kinds = [
            kind
            for kind in kinds
            if self._happens(region_prob)
            and not (kind == "comments" and self._unmarked == 1)
        ]
        if self._happens(0.3):
            self._chance.shuffle(kinds)
        return "".join(
            self._marked(BOILERPLATE[kind], self._filling(kind), self._unmarked)
            for kind in kinds
        )

    def _filling(self, kind: str) -> str:
        choice = self._chance.choice
        phrases = BOILERPLATE[kind].phrases
        if (
            kind == "menu"
            or kind in ("sidebar", "sharing", "footer")
            and self._happens(0.5)
        ):
            heading = (
                self._block(choice(["h2", "h3", "h4"]), 3, phrases=phrases)
                if self._happens(0.3)
                else ""
            )
            return heading + self._list(
                choice(["li", "li", "div", "span"]),
                self._chance.randint(1, 8),
                3,
                link=True,
            )
        if kind == "form":
            fields = self._chance.sample(
                ["label", "p", "option", "textarea", "h3"], 2
            ) + ["button"]
            return "".join(self._list(tag, 1, 10, phrases=phrases) for tag in fields)
        max_words = 12 if self._unmarked == 1 else choice([4, 14, 14, 40, 120])
        tags = [
            "p",
            "p",
            "div",
            "span",
            "span",
            {"header": "h1", "comments": "article p"}.get(kind, "h3"),
            "ul li",
        ]
        num_blocks = (
            self._chance.randint(1, 5) if kind == "comments" else choice([1, 1, 2])
        )
        return "".join(
            self._block(choice(tags), max_words, phrases=phrases)
            for _ in range(num_blocks)
        )

    def _list(
        self, tag: str, num_items: int, max_words: int, **block_kwargs: object
    ) -> str:
        items = "".join(
            self._block(tag, max_words, **block_kwargs) for _ in range(num_items)
        )
        return _wrap_in_tags(self._chance.choice(_ENCLOSING.get(tag, ("",))), items)

    def _block(
        self,
        tags: str,
        max_words: int,
        main: bool = False,
        link: bool = False,
        phrases: str = "",
    ) -> str:
        start = self._chance.randrange(len(self._words))
        words = [
            self._words[(start + offset) % len(self._words)]
            for offset in range(self._chance.randint(1, max_words))
        ]
        if phrases and self._happens(0.5):
            words.insert(0, self._chance.choice(phrases.split("|")))
        if main:
            self.main_blocks.append(" ".join(words))
        words = list(map(escape, words))
        if len(words) > 5 and self._happens(0.2):
            words[2] = _wrap_in_tags("a", words[2])
        inline_tag = (
            "a"
            if link
            else self._chance.choice([""] * 12 + ["b", "b", "em", "strong", "span"])
        )
        return _wrap_in_tags(f"{tags} {inline_tag}", " ".join(words)) + " "

    def _marked(self, region: Region, content: str, unmarked_prob: float = 0) -> str:
        container = self._chance.choice(["div", "div", "div", "section"])
        if self._happens(unmarked_prob):
            return _wrap_in_tags(
                self._chance.choice(
                    [
                        container,
                        container,
                        "table tr td",
                        "" if region is ARTICLE else container,
                    ]
                ),
                content,
            )
        if region.tags and self._happens(0.55):
            return _wrap_in_tags(self._chance.choice(region.tags.split()), content)
        return f'<{container} class="{self._chance.choice(region.names.split())}">{content}</{container}>'

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability


def _wrap_in_tags(tags: str, content: str) -> str:
    for tag in reversed(tags.split()):
        content = f"<{tag}>{content}</{tag}>"
    return content
