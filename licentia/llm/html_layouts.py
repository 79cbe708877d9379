"""Generate a small synthetic training set from common page layouts, for users without labelled pages.

The block classifier uses no lexical features, so all text is made of numbered placeholder words.
"""

from itertools import count, islice
from random import Random

from pyspark.sql import DataFrame, SparkSession

from licentia.session import create_report_df

# Markup for the menu, masthead, advert, sidebar, comments, footer and article: semantic tags, classes or plain divs.
_STYLES = (
    (
        "nav",
        "header",
        'div class="ad"',
        "aside",
        'section id="comments"',
        "footer",
        "article",
    ),
    ("nav", "header", "div", "div", 'div class="comment"', "footer", "main"),
    tuple(
        f'div class="{name}"'
        for name in ("menu", "header", "promo", "sidebar", "comments", "footer", "post")
    ),
    (*["div"] * 6, "article"),
    (*["div"] * 6, 'div id="content"'),
    ("nav", "header", "div", "aside", "div", "footer", "div"),
    ("div",) * 7,
)


def generate_labelled_pages(
    spark: SparkSession, pages: int = 700, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their ``html`` and expected ``main_text``."""
    site = _SyntheticSite(Random(seed))
    return create_report_df(
        spark, (site.page() for _ in range(pages)), "html string, main_text string"
    )


def _render_element(start_tag: str, *content: str) -> str:
    return f"<{start_tag}>{''.join(content)}</{start_tag.split()[0]}>"


class _SyntheticSite:
    def __init__(self, rng: Random):
        self._random = rng
        self._filler = (f"w{index}" for index in count())

    def page(self) -> tuple[str, str]:
        """Generate a page and its main text. One in eight has no containers, leaving only length and link signals."""
        if self._chance(1 / 8):
            body, texts = self._article(long=True, paragraph="p")
            slogan, label, legal_notice = (
                self._maybe(_render_element("div", self._words(1, 9))) for _ in range(3)
            )
            top = self._maybe(slogan + self._links())
            bottom = self._maybe(label + self._links() + legal_notice)
            return "".join([top, *body, bottom]), "\n".join(texts)

        menu, masthead, advert, sidebar, comments, footer, article = (
            self._random.choice(_STYLES)
        )
        has_generic_container = "div" in (article, comments, sidebar)
        body, texts = self._article(
            long=has_generic_container, paragraph="div" if self._chance(0.15) else "p"
        )
        # An article without semantic markup or a title can only be identified by its length.
        has_content_marker = article != "div" or "<h1>" in body[0]
        if advert != "div":
            body.insert(
                self._random.randint(0, len(body)),
                self._maybe(_render_element(advert, self._words(3, 60))),
            )
        if has_content_marker and self._chance(0.3):
            body[1:] = [
                _render_element("section", *body[start : start + 3])
                for start in range(1, len(body), 3)
            ]
        body.append(
            self._maybe(
                self._maybe(_render_element("h3", self._words(1, 3))) + self._links()
            )
        )

        comment_blocks = [
            _render_element(
                "div",
                self._maybe(self._paragraph(1, 3)),
                self._paragraph(3, 400 if has_content_marker else 60),
            )
            for _ in range(3)
        ]
        before = [
            self._maybe(_render_element(advert, self._paragraph(5, 40))),
            self._maybe(
                _render_element(
                    masthead,
                    _render_element(
                        self._random.choice(["h1", "div", "p"]), self._words(1, 4)
                    ),
                )
            ),
            _render_element(menu, self._links()),
            self._maybe(_render_element(advert, self._words(2, 25))),
        ]
        after = [
            self._maybe(
                _render_element(
                    comments, _render_element("h3", self._words(1, 3)), *comment_blocks
                )
            ),
            self._maybe(
                _render_element(
                    sidebar, self._maybe(self._paragraph(2, 70)), self._links()
                )
            ),
            self._maybe(
                _render_element(
                    "form",
                    self._paragraph(3, 15),
                    _render_element("label", self._words(1, 3)),
                )
            ),
            _render_element(
                footer,
                self._maybe(self._links()),
                self._random.choice([self._words, self._paragraph])(3, 30),
            ),
        ]
        before, after = (
            parts if self._chance(0.9) else [] for parts in (before, after)
        )
        return "".join([*before, _render_element(article, *body), *after]), "\n".join(
            texts
        )

    def _article(self, long: bool, paragraph: str) -> tuple[list[str], list[str]]:
        """Generate the markup and text of each article block, usually starting with a title. Ends with a paragraph."""
        tags = self._random.choices(
            [paragraph, "h2", "li", "blockquote"],
            [6, 1, 1, 1],
            k=self._random.randrange(11),
        )
        blocks = [
            self._block(tag, 1, self._random.choice([3, 12, 40, 200]))
            for tag in (*tags, paragraph)
        ]
        if long:
            blocks.insert(
                self._random.randint(0, len(blocks)), self._block(paragraph, 200, 300)
            )
        if self._chance(0.85):
            heading, title = self._block("h1", 1, 14)
            blocks.insert(
                0,
                (
                    (
                        _render_element("header", heading)
                        if self._chance(0.3)
                        else heading
                    ),
                    title,
                ),
            )
        return [markup for markup, _ in blocks], [text for _, text in blocks]

    def _block(self, tag: str, min_words: int, max_words: int) -> tuple[str, str]:
        words = self._words(min_words, max_words).split()
        num_link_words = (
            self._random.choice([0, 0, 0, 2, 5])
            if tag in ("p", "h1") or len(words) > 10
            else 0
        )
        markup = _render_element(
            tag,
            _render_element("a href=/", " ".join(words[:num_link_words])),
            " ",
            " ".join(words[num_link_words:]),
        )
        return markup, " ".join(words)

    def _links(self) -> str:
        links = [
            _render_element("a href=/", self._words(1, self._random.choice([2, 8])))
            for _ in range(3)
        ]
        as_list = _render_element(
            "ul", *(_render_element("li", link) for link in links)
        )
        as_line = _render_element(
            "div", self._maybe(self._words(1, 1)), " ", " | ".join(links)
        )
        return self._random.choice([as_list, as_line])

    def _paragraph(self, min_words: int, max_words: int) -> str:
        return _render_element("p", self._words(min_words, max_words))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            islice(self._filler, self._random.randint(min_words, max_words))
        )

    def _maybe(self, markup: str) -> str:
        return markup if self._chance(0.5) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
