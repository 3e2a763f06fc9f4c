"""Synthetic pages and their main text, used for training when no labelled pages are provided.

The classifier never sees the words themselves, so the pages use placeholder text. Only the layout
varies: block lengths, which boilerplate sections appear, and whether sections are identified by
semantic tags, by class names or not at all.
"""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from titlemill.runtime import create_small_dataframe

N_PAGES = 330

_TAG_BY_SECTION = {
    "masthead": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}
_BODY_BLOCKS = (
    *["<p>{}</p>"] * 10,
    "<h2>{}</h2>",
    "<ul><li>{}</li><li>{}</li><li>{}</li></ul>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
    "<blockquote><p>{}</p></blockquote>",
    "<section><h2>{}</h2><p>{}</p></section>",
)


class _PageGenerator:
    """Generates one page, with sections marked by ``tags``, ``names`` or ``nothing``."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._marks = ("tags", "names", "nothing")[seed % 3]
        self.main_blocks: list[str] = []

    def _part(self, name: str, content: str) -> str:
        if self._marks == "tags" and name in _TAG_BY_SECTION:
            return f"<{_TAG_BY_SECTION[name]}>{content}</{_TAG_BY_SECTION[name]}>"
        return f'<div class="{"box" if self._marks == "nothing" else name}">{content}</div>'

    def _sometimes(self, markup: str, probability: float = 0.5) -> str:
        return markup if self._random.random() < probability else ""

    def _filler(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _prose(self, word: str = "other") -> str:
        """Generate paragraph text. Boilerplate can also be long, but less often than articles."""
        max_lengths = (
            [4, 30, 90, 250] if word == "main" else [4, 15, 15, 30, 30, 30, 60, 200]
        )
        return self._filler(1, self._random.choice(max_lengths), word)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._filler(1, max_words)}</a>"
            for _ in range(self._random.randint(3, 6))
        ]
        return self._random.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _main(self, template: str) -> str:
        """Fill the template with article blocks, some with links, and record their text."""
        blocks = [
            (self._prose("main") if "<p>" in template else self._filler(1, 12, "main"))
            + self._sometimes(f" <a>{self._filler(1, 4, 'main')}</a> main", 0.2)
            for _ in range(template.count("{}"))
        ]
        self.main_blocks += (re.sub("</?a>", "", block) for block in blocks)
        return template.format(*blocks)

    def _article(self) -> str:
        headline = self._main(self._sometimes("<h1>{}</h1>", 0.9))
        is_marked, body = self._marks != "nothing", ""
        wrapper = (
            self._random.choice(["{}", "{}", "<div>{}</div>"]) if is_marked else "{}"
        )
        for template in self._random.choices(
            _BODY_BLOCKS, k=self._random.choice([1, 2, 4, 8, 14])
        ):
            body += wrapper.format(self._main(template))
            body += self._sometimes(
                self._part("advert", self._prose()), 0.15 * is_marked
            )
            body += self._sometimes(f"<div>{self._links(8)}</div>", 0.08)
        if self._random.random() < 0.2:
            return headline + self._part("story", body)
        return self._part("story", headline + body)

    def _comments(self) -> str:
        comments = (
            self._sometimes(f"<div><a>{self._filler(1, 2)}</a></div>")
            + f"<p>{self._prose()}</p>"
            for _ in range(self._random.randint(1, 4))
        )
        return f"<h3>{self._filler(1, 3)}</h3><div>{'</div><div>'.join(comments)}</div>"

    def page(self) -> str:
        """Generate the page's HTML and populate ``main_blocks`` with its main text."""
        teasers = f"<h3>{self._filler(1, 3)}</h3>{self._links(9)}<p>{self._prose()}</p>"
        logo = self._random.choice(["<a>{}</a>", "<h1><a>{}</a></h1>", "<h1>{}</h1>"])
        masthead = logo.format(self._filler(1, 6)) + self._sometimes(
            f"<p>{self._filler(1, 9)}"
        )
        sections = [
            self._sometimes(
                self._part("notice", self._prose() + self._sometimes(" <a>other</a>"))
            ),
            self._sometimes(self._part("masthead", masthead)),
            self._sometimes(self._part("menu", self._links(2)), 0.9),
            self._sometimes(
                self._part(self._random.choice(["advert", "box"]), self._prose())
            ),
            self._article() if self._random.random() < 0.95 else "",
            self._sometimes(
                self._part(self._random.choice(["comments", "box"]), self._comments())
            ),
            self._sometimes(self._part("sidebar", teasers)),
            self._sometimes(f"<form><p>{self._prose()}</p><input></form>", 0.3),
            self._sometimes(
                self._part("footer", f"{self._prose()}<p>{self._links(2)}"), 0.9
            ),
        ]
        return f"<html><body>{''.join(sections)}</body></html>"


def generate_example_pages(
    spark: SparkSession, seeds: range = range(N_PAGES)
) -> DataFrame:
    """Generate one synthetic page per seed, with ``html`` and ``main_text`` columns."""
    rows = [
        (generator.page(), "\n".join(generator.main_blocks))
        for generator in map(_PageGenerator, seeds)
    ]
    return create_small_dataframe(spark, rows, "html string, main_text string")
