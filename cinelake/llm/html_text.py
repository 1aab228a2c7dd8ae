"""Main text of web pages: a linear-chain conditional random field over their leaf blocks.

Each block is main text or not.  Features are the tags and names it stands
under and measures of its text; neighbours influence each other.  The model
learns from pages whose parts are known because they are composed here, from
the common building blocks of sites, in many arrangements and namings.
"""

from __future__ import annotations

import functools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.html_blocks import Block, read_blocks
from cinelake.session import ship_package

#: What sites call the parts around an article.
AROUND = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc", "links"),
    "header": ("header", "masthead", "banner", "topbar", "logo", "branding"),
    "footer": ("footer", "copyright", "legal", "colophon", "bottom"),
    "aside": ("sidebar", "aside", "related", "widget", "recommended", "popular", "trending", "share", "social", "author"),
    "div": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup", "modal",
            "newsletter", "subscribe", "disclaimer"),
    "form": ("form", "search", "login", "signup", "contact"),
    "section": ("comments", "comment", "replies", "reply", "discussion", "disqus", "feedback", "respond"),
}
#: What they call the article itself.
MAIN = ("content", "article", "post", "entry", "story", "main", "text", "body")

#: How names of whole layouts begin.
LAYOUT = ("main", "page", "site", "content")

_AROUND = frozenset(["nav", "header", "footer", "aside", "form", *("." + name for names in AROUND.values() for name in names)])
_MAIN = frozenset(["article", "main", *("." + name for name in MAIN)])
_PARTS = {name: "around" for name in sorted(_AROUND)} | {name: "main" for name in sorted(_MAIN)}


def features(blocks: list[Block], i: int) -> list[str]:
    block = blocks[i]
    n, text = len(block.text), block.text
    return [
        "bias", *block.under, f"around {bool(block.under & _AROUND)}", f"main {bool(block.under & _MAIN)}", f"part {block.part}", f"length {min(n.bit_length(), 9)}", f"links {4 * block.linked // max(n, 1)}",
        f"ends {text[-1] in '.!?:;…'}", f"mark {text[0] in '©®' or '©' in text}",
        f"place {'first' if i == 0 else 'last' if i == len(blocks) - 1 else 'inside'}",
    ]


def compose_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page and, for each of its blocks in order, whether it belongs to the article."""
    labels: list[bool] = []

    def sentence(least: int, most: int) -> str:
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "?"])

    def block(tag: str, text: str, main: bool) -> str:
        labels.append(main)
        return f"<{tag}>{text}</{tag}>"

    def around(kind: str) -> str:
        name = rng.choice(AROUND[kind])
        tag = kind if rng.random() < 0.6 else rng.choice(("div", "section"))
        named = f' {rng.choice(("class", "id"))}="{name}"' if tag != kind or rng.random() < 0.6 or kind in ("div", "section") else ""
        out = []
        if rng.random() < 0.3:  # text right inside
            labels.append(False)
            return f"<{tag}{named}>{sentence(1, 25)}</{tag}>"
        for _ in range(rng.randint(1, 6)):
            if kind in ("nav", "header") or rng.random() < 0.3:
                out.append(block("li" if kind == "nav" else "p", f'<a href="/x">{sentence(1, 4)}</a>', False))
            else:
                text = sentence(1, 40 if kind in ("section", "div", "aside") else 12)
                out.append(block("p", "© " + text if kind == "footer" and rng.random() < 0.5 else text, False))
        return f"<{tag}{named}>{''.join(out)}</{tag}>"

    def article() -> str:
        tag = rng.choice(("article", "article", "main", "div", "section"))
        named = f' class="{rng.choice(MAIN)}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        out = [block("h1", sentence(1, 12), True)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.7:
                out.append(block("p", sentence(1, 90), True))
            elif kind < 0.8:
                out.append(block(rng.choice(("h2", "h3")), sentence(1, 6), True))
            elif kind < 0.9:
                out.append("<ul>" + "".join(block("li", sentence(1, 15), True) for _ in range(rng.randint(1, 4))) + "</ul>")
            elif kind < 0.95:
                out.append(around(rng.choice(("aside", "div"))))
            else:
                out.append(block(rng.choice(("blockquote", "pre", "td", "figcaption")), sentence(2, 40), True))
        return "".join(out) if rng.random() < 0.15 else f"<{tag}{named}>{''.join(out)}</{tag}>"

    before = [around(k) for k in ("header", "nav", "div", "form", "aside") if rng.random() < 0.5]
    middle = article()
    if rng.random() < 0.2:  # layouts are often named after the parts that they hold besides the article
        part = rng.choice([name for names in AROUND.values() for name in names])
        middle = f'<div class="{rng.choice(LAYOUT)}-{part}-{rng.choice(("wrapper", "container", "layout"))}">{middle}</div>'
    after = [around(k) for k in ("section", "aside", "form", "div", "footer") if rng.random() < 0.5]
    return f"<html><body>{''.join([*before, middle, *after])}</body></html>", labels


class ChainModel:
    """A two-label chain: weights of features by label, and of label pairs."""

    def __init__(self) -> None:
        self.weight: dict[str, np.ndarray] = {}
        self.step = np.zeros((2, 2))

    def emissions(self, rows: list[list[str]]) -> np.ndarray:
        zero = np.zeros(2)
        return np.array([sum((self.weight.get(f, zero) for f in row), zero) for row in rows]).reshape(len(rows), 2)

    def fit(self, pages: list[tuple[list[list[str]], list[bool]]], epochs: int = 5, rate: float = 0.1) -> ChainModel:
        """Gradient ascent on the labels' log likelihood, a page at a time (forward-backward)."""
        for epoch in range(epochs):
            speed = rate / (1 + epoch / 2)
            for rows, labels in pages:
                e, n = self.emissions(rows), len(rows)
                forward, back = e.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + self.step, axis=0)
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.step + e[i + 1] + back[i + 1], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                wrong = np.eye(2)[np.array(labels, int)] - np.exp(forward + back - total)
                for row, change in zip(rows, wrong, strict=True):
                    for f in row:
                        self.weight[f] = self.weight.get(f, np.zeros(2)) + speed * change
                for i in range(1, n):
                    pair = np.exp(forward[i - 1][:, None] + self.step + e[i] + back[i] - total)
                    self.step -= speed * pair
                    self.step[int(labels[i - 1]), int(labels[i])] += speed
        return self

    def decode(self, rows: list[list[str]]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not rows:
            return []
        e = self.emissions(rows)
        best, came = e[0], []
        for row in e[1:]:
            both = best[:, None] + self.step
            came.append(both.argmax(axis=0))
            best = both.max(axis=0) + row
        label = [int(best.argmax())]
        for origin in reversed(came):
            label.append(int(origin[label[-1]]))
        return [bool(x) for x in reversed(label)]


@functools.lru_cache(maxsize=1)
def trained_model(pages: int = 400, seed: int = 5) -> ChainModel:
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        page, labels = compose_page(rng)
        blocks = read_blocks(page, _PARTS)
        rows.append(([features(blocks, i) for i in range(len(blocks))], labels))
    return ChainModel().fit(rows)


def main_text(page: str, model: ChainModel) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = read_blocks(page, _PARTS)
    keep = model.decode([features(blocks, i) for i in range(len(blocks))])
    return "\n\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def main_text_column(spark: SparkSession, html: str = "html") -> Column:
    """The main text of each whole page; empty where the page is null, empty or has none."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trained_model())

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", shared.value) for x in column], pa.string())

    return extract(F.col(html))


def page_texts(spark: SparkSession, lake: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{lake}/pages.parquet")
    return pages.select("page_id", "url", main_text_column(spark).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
