"""Main-text extraction from HTML with gradient-boosted trees over DOM nodes.

Every block element is a node with features of its subtree (text, link density,
punctuation), its tag and attribute words, its depth and its siblings. Boosted trees
give each node's log-odds of belonging to the article, and a hierarchical decoding picks
the best consistent labelling: a subtree enters the article once, and what is cut from
it (a menu, comments) stays out with all its descendants.

Training pages are laid out from the corpus' own passages in many arrangements of
articles, menus, adverts, forms, comments and so on, so every node's label is known by
construction. At most ``SAMPLE_PAGES`` pages lend passages; every page is extracted.

Markup cut off at the end of a page is dropped. The head needs no element of its own, as all it
may hold is silent. A silent element that is never closed loses only its tag; a script or style
sheet runs to the end of the page then, as in a browser. A null or empty page has an empty text.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.boosting import BoostedTrees
from txrisk.llm.common import read_documents
from txrisk.llm.tokens import slices

SAMPLE_PAGES = 200
TRAINING_PAGES = 600
SWITCH_COST = 1.0  # log-odds that entering or cutting a subtree must earn

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = set("script style template noscript svg math iframe object title select textarea".split())
CODE = {"script", "style"}  # these hold no markup
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CLOSES_PARAGRAPH = set(("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                        "main menu nav ol p pre section table ul").split())
SAME_LEVEL = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table", "tbody", "thead", "tfoot"},
              "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
FURNITURE_TAGS = set("nav header footer aside form menu button dialog fieldset".split())
ARTICLE_TAGS = set("article main".split())
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption table tr td th ul ol li dl dt dd section".split())
FURNITURE_WORDS = set(("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent copyright "
                       "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices alert pager "
                       "pagination popup promo promotion related recommended replies search share sharing sidebar signup social sponsor "
                       "sponsored subscribe toolbar widget").split())
ARTICLE_WORDS = set("article body content entry main post story text".split())

# Comments, declarations and tags; a tag whose quotes do not pair ends at the next ">".
_MARKUP = re.compile(r"<!--(?:.*?-->|.*\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)"
                     r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>", re.S)
_CUT_END = re.compile(r"<(?:[/!?a-zA-Z][^<>]*+)?\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?]")


class Page:
    """Block elements of a page in document order, and its text pieces with their block."""

    def __init__(self, source: str):
        self.tags, self.parents, self.names = ["body"], [-1], [()]
        self.pieces: list[tuple[int, str, bool]] = []  # block, text, inside a link
        stack, at = [("body", 0)], 0  # open elements with their block
        source = _CUT_END.sub("", source)
        ends: dict[str, dict[int, int]] = {}  # where the closed silent elements end, by tag and start of content
        while found := _MARKUP.search(source, at):
            self._text(source[at:found.start()], stack)
            at = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if closing:
                self._close(tag, stack)
            elif tag in SILENT:
                if not found[3].endswith("/"):
                    if tag in CODE:
                        end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
                        at = end.end() if end else len(source)
                    else:
                        if tag not in ends:
                            ends[tag] = self._ends(tag, source, at)
                        at = ends[tag].get(at, at)
            elif tag not in ("html", "head", "body"):
                self._open(tag, found[3], stack)
        self._text(source[at:], stack)

    @staticmethod
    def _ends(tag: str, source: str, at: int) -> dict[int, int]:
        """End of each closed element of this tag by the start of its content; the first one's content starts at ``at``."""
        ends, opened = {}, [at]
        for found in re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>", re.I).finditer(source, at):
            if not found[1]:
                if not found[0].endswith("/>"):
                    opened.append(found.end())
            elif opened:
                ends[opened.pop()] = found.end()
        return ends

    def _text(self, text: str, stack: list) -> None:
        if text:
            self.pieces.append((stack[-1][1], html.unescape(text), any(t == "a" for t, _ in stack[-4:])))

    def _open(self, tag: str, attributes: str, stack: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append((stack[-1][1], "\n", False))
            return
        if tag in CLOSES_PARAGRAPH:
            self._close("p", stack, CLOSES_PARAGRAPH - {"p"})
        elif tag in SAME_LEVEL:
            for t in {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}:
                self._close(t, stack, SAME_LEVEL[tag])
        block = stack[-1][1]
        if tag not in INLINE:
            words = {w.lower() for v in _NAMES.findall(attributes) for w in _NAME_WORD.findall(v)}
            self.tags.append(tag)
            self.parents.append(block)
            self.names.append(words)
            block = len(self.tags) - 1
        stack.append((tag, block))

    @staticmethod
    def _close(tag: str, stack: list, until: set = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    def features(self) -> np.ndarray:
        """One row per block: tag, names, depth, subtree text, link and punctuation density, siblings, position."""
        n, parents = len(self.tags), self.parents
        sums = np.zeros((n, 4))  # characters, linked characters, punctuation, blocks
        sums[:, 3] = 1
        before, seen = np.zeros(n), 0
        first = np.full(n, -1)
        for block, text, linked in self.pieces:
            size = len(text.strip())
            sums[block, :3] += size, size * linked, len(_PUNCTUATION.findall(text))
            if first[block] < 0:
                first[block] = seen
            seen += size
        own = sums[:, 0].copy()
        for i in range(n - 1, 0, -1):
            sums[parents[i]] += sums[i]
            if first[i] >= 0 and (first[parents[i]] < 0 or first[i] < first[parents[i]]):
                first[parents[i]] = first[i]
        before = np.maximum(first, 0) / max(seen, 1)
        depth, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(1, n):
            depth[i] = depth[parents[i]] + 1
            place[i] = siblings[parents[i]]
            siblings[parents[i]] += 1
        up = np.maximum(parents, 0)
        kind = np.array([[t in FURNITURE_TAGS, t in ARTICLE_TAGS, t in TEXT_TAGS, len(w & FURNITURE_WORDS), len(w & ARTICLE_WORDS)]
                         for t, w in zip(self.tags, map(set, self.names))], "float64")
        inherited = kind[:, [0, 1, 3, 4]].copy()  # the same of all blocks around
        for i in range(1, n):
            inherited[i] += inherited[parents[i]]
        size = np.maximum(sums[:, 0], 1)
        return np.column_stack([kind, inherited, depth, place, siblings[up], np.log1p(sums[:, 0]), own / size, sums[:, 1] / size,
                                sums[:, 2] / size, sums[:, 0] / sums[:, 3], sums[:, 0] / max(seen, 1), before])

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Blocks in the article, under the labelling with the highest total log-odds.

        States: 0 before the article, 1 in it, 2 cut from it. A child keeps its
        parent's state or moves on by one.
        """
        gain = np.stack([-margins, margins, -margins], 1)
        for i in range(len(gain) - 1, 0, -1):
            before, inside, cut = gain[i]
            gain[self.parents[i]] += max(before, inside - SWITCH_COST), max(inside, cut - SWITCH_COST), cut
        state = np.zeros(len(gain), "int64")
        state[0] = int(gain[0, 1] - SWITCH_COST > gain[0, 0])
        for i in range(1, len(gain)):
            s = state[self.parents[i]]
            state[i] = s + (s < 2 and gain[i, min(s + 1, 2)] - SWITCH_COST > gain[i, s])
        return state == 1

    def text(self, chosen: np.ndarray) -> str:
        """Text of the chosen blocks in page order; inline markup does not part words, blocks do."""
        out, last = [], -1
        for block, text, _ in self.pieces:
            if chosen[block]:
                out.append(text if block == last else " " + text)
            last = block
        return " ".join("".join(out).split())


def training_page(passages: list[str], draw: random.Random) -> str:
    """A page laid out at random; blocks of its article carry the attribute ``main``, its furniture does not."""
    some = lambda low, high: " ".join(draw.choice(passages).split()[:draw.randint(low, high)])
    link = lambda: f"<a href='/'>{some(1, 4)}</a>"
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 8))) + "</ul>"
    word = lambda words: draw.choice(sorted(words))

    mute = lambda: draw.choice(["", f" class='c{draw.randint(1, 99)}'", f" id='{draw.choice('bdgkmtx')}{draw.choice('aeiou')}{draw.choice('lnrs')}'"])

    def furniture() -> str:
        if draw.random() < 0.3:  # no name tells what it is, only its links do
            rows = "".join(f"<div>{link()}</div>" for _ in range(draw.randint(2, 8)))
            body = draw.choice([links(), rows, " ".join(link() for _ in range(draw.randint(2, 8)))])
            return f"<{(tag := draw.choice(['div', 'div', 'section']))}{mute()}>{body}</{tag}>"
        body = draw.choice([links, lambda: some(2, 25), lambda: f"<p>{some(5, 60)}</p>", lambda: f"{some(3, 10)} {link()}",
                            lambda: f"<h3>{some(1, 4)}</h3>" + "".join(f"<div><p>{some(4, 40)}</p></div>" for _ in range(draw.randint(1, 5)))])()
        if draw.random() < 0.5:
            tag = word(FURNITURE_TAGS)
            return f"<{tag}>{body}</{tag}>"
        return f"<{(tag := draw.choice(['div', 'section', 'div']))} class='{word(FURNITURE_WORDS)}'>{body}</{tag}>"

    def block() -> str:
        kind = draw.random()
        if kind < 0.7:
            return f"<p main>{some(1, 120)}</p>"
        if kind < 0.8:
            return f"<h2 main>{some(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul main>" + "".join(f"<li main>{some(2, 15)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>"
        return f"<blockquote main><p main>{some(5, 40)}</p></blockquote>"

    inner = [f"<h1 main>{some(1, 10)}</h1>"] + [block() for _ in range(draw.randint(1, 12))]
    for _ in range(draw.choice([0, 0, 1, 2])):
        inner.insert(draw.randint(0, len(inner)), furniture())
    article = "".join(inner)
    if draw.random() < 0.85:  # else it stands in the page without an element of its own
        opening = draw.choice(["<article main>", "<main main>", f"<div main class='{word(ARTICLE_WORDS)}'>", f"<div main{mute()}>", f"<div main{mute()}>"])
        article = opening + article + f"</{opening[1:].split()[0].rstrip('>')}>"
    page = "".join(furniture() for _ in range(draw.randint(0, 4))) + article + "".join(furniture() for _ in range(draw.randint(0, 4)))
    return f"<div>{page}</div>" if draw.random() < 0.3 else page


class _LabelledPage(Page):
    """A training page that also keeps which blocks are marked as the article's."""

    def __init__(self, source: str):
        self.marked = [False]
        super().__init__(source)

    def _open(self, tag: str, attributes: str, stack: list) -> None:
        count = len(self.tags)
        super()._open(tag, attributes, stack)
        if len(self.tags) > count:
            self.marked.append(attributes.startswith(" main"))


def train(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE_PAGES) -> BoostedTrees:
    """Fit the node model on pages laid out from passages of at most ``sample`` pages."""
    rows = pages.select(F.col(html_col).alias("html")).filter("html is not null").limit(sample).collect()
    passages = [p for r in rows for b, t, _ in Page(r["html"]).pieces if (p := t.strip())] or ["word"]
    draw = random.Random(7)
    made = [_LabelledPage(training_page(sorted(passages), draw)) for _ in range(TRAINING_PAGES)]
    return BoostedTrees().fit(np.concatenate([p.features() for p in made]), np.concatenate([p.marked for p in made]).astype("float64"))


def extract(source: str, model: BoostedTrees) -> str:
    page = Page(source)
    return page.text(page.decode(model.margin(page.features())))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Per page: ``page_id, url, text``."""
    model = model or train(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [Page(h) for h in batch["html"].to_pylist()]
            margins = model.margin(np.concatenate([p.features() for p in found]))
            ends = np.cumsum([0, *(len(p.tags) for p in found)])
            texts = [p.text(p.decode(margins[a:b])) for p, a, b in zip(found, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(read_documents(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
