"""The main text of web pages: the best-scoring run of words and tags.

A page is a row of words, which score above zero, and tags, which score below. One scan finds the run
with the largest sum: the article, since menus and lists of links hold many tags for few words. The
weights are learned on pages that mark their article with an `article` or `main` element: where the best
run is another than the marked one, the weights of both runs' parts move apart. Each such page is learned
twice, with and without the marking tags, so that the weights also hold for pages that lack them.

Elements that are never main text (scripts, styles, forms, menus, side bars, page headers and footers, and
those whose class, id or role names an advert, a notice or reader comments) count for nothing wherever
they stand, and their text is left out, unless the article stands inside them. The text of a run is cut
into blocks at block-level tags; character references are decoded, and white space becomes one space.

A page that is null or empty or has no words gives an empty text. Unclosed tags are taken as they come:
an element to leave out that never closes loses only the text up to the next tag. Of runs that score
alike the first counts. Repeated pages give repeated rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table

#: Elements read as a whole, comments, and tags with their attributes.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
                    r"<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?>|<[/!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
MARKED = ("article", "main")
LEFT_OUT = frozenset("head nav header footer aside form button select menu dialog object audio video canvas".split())
#: Words in a class, id or role that name something other than the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "comment comments disqus replies cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination sidebar aside widget related share sharing social login search "
    "masthead topbar toolbar complementary contentinfo".split())
#: Whole names of page headers and footers; longer ones, such as article-header, may hold the title.
PAGE_EDGES = frozenset("header footer page-header page-footer site-header site-footer".split())
EMPTY = frozenset("br img hr input meta link source wbr area base col embed track param".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr label".split())
WORD, LINKED = "word", "linked word"
START = {WORD: 1.0, LINKED: 0.3}
#: Weights of tags that no labelled page has: block-level ones, and those within text.
TAG, TAG_IN_TEXT = -1.0, -0.1


class Part(NamedTuple):
    """A tag, or text between two tags with its number of words; parts left out of the page have no kind."""

    kind: str | None
    words: int
    text: str
    breaks: bool


def names_other_content(attributes: str) -> bool:
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            if name in PAGE_EDGES or not LEFT_OUT_NAMES.isdisjoint(re.split(r"[-_]+", name)):
                return True
    return False


def read_tags(page: str) -> list[tuple[int, int, str, bool, bool]]:
    """Start, end, name, whether it closes, and whether the element is to be left out, of all tags; name is empty for other markup."""
    found = []
    for m in MARKUP.finditer(page):
        name = (m[3] or "").lower()
        other = bool(name) and not m[2] and name not in MARKED and (name in LEFT_OUT or ("=" in m[4] and name != "body" and names_other_content(m[4])))
        found.append((m.start(), m.end(), name, bool(m[2]), other))
    return found


def closing_tags(tags: list[tuple[int, int, str, bool, bool]]) -> dict[int, int]:
    """For each opening tag that is closed, the number of its closing tag."""
    waiting: dict[str, list[int]] = {}
    ends = {}
    for k, (_, _, name, closes, _) in enumerate(tags):
        if not name or name in EMPTY:
            continue
        if not closes:
            waiting.setdefault(name, []).append(k)
        elif waiting.get(name):
            ends[waiting[name].pop()] = k
    return ends


def read_parts(page: str) -> list[Part]:
    """The page in order: its tags, and the text between them."""
    tags = read_tags(page)
    ends = closing_tags(tags)
    marks = [k for k, tag in enumerate(tags) if tag[2] in MARKED and not tag[3]]
    parts, at, skip_to, links = [], 0, -1, 0
    next_mark = 0
    for k, (start, end, name, closes, other) in enumerate(tags):
        if start > at and k > skip_to:
            text = html.unescape(page[at:start])
            parts.append(Part(LINKED if links > 0 else WORD, len(text.split()), text, False))
        at = end
        if k <= skip_to:
            continue
        while next_mark < len(marks) and marks[next_mark] <= k:
            next_mark += 1
        close = ends.get(k, k)
        if other and not (next_mark < len(marks) and marks[next_mark] <= close):
            parts.append(Part(None, 0, "", name not in INLINE))
            skip_to = close
            if close == k:
                at = tags[k + 1][0] if k + 1 < len(tags) else len(page)
            continue
        if not name:
            parts.append(Part(None, 0, "", False))
            continue
        if name == "a":
            links = max(0, links + (-1 if closes else 1))
        parts.append(Part(("/" if closes else "") + name, 0, " " if name == "br" else "", name not in INLINE))
    if at < len(page):
        text = html.unescape(page[at:])
        parts.append(Part(LINKED if links > 0 else WORD, len(text.split()), text, False))
    return parts


def tag_weight(kind: str, weights: dict[str, float]) -> float:
    return weights.get(kind, TAG_IN_TEXT if kind.strip("/") in INLINE else TAG)


def score(part: Part, weights: dict[str, float]) -> float:
    if part.kind is None:
        return 0.0
    return part.words * weights[part.kind] if part.kind in START else tag_weight(part.kind, weights)


def best_run(parts: list[Part], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the parts with the largest sum, in one scan; equal ones if no word scores."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for k, part in enumerate(parts):
        if total <= 0:
            total, start = 0.0, k
        total += score(part, weights)
        if total > best:
            best, found = total, (start, k + 1)
    return found


def run_text(parts: list[Part]) -> str:
    """The text of the parts, one line a block."""
    blocks, block = [], []
    for part in [*parts, Part(None, 0, "", True)]:
        block.append(part.text)
        if part.breaks:
            text = " ".join("".join(block).split())
            if text:
                blocks.append(text)
            block = []
    return "\n".join(blocks)


def marked_run(parts: list[Part]) -> tuple[int, int] | None:
    """The parts from the first to the last word inside the page's only article, or only main element."""
    for name in MARKED:
        opens = [k for k, part in enumerate(parts) if part.kind == name]
        closes = [k for k, part in enumerate(parts) if part.kind == "/" + name]
        if len(opens) == len(closes) == 1 and opens[0] < closes[0]:
            worded = [k for k in range(opens[0], closes[0]) if parts[k].words]
            return (worded[0], worded[-1] + 1) if worded else None
    return None


def learn_weights(pages: list[str], passes: int = 8, step: float = 0.05) -> dict[str, float]:
    """Weights of words and tags under which the best run of each page is the marked one, as far as possible.

    Text inside the marked run counts as one word a part here, so that the weights hold for the shortest blocks.
    """
    lessons = []
    for page in pages:
        parts = read_parts(page)
        run = marked_run(parts)
        if run:
            parts[slice(*run)] = [part._replace(words=min(1, part.words)) for part in parts[slice(*run)]]
            bare = [part._replace(kind=None) if part.kind and part.kind.strip("/") in MARKED else part for part in parts]
            lessons += [(parts, run), (bare, run)]
    weights = dict(START)
    for _ in range(passes):
        missed = 0
        for parts, (start, end) in lessons:
            found = best_run(parts, weights)
            if {k for k in range(*found) if parts[k].words} == {k for k in range(start, end) if parts[k].words}:
                continue
            missed += 1
            moves = Counter()
            for run, way in (((start, end), 1), (found, -1)):
                for part in parts[run[0] : run[1]]:
                    if part.kind:
                        moves[part.kind] += way * (part.words if part.kind in START else 1)
            for kind, move in moves.items():
                if kind in START:
                    weights[kind] = max(0.1, weights[kind] + step * max(-1, min(1, move)))
                else:
                    weights[kind] = min(-0.001, tag_weight(kind, weights) + step * max(-4, min(4, move)))
        if not missed:
            break
    return weights


def labelled_pages(pages: DataFrame, column: str = "html", most: int = 400, longest: int = 1 << 16) -> list[str]:
    """A fixed sample of at most `most` different pages of up to `longest` characters that mark their article.

    The pages with the lowest hashes are taken; the hashes are chosen first, so that tasks send no pages that aren't used.
    """
    page = F.col(column)
    marked = pages.where((F.length(page) <= longest) & page.rlike(r"(?i)<(article|main)\b")).select(page.alias("page"), F.xxhash64(page).alias("hash"))
    chosen = [row["hash"] for row in marked.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not chosen:
        return []
    sample = marked.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("page").alias("page"))
    return [row["page"] for row in sample.orderBy("hash").collect()]


def main_text(weights: dict[str, float]):
    """A Spark function from whole pages to their main texts."""

    @ta.arrow_function(pa.string())
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for page in column:
            parts = read_parts(page.as_py() or "")
            start, end = best_run(parts, weights)
            texts.append(run_text(parts[start:end]))
        return pa.array(texts, pa.string())

    return extract


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, data_dir, "pages")
    extract = main_text(learn_weights(labelled_pages(pages)))
    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
