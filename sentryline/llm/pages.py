"""The main text of web pages.

A page is a sequence of words and tags.  Words score positive, tags negative, and
the main text is the contiguous part with the largest sum, found in one pass.
The scores come from pages that mark their article: a tag costs more the more
rarely it stands inside articles.  Elements that never belong to the main text
(menus, forms, adverts, comments and the like) are left out by their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.llm.texts import map_texts

# Elements whose content is no text of the page.
RAW = "script style title noscript template textarea select svg math iframe object canvas audio video button"
# Elements that hold no part of the main text.
ASIDE = set("nav footer aside form menu dialog".split())
# Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
INLINE = set("a abbr b br cite code em font i img input label q s small span strong sub sup time u".split())
ARTICLE = {"article", "main"}
# What the start of a list item or table part ends, since end tags may be missing; a new block also ends a paragraph.
TABLE = set("table caption tbody thead tfoot tr td th".split())
CELLS, LISTED = {"td", "th", "caption"}, {"dd", "dt"}
ENDED = {"li": {"li"}, "dd": LISTED, "dt": LISTED, "td": CELLS, "th": CELLS, "tr": CELLS | {"tr"},
         **dict.fromkeys(("tbody", "thead", "tfoot"), TABLE - {"table"})}
ENDS_PARAGRAPH = BLOCKS - TABLE - {"body", "html", "legend"} | {"table", "dialog"}
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Whole names in a class, id or role that tell a menu, notice, advert, form or comment.  Other names that contain such
# a word, like has-sidebar or no-comments, often describe the layout around the main text.
NOT_TEXT = re.compile(r"""(?ix) (?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)
    (?:(?:site|page|main|top|bottom|post|article)[-_])?(?:
    ads? | advert\w* | banner | breadcrumbs? | comments? | complementary | consent |
    contentinfo | cookies? | disclaimer | disqus\w* | footer | login | masthead | menu | modal | nav | navbar |
    navigation | newsletter | notice | pagination | popup | promo\w* | related | replies | search | share | sharing |
    sidebar | signup | site-?header | social | sponsor\w* | subscribe | toolbar | widget )
    (?:[-_](?:\d+|articles|banner|bar|box|buttons?|consent|form|icons|links?|list|menu|notice|popup|posts|section|slot|
    unit|widget))* (?=["'\s/>]|\Z)""")
TOKEN = re.compile(rf"""(?isx) <!--.*?(?:-->|\Z) | <(?P<raw>{RAW.replace(' ', '|')})\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z)) | <[!?][^>]*+(?:>|\Z)""")
NESTED = BLOCKS - EMPTY - {"html", "body"}
WORD_SCORE, TAG_SCORE = 1.0, -3.0


@dataclass
class Scores:
    word: float = WORD_SCORE
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = TAG_SCORE


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(text before a tag, the tag's name with a slash if it ends an element, its attributes), then the last text."""
    at = 0
    for tag in TOKEN.finditer(page):
        yield page[at:tag.start()], (tag["end"] + tag["name"].lower()) if tag["name"] else "", tag["rest"] or ""
        at = tag.end()
    yield page[at:], "", ""


def count_tokens(page: str) -> Counter | None:
    """How often each tag, and words as ``""``, stand (inside, outside) the page's only article; None without one."""
    found, counts, inside = list(tokens(page)), Counter(), False
    if sum(name == "article" for _, name, _ in found) != 1 or not any(name == "/article" for _, name, _ in found):
        return None
    for text, name, _ in found:
        counts["", inside] += len(text.split())
        if name in ("article", "/article"):
            inside = name == "article"
        elif (plain := name.lstrip("/")) in BLOCKS | INLINE:
            counts[plain, inside] += 1
    return counts


def learn_scores(counts: dict[tuple[str, bool], int]) -> Scores:
    """Log odds of standing inside an article; words at least 0.1, tags at most 0."""
    totals = [sum(n for (_, inside), n in counts.items() if inside == side) + 1 for side in (False, True)]
    if min(totals) == 1:
        return Scores()
    odds = {name: log((counts.get((name, True), 0) + 0.5) / totals[1]) - log((counts.get((name, False), 0) + 0.5) / totals[0])
            for name in {name for name, _ in counts}}
    return Scores(max(odds.pop("", 0), 0.1), {name: min(value, 0) for name, value in odds.items()}, 0.0)


def best_part(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest sum; empty if no score is positive."""
    best, total, start, part = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, part = total, (start, i + 1)
    return part


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element never belongs to the main text; the header of an article may."""
    return name in ASIDE or name == "header" and not in_article or (
        name not in EMPTY | {"html", "body"} and bool(NOT_TEXT.search(attributes)))


class OpenBlocks(list):
    """Names of the open block elements, outermost first; end tags may be missing as HTML allows."""

    def start(self, name: str) -> None:
        """End what the start of an element ends."""
        if name in ENDS_PARAGRAPH:
            self._cut({"p"}, CELLS | {"table"})
        if name in ENDED:
            while self._cut(ENDED[name], {"table"} if name in TABLE else BLOCKS - {"address", "div", "p"}):
                pass  # a row's start ends the cell, then the row before it

    def end(self, name: str) -> None:
        """End the innermost element of this name with all in it; only an article's end reaches out of a table cell."""
        bounds = set() if name in ARTICLE else {"table"} if name in TABLE else CELLS | {"table"}
        self._cut({name}, bounds | {"ul", "ol"} if name == "li" else bounds)

    def _cut(self, names: set[str], bounds: set[str]) -> bool:
        """End the innermost element of ``names`` that lies inside all ``bounds``; whether there is one."""
        for i in range(len(self) - 1, -1, -1):
            if self[i] in names:
                del self[i:]
                return True
            if self[i] in bounds:
                break
        return False


def main_text(page: str, scores: Scores) -> str:
    """Blocks of the main text, one to a line, with single spaces between words."""
    pieces, values = [], []  # texts, with None at the edges of blocks, and their scores
    articles = []            # where articles start and end among the pieces
    blocks = OpenBlocks()
    left_out, depth = "", 0  # the element being left out, and how many of its name are open
    least = 0                # it has ended when fewer blocks are open

    def words(start: int, end: int) -> int:
        return sum(len(p.split()) for p in pieces[start:end] if p)

    for text, tag, attributes in tokens(page):
        if not left_out:
            pieces.append(unescape(text))
            values.append(scores.word * len(pieces[-1].split()))
        if not tag:
            continue
        name, ends = tag.lstrip("/"), tag[0] == "/"
        is_block = name in NESTED
        if not ends:
            blocks.start(name)
        elif is_block:
            blocks.end(name)
        if left_out and len(blocks) < least:
            own_end = ends and name == left_out and len(blocks) == least - 1
            left_out = ""
            if own_end:
                continue
        if is_block and not ends:
            blocks.append(name)
        if name in ARTICLE and not (left_out and articles):
            left_out = ""  # the page's first article ends what an unclosed element has left out
            articles.append((len(pieces), tag))
        elif left_out:
            if left_out not in NESTED:
                depth += (name == left_out) * (-1 if ends else 1)
                left_out = left_out if depth else ""
            continue
        elif not ends and is_aside(name, attributes, bool(articles) and articles[-1][1] in ARTICLE):
            left_out, depth, least = name, 1, len(blocks)
        pieces.append(None if name in BLOCKS else " " if name == "br" else "")
        values.append(scores.tags.get(name, scores.other_tag))

    start, end = best_part(values)
    for (first, opened), (last, closed) in pairwise(articles):
        # A part that lies mostly in one article is widened or cut to it.
        if closed == f"/{opened}" and 2 * words(max(first, start), min(last, end)) > words(start, end):
            start, end = first, last
            break
    lines = [[]]
    for piece in pieces[start:end]:
        if piece is None:
            lines.append([])
        else:
            lines[-1].append(piece)
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def train(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> Scores:
    """Scores from all pages that mark exactly one article; fixed ones if there is none.

    Only common HTML tags get scores, so the table of counts stays small.
    """
    def count(lists: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for texts in lists:
            yield {"counts": [[{"name": k, "inside": i, "n": n} for (k, i), n in (count_tokens(t) or {}).items()]
                              for t in texts]}

    counted = map_texts(pages, id_column, html_column, "counts array<struct<name:string,inside:boolean,n:bigint>>", count)
    rows = counted.select(F.inline("counts")).groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()
    return learn_scores({(r["name"], r["inside"]): r["n"] for r in rows})


def extract(pages: DataFrame, scores: Scores, kept: str | list[str] = "page_id",
            html_column: str = "html") -> DataFrame:
    """One row per page: the columns ``kept`` and ``text``; NULL, empty and wordless pages have an empty text."""
    return map_texts(pages, kept, html_column, "text string", lambda lists: (
        {"text": [main_text(t, scores) for t in texts]} for texts in lists))
