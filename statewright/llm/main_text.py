"""The main text of web pages, found by the ratio of text to tags.

A streaming parser turns a page into lines: the text between two block-level tags, with the
number of tags in it and the element that holds it.  Elements that never hold article text
(menus, scripts) are left out by their tag, and so are forms, unless the whole page lies in one.  Others (adverts, sidebars, reader comments)
are left out by class, id or role, unless they are the article or hold most of the page's
text: a wrapper is often named after a part that it contains.  The ratios of the remaining lines are smoothed with a Gaussian, and two-means clustering sets
the threshold that separates content lines from the rest; long lines are content at any
threshold.  An <article> or <main> that holds nearly all text of the content lines is taken.
On other pages it is the smallest element that holds every content line.  All of its lines are
kept, so that short paragraphs and headings between long ones survive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without article text, and words of class, id or role that mark others as such.
SKIPPED = frozenset("aside button canvas datalist dialog footer head iframe label legend menu nav noscript object script select style svg template textarea title".split())
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promoted "
    "recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn a name into a state of the element: has-sidebar, comments-open.
STATES = frozenset("allowed closed disabled enabled has have no open with without".split())
#: Elements that can hold an article, as against a paragraph of it.
HOLDERS = frozenset("article body center div main section td".split())
SMOOTHING = 1.0
#: Share of the content lines' text that an element marked up as the article must hold.
HOLDS = 0.9
#: The one kind of part that can be longer than the article.
READERS = frozenset("comment comments disqus replies respond".split())
#: Characters for each tag from which a line is prose, and from which it can be a sentence.
PROSE, SENTENCE = 100, 25
#: Share of an element and the unnamed rest from which it is more than the part it is named after.
WHOLE = 0.75
CLASS_WORDS = re.compile(r"[a-z]+")


def _marked(attrs: list) -> str:
    """What the names of an element say: readers' words, another part outside of the article,
    mixed if only some of its classes name a part, or nothing."""
    classes, found = [], set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for words in map(CLASS_WORDS.findall, value.lower().split()):
                marks = MARKS.intersection(words) if STATES.isdisjoint(words) else set()
                found |= marks
                classes.append(bool(marks))
                if marks and name != "class":
                    return "part" if READERS.isdisjoint(marks) else "readers"
    if not found:
        return ""
    return "mixed" if not all(classes) else "part" if READERS.isdisjoint(found) else "readers"


class _Lines(HTMLParser):
    """Collects lines as [element, text pieces, tags]; elements are numbers with a parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags_of, self.marks = [0], [""], [""]
        self.open = [("", 0, False)]  # tag, element, whether its text is skipped
        self.lines: list[list] = []
        self.fresh()

    def fresh(self) -> None:
        self.pieces: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append([self.open[-1][1], text, self.tags])
        self.fresh()

    def skips(self, tag: str, attrs: list) -> bool:
        if tag in SKIPPED:
            return True
        if tag == "header":
            return not any(t in ("article", "main") for t, _, _ in self.open)
        return tag not in ("html", "body", "main") and any(name == "hidden" for name, _ in attrs)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        mark = _marked(attrs) if attrs and tag not in ("html", "body", "main") else ""
        if tag in INLINE and not mark and not (attrs and self.skips(tag, attrs)):
            self.tags += 1
            return
        self.end_line()
        self.tags = 1
        if tag in VOID:
            return
        if tag == "p" or tag == "li":  # these end an open one of their kind
            self.leave(tag, within=True)
        self.parents.append(self.open[-1][1])
        self.tags_of.append(tag)
        self.marks.append(mark)
        self.open.append((tag, len(self.parents) - 1, self.open[-1][2] or self.skips(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def close(self) -> None:
        super().close()
        self.end_line()

    def leave(self, tag: str, within: bool = False) -> None:
        """Close the innermost open element of this name; unknown end tags change nothing."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if within and self.open[k][0] != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and not any(t == tag for t, _, _ in self.open):
            self.tags += 1
            return
        self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)


def _smooth(values: list[float], width: float) -> list[float]:
    reach = max(1, math.ceil(2 * width))
    kernel = [math.exp(-(k * k) / (2 * width * width)) for k in range(-reach, reach + 1)]
    total, n = sum(kernel), len(values)
    padded = [values[0]] * reach + values + [values[-1]] * reach
    return [sum(k * v for k, v in zip(kernel, padded[i : i + 2 * reach + 1])) / total for i in range(n)]


def _threshold(values: list[float]) -> float:
    """The midpoint between the centres of two clusters."""
    low, high = min(values), max(values)
    for _ in range(20):
        cut = (low + high) / 2
        lower, upper = [v for v in values if v <= cut], [v for v in values if v > cut]
        if not upper or not lower:
            return low
        centres = sum(lower) / len(lower), sum(upper) / len(upper)
        if centres == (low, high):
            break
        low, high = centres
    return (low + high) / 2


def _leave_out_forms(page: _Lines) -> None:
    """Drop the lines inside forms.  A form around the page's article, or around most of the
    text of a page that marks none, is the page itself and stays."""
    n, parents, tags = len(page.parents), page.parents, page.tags_of
    if "form" not in tags:
        return
    text, prose, articles = [0] * n, [0] * n, [0] * n
    for e, line, inner in page.lines:
        text[e] += len(line)
        prose[e] += len(line) >= SENTENCE * max(1, inner)
    for e in range(n - 1, 0, -1):
        articles[e] += tags[e] in ("article", "main") and text[e] > 0
        for sums in (text, prose, articles):
            sums[parents[e]] += sums[e]
    left_out = [False] * n
    for e in range(1, n):
        whole = articles[e] == articles[0] if articles[0] else prose[e] > 0 and text[e] >= WHOLE * text[0]
        left_out[e] = left_out[parents[e]] or tags[e] == "form" and not whole
    page.lines = [line for line in page.lines if not left_out[line[0]]]


def _without_parts(page: _Lines) -> list[list]:
    """The lines outside elements that are left out for their names."""
    parents, tags, marks = page.parents, page.tags_of, page.marks
    if not any(marks):
        return page.lines
    n = len(parents)
    within = [""] * n  # the outermost part that holds an element
    in_article = [False] * n
    for e in range(1, n):  # parents have lower numbers than children
        within[e] = within[parents[e]] or marks[e].replace("mixed", "")
        in_article[e] = in_article[parents[e]] or tags[parents[e]] == "article"
    text, unnamed, written = [0] * n, [0] * n, [0] * n  # characters in all, outside of parts, not by readers
    for e, line, _ in page.lines:
        text[e] += len(line)
        unnamed[e] += len(line) * (not within[e])
        written[e] += len(line) * (within[e] != "readers")
    articles = [0] * n
    for e in range(n - 1, 0, -1):
        articles[e] += tags[e] == "article" and written[e] > 0
        for sums in (text, unnamed, written, articles):
            sums[parents[e]] += sums[e]

    def holds_article(e: int) -> bool:
        if tags[e] == "article" and not in_article[e]:
            return marks[e] == "mixed" or 2 * text[e] > text[0]
        if marks[e] == "mixed":
            return 2 * unnamed[e] > unnamed[0] or 2 * written[e] > written[0]
        if articles[e] < articles[0]:  # the page says that its article is elsewhere
            return False
        if marks[e] == "readers":
            return 2 * text[e] > text[0] and written[0] < PROSE
        return 2 * written[e] > written[0] and text[e] >= WHOLE * (text[e] + unnamed[0])

    left_out = [False] * n
    for e in range(1, n):
        left_out[e] = left_out[parents[e]] or bool(marks[e]) and not holds_article(e)
    return [line for line in page.lines if not left_out[line[0]]]


def main_text(html: str | None) -> str:
    """The article of a page: lines in page order, joined by one space; see the module."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    _leave_out_forms(page)
    lines = _without_parts(page)
    if not lines:
        return ""
    ratios = _smooth([len(text) / max(1, tags) for _, text, tags in lines], SMOOTHING)
    cut = _threshold(ratios)
    held = [0] * len(page.parents)
    content = [(element, text, len(text) / max(1, tags)) for (element, text, tags), ratio in zip(lines, ratios) if ratio >= cut or len(text) >= PROSE * max(1, tags)]
    # A word or two beside a long paragraph, such as the site's name, has a high ratio only by smoothing.
    for element, text, _ in [c for c in content if c[2] >= SENTENCE] or content:
        held[element] += len(text)
    for element in range(len(held) - 1, 0, -1):  # children have higher numbers than parents
        held[page.parents[element]] += held[element]

    def smallest(enough: float) -> int:
        return max((e for e in range(1, len(held)) if held[e] >= enough and page.tags_of[e] in HOLDERS), default=0)

    article, above = smallest(held[0]), [smallest(HOLDS * held[0])]
    while above[-1]:
        above.append(page.parents[above[-1]])
    for tag in ("article", "main"):  # a page that says where its article is, is taken at its word
        if marked := [e for e in above if page.tags_of[e] == tag]:
            article = marked[-1]
            break
    inside = [e == article for e in range(len(held))]
    for element in range(article + 1, len(held)):
        inside[element] = inside[page.parents[element]]
    return " ".join(text for element, text, _ in lines if inside[element])


@F.pandas_udf(StringType())
def _extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(html) for html in batch], dtype="object")


def extract_main_text(html: Column) -> Column:
    """The main text of an HTML column; empty for NULL, empty and text-free pages."""
    return _extract(html)
