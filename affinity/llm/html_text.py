"""Main text of web pages, found by a vote among the pages of each host.

Every page names the container that holds most of its prose: the innermost element with at least
four fifths of it, menus, notices and the like left out. It votes for that element's path, written
with tags and generalised classes. The votes are counted per host, and each page is read again with
its host's winning path; a page with little or nothing there uses its own best container. Titles,
leads and closing lines around the container belong to the text.

Names such as "share" or "widget" only make an element a suspect: it stays when it holds most of the
page's prose or lies on the winning path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import scratch_table

#: Elements that end the text before them and begin a block of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
tr ul""".split())
#: Elements whose content is never article text.
DROPPED = frozenset("""aside audio button canvas datalist dialog footer head iframe label legend menu nav noscript object script search
select style svg template textarea video""".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that mark what may stand beside an article.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist
complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login masthead menu menubar modal nav navbar navigation
newsletter notice notices notification overlay pagination pager popup promo promoted promotion related reply replies respond responses search
share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget widgets""".split())
#: Those of them whose elements can be longer than the article; they stay only around the page's h1 or main element.
LENGTHY = frozenset("""comment comments commentlist complementary consent contentinfo cookie cookies discussion disqus gdpr related replies
reply respond responses sidebar""".split())
#: Elements of running text, which belong to the article beside them.
PROSE = frozenset("blockquote center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li ol p pre ul".split())
#: Characters of prose from which an element counts as an article against its name or its host's vote; notices are shorter.
ARTICLE_CHARS = 500
_NAMES = re.compile(r"[a-z]+")
_NUMBERS, _LONG = re.compile(r"\d+"), re.compile(r"\d{3,}")
#: Elements that a new one of the same kind closes, and the elements that bound the search for them.
_CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}


@lru_cache(maxsize=10_000)
def _suspect_names(value: str) -> frozenset[str]:
    """The names in a class, id or role that speak of side matter."""
    found = set()
    for name in value.lower().split():
        words = _NAMES.findall(name)
        if not BESIDE.isdisjoint(words) and not {"has", "with", "no"} & set(words):
            found.add(name)
        if words[-1:] == ["header"] and words[:1] in (["site"], ["page"], ["header"]):
            found.add(name)
    return frozenset(found)


@lru_cache(maxsize=10_000)
def _kind(name: str) -> tuple[bool, bool]:
    """Whether a suspect name stands for lengthy side matter, and whether it begins with a word for side matter."""
    words = _NAMES.findall(name)
    topic = words[0] in ("category", "tag")  # tells what an article is about
    return not topic and not LENGTHY.isdisjoint(words), words[0] in BESIDE or words[-1] == "header"


class Page(HTMLParser):
    """Blocks of text and the tree of block elements around them."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.steps, self.dropped = [-1], [""], [False]
        self.suspect: dict[int, frozenset[str]] = {}
        self.heads: list[int] = []
        self.inline = False
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.link = self.linked = 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.stack[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def _never_text(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or tag == "header" and not any(t in ("article", "main") for t, _ in self.stack):
            return True
        return tag not in ("html", "body", "main") and ("hidden" in attrs or attrs.get("aria-hidden") == "true")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = 1
        own, parent = dict(attrs), self.stack[-1][1]
        if tag in EMPTY:
            self.text.append(" " if tag in ("br", "hr", "img") else "")
            return
        names = frozenset()
        if own and tag not in ("html", "body", "main", "article"):
            names = names.union(*[_suspect_names(own[a]) for a in ("class", "id", "role") if own.get(a)])
        if tag == "form":  # some servers wrap the whole page in one
            names |= {f"form-{len(self.parents)}"}
        # an inline element matters only if it may be dropped, or inside one of its kind, to pair the end tags
        if tag not in BLOCKS and tag not in DROPPED:
            if not names and not (own and self._never_text(tag, own)):
                if self.inline and any(t == tag for t, _ in self.stack):
                    self.stack.append((tag, parent))
                return
            self.inline = True
        self._end_block()
        if tag in BLOCKS:
            self._close("p", ("article", "section", "div", "td", "li", "blockquote", "button"))
        if tag in _CLOSES:
            self._close(tag, _CLOSES[tag])
            self._close({"dt": "dd", "dd": "dt", "td": "th", "th": "td"}.get(tag, tag), _CLOSES[tag])
        parent = self.stack[-1][1]
        # long numbers, and all numbers of an id, name one page rather than a part of the layout
        name = (own.get("class") or _NUMBERS.sub("#", own.get("id") or "")).lower().split()
        self.parents.append(parent)
        self.steps.append(tag + ("." + _LONG.sub("#", name[0]).replace("/", "") if name else ""))
        self.dropped.append(self.dropped[parent] or self._never_text(tag, own))
        self.stack.append((tag, len(self.parents) - 1))
        if names:
            self.suspect[len(self.parents) - 1] = names
        if tag in ("h1", "main"):
            self.heads.append(len(self.parents) - 1)

    def _close(self, tag: str, bounds: tuple[str, ...] = ()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                if self.stack[-1][1] != self.stack[i - 1][1]:
                    self._end_block()
                del self.stack[i:]
                return
            if self.stack[i][0] in bounds:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if any(t == tag for t, _ in self.stack):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.stack[-1][1]]:
            self.text.append(data)
            self.linked += self.link * len(data)

    def _tag(self, node: int) -> str:
        return self.steps[node].partition(".")[0]

    def path(self, node: int) -> str:
        """An element's path, from the outermost element on."""
        steps = []
        while node >= 0:
            steps.append(self.steps[node])
            node = self.parents[node]
        return "/".join(reversed(steps))

    def _along(self, path: str) -> tuple[list[bool], list[bool]]:
        """For each element, whether it lies on the way to a path, and whether it is one of those there."""
        steps = path.split("/")
        depth = [1] * len(self.parents)
        for node in range(1, len(depth)):
            before = depth[self.parents[node]]
            depth[node] = before + 1 if 0 < before < len(steps) and self.steps[node] == steps[before] else 0
        return [n > 0 for n in depth], [n == len(steps) for n in depth]

    def _held(self, out: list[bool]) -> list[int]:
        """Characters of prose in each element, without those left out."""
        held = [0] * len(self.parents)
        for node, text, linked in self.blocks:
            if not out[node]:
                held[node] += max(0, len(text) - 2 * linked)
        for node in range(len(held) - 1, 0, -1):
            held[self.parents[node]] += held[node]
        return held

    def left_out(self, path: str | None = None) -> list[bool]:
        """For each element, whether it is side matter; elements on ``path`` are not."""
        out = [False] * len(self.parents)
        if not self.suspect:
            return out
        start = min(self.suspect)  # what comes before stays
        on_path = self._along(path)[0] if path else [False] * len(out)
        headed = set()
        for node in self.heads:
            while node > 0 and node not in headed:
                headed.add(node)
                node = self.parents[node]
        kept: set[str] = set()
        for lengthy in (True, False):  # what is left after lengthy side matter is the measure for the rest
            held, sums, above = self._held(out), Counter(), [frozenset()] * len(out)
            for node in range(start, len(out)):
                above[node] = above[self.parents[node]]
                if names := self.suspect.get(node):
                    for name in names - above[node]:
                        if _kind(name)[0] == lengthy and (not lengthy or node in headed):
                            sums[name] += held[node]
                    above[node] |= names
            kept |= {name for name, n in sums.items() if 2 * n > held[0] and (n >= ARTICLE_CHARS or not _kind(name)[1])}
            for node in range(start, len(out)):
                out[node] = out[self.parents[node]]
                if not out[node] and node in self.suspect and (not on_path[node] or self._tag(node) == "form"):
                    out[node] = any(_kind(name)[0] or not lengthy for name in self.suspect[node] - kept)
        return out

    def best(self, out: list[bool] | None = None) -> tuple[int, int]:
        """The innermost element with four fifths of the prose, and the number of characters it holds."""
        held = self._held(self.left_out() if out is None else out)
        node = 0
        for child in range(1, len(held)):  # children come after their parents
            if self.parents[child] == node and held[child] and 5 * held[child] >= 4 * held[0]:
                node = child
        while self._tag(node) in ("p", "h1", "h2", "h3", "pre", "li"):
            node = self.parents[node]  # a single paragraph is no container
        return node, held[node]

    def _with_surroundings(self, path: str, out: list[bool]) -> list[bool]:
        """Elements at a path and in the article around them.

        That is the enclosing article, or else main element, and from there the highest element that
        adds nothing but running text.
        """
        inside = self._along(path)[1]
        for node in range(1, len(inside)):
            inside[node] |= inside[self.parents[node]]
        if not any(inside[node] and not out[node] for node, _, _ in self.blocks):
            return [False] * len(inside)
        tops = {node for node in range(len(inside)) if inside[node] and (node == 0 or not inside[self.parents[node]])}
        around: dict[str, set[int]] = {"article": set(), "main": set()}
        for node in tops:
            while node > 0:
                if self._tag(node) in around:
                    around[self._tag(node)].add(node)
                node = self.parents[node]
        tops |= around["article"] or around["main"]
        # elements with text that is neither inside nor running text, and all elements around them
        inside, other = [False] * len(inside), [False] * len(inside)
        for node in range(len(inside)):
            inside[node] = node in tops or node > 0 and inside[self.parents[node]]
        added = [False] * len(inside)
        for node, text, linked in self.blocks:
            if not inside[node] and not out[node]:
                while self._tag(node) in PROSE:
                    node = self.parents[node]
                    other[node] |= 2 * linked > len(text)
                added[node] = True
                other[node] |= 2 * linked > len(text)
        # running text counts for the element it stands in; that element must hold the container, too
        holds = [node in tops for node in range(len(inside))]
        for node in range(len(inside) - 1, 0, -1):
            holds[self.parents[node]] |= holds[node]
        for node in range(len(inside) - 1, 0, -1):
            other[node] |= added[node] and not holds[node]
            other[self.parents[node]] |= other[node]
        for node in range(len(inside)):
            inside[node] |= holds[node] and added[node] and not other[node] or node > 0 and inside[self.parents[node]]
        return inside

    def text_in(self, path: str | None) -> str:
        """Text of the article at a path, or at the best container if that holds an article and the path next to nothing."""
        if path is None or not self.blocks:
            return ""
        out = self.left_out(path)
        inside = self._with_surroundings(path, out)
        there = sum(max(0, len(text) - 2 * linked) for node, text, linked in self.blocks if inside[node] and not out[node])
        most = sum(len(text) for _, text, _ in self.blocks)
        if not any(inside) or most >= ARTICLE_CHARS and most > 5 * there:
            own_out = self.left_out()
            own, held = self.best(own_out)
            if not any(inside) or held >= ARTICLE_CHARS and held > 5 * there:
                out, inside = own_out, self._with_surroundings(self.path(own), own_out)
        return "\n".join(text for node, text, _ in self.blocks if inside[node] and not out[node])


def _votes(html: Column) -> Column:
    @F.pandas_udf("path string, weight long")
    def vote(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for html in pages:
            page = Page(html)
            node, held = page.best()
            rows.append((page.path(node), math.isqrt(held)))
        return pd.DataFrame(rows, columns=["path", "weight"])

    return vote(html)


def _text(html: Column, path: Column) -> Column:
    @F.pandas_udf("string")
    def text(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(html).text_in("" if pd.isna(path) else path) for html, path in zip(pages, paths)], dtype="object")

    return text(html, path)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", result_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each: blocks in page order, one line each, character references decoded.

    A vote weighs as the square root of the prose behind it, so that one long page does not outvote many; ties
    go to the path that is last in order. Pages without a host (a null or odd URL) vote together. Null and empty pages
    have the empty text. A column of ``pages`` named ``result_col`` is replaced.
    """
    def host(url: Column) -> Column:
        return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))

    rest = [c for c in pages.columns if c != result_col]
    rows = pages.select(F.struct(*rest).alias("row"), F.col(html_col).alias("html"), host(F.col(url_col)).alias("host"))
    votes = pages.select(host(F.col(url_col)).alias("host"), _votes(F.col(html_col)).alias("vote")).where("vote.weight > 0")
    counted = votes.groupBy("host", "vote.path").agg(F.sum("vote.weight").alias("weight"))
    winners = scratch_table(counted.groupBy("host").agg(F.max(F.struct("weight", "path")).alias("won")).select("host", "won.path"), "host_paths")
    return rows.join(winners, "host", "left").select("row.*", _text(F.col("html"), F.col("path")).alias(result_col))
