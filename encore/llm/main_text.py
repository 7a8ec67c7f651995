"""The main text of web pages, by a maximum-scoring run of page content.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, and one linear scan finds the contiguous run with the best sum: the
content.  How much a tag costs is learned from labelled pages, those that mark their
own content with an article element.  Tags that occur inside content cost next to
nothing; tags that stand outside it or delimit it cost many words.  Elements that are
never content (menus, footers, forms) are left out with all they hold, however much that
is, also in the middle of an article.  So are those whose class, id or role names an
advert, a sidebar, reader comments or the like.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as page text.
HIDDEN = frozenset("script style head title noscript template svg math iframe object select textarea canvas audio "
                   "video map".split())
# What page elements usually are: content, or something around it.
CONTENT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre code figcaption b i em strong u s sub sup small span q cite "
                    "mark br hr img wbr a ul ol li dl dt dd table thead tbody tfoot tr td th caption figure picture "
                    "source time abbr var kbd samp del ins div section body html".split())
AROUND = frozenset("nav footer aside form button header menu dialog fieldset input label".split())
# Class, id and role names tell what an element is for.  A name does when all its parts are
# among these, and one of them is in NAMED_AROUND.
NAMED_AROUND = re.compile(r"nav\w*|menus?|submenu|side|sidebars?|footer|masthead|breadcrumbs?|ads?\d*|adverts?|advertisements?|"
                          r"advertising|sponsor\w*|promos?|promotions?|banners?|cookies?|consent|gdpr|notices?|alerts?|popups?|"
                          r"modals?|comments?|disqus|replies|respond|shar(?:e|es|ing)|social|related|recommend\w*|newsletter|"
                          r"subscribe|signup|login|search|widgets?|pagination|toolbar|complementary|contentinfo")
PLACED = re.compile(r"area|lists?|section|box|boxes|containers?|wrap|wrapper|blocks?|items?|groups?|panels?|bars?|top|bottom|"
                    r"left|right|site|page|global|primary|secondary|inner|outer|links?|buttons?|icons?|posts?|stories|form|"
                    r"thread|sticky|fixed|slots?|units?|inline|reader|user|\d+\w*|")
OF_COMMENTS = re.compile(r"body|content|text|author|meta|entry")
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption ul ol li dl dt dd table tr caption figure div section "
                   "article main body html hr header address details summary".split())
GAPS = frozenset("br td th img".split())
INLINE = frozenset("button input label".split())  # of AROUND
IMPLIED_END = frozenset("li dt dd tr td th option".split())  # end where the next one starts
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKED = frozenset(("article", "main"))
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*+>|<\?[^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)|[^<]++|<", re.S)
_TAG_END = re.compile(r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>""")
_NAMED = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW_END = {name: re.compile(f"</{name}", re.I) for name in ("script", "style", "title", "textarea", "noscript",
                                                             "template", "iframe", "svg")}
_WORDS_PER_NAT = 50.0  # a tag's cost in words for each unit of log odds


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, key, text): kind is 'text', 'open' or 'close'.  The key is the
    element's name, with '!' when its class, id or role names something around content."""
    at, last_end, quotes = 0, page.rfind(">"), True
    while at < len(page):
        match = _PIECE.match(page, at)
        at = match.end()
        name = match[2]
        if name is None:
            if not match[0].startswith(("<!", "<?")):
                yield "text", "", match[0]
            continue
        if at > last_end:  # the page breaks off inside a tag
            return
        end = _TAG_END.match(page, at) if quotes else None
        quotes = end is not None  # after a quote that stays open, quotes mean nothing more
        attributes = page[at:end.end() - 1 if end else page.index(">", at)]
        at += len(attributes) + 1
        name = name.lower()
        if match[1]:
            yield "close", name, ""
            continue
        if name in _RAW_END and not attributes.endswith("/"):  # holds no tags of its own
            end = _RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
            close = page.find(">", at)
            at = len(page) if close < 0 else close + 1
            continue
        yield "open", name + ("!" if attributes and _hinted(name, attributes) else ""), ""


def _hinted(name: str, attributes: str) -> bool:
    """Whether class, id or role name something around content.  Ids of headings and
    sections are often made from their titles: a section's counts only as a whole."""
    return any(_around(value) for kind, *values in _NAMED.findall(attributes) for value in "".join(values).split()
               if not (kind.lower() == "id" and name in TITLED
                       and not (name == "section" and NAMED_AROUND.fullmatch(value.lower()))))


@lru_cache(maxsize=10_000)
def _around(value: str) -> bool:
    parts = re.split("[-_:]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", value).lower())
    named = [p for p in parts if NAMED_AROUND.fullmatch(p)]
    of_comments = any(p.startswith("comment") for p in named)
    return bool(named) and all(p in named or PLACED.fullmatch(p) or of_comments and OF_COMMENTS.fullmatch(p) for p in parts)


def _prior(key: str) -> tuple[float, float]:
    """(times inside, times outside content) that a tag is taken to have been seen."""
    if key.endswith("!") or key in AROUND or key in HIDDEN:
        return 0.0, 20.0
    return (20.0, 0.0) if key in CONTENT else (1.0, 1.0)


def tag_counts(page: str | None) -> Counter:
    """Of a page that marks its content: (tag, inside content) counted.  Tags within an
    element that is itself around content say nothing and are not counted."""
    counts: Counter = Counter()
    if not page or "<article" not in page:
        return counts
    depth, around, stack = 0, None, []
    for kind, key, _ in pieces(page):
        name = key.rstrip("!")
        if kind == "open":
            if around is None:
                counts[key, depth > 0 and name not in MARKED] += 1
            if name in VOID:
                continue
            stack.append(name)
            if around is None and name not in MARKED and _prior(key)[1] > _prior(key)[0]:
                around = len(stack)
            depth += name == "article"
        elif kind == "close" and name in stack:
            while stack:
                last = stack.pop()
                depth -= last == "article"
                if around is not None and len(stack) < around:
                    around = None
                if last == name:
                    break
    return counts


def learn_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """The cost in words of each known tag, from all pages that mark their content."""
    @F.pandas_udf("array<struct<tag:string,inside:boolean,n:long>>")
    def counted(batch: pd.Series) -> pd.Series:
        total: Counter = Counter()
        for page in batch:
            total.update(tag_counts(page))
        rows = [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in total.items()
                if tag.rstrip("!") in CONTENT | AROUND | MARKED and tag not in ("html", "body")]
        return pd.Series([rows] + [[]] * (len(batch) - 1), dtype=object)

    seen = pages.where(F.contains(F.col(html_col), F.lit("<article"))) \
        .select(F.explode(counted(F.col(html_col))).alias("c")).groupBy("c.tag", "c.inside").agg(F.sum("c.n").alias("n"))
    counts = {(r.tag, r.inside): r.n for r in seen.collect()}
    return costs_from({tag: (counts.get((tag, True), 0), counts.get((tag, False), 0)) for tag, _ in counts})


def costs_from(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Costs from (times inside, times outside content) per tag, with the usual role of
    each element added."""
    keys = {*counts, *MARKED, *CONTENT, *AROUND, *(k + "!" for k in CONTENT | AROUND)}
    costs = {}
    for key in keys:
        inside, outside = (a + b for a, b in zip(counts.get(key, (0, 0)), _prior(key)))
        if key in MARKED:
            outside += 20.0
        costs[key] = max(0.0, _WORDS_PER_NAT * math.log((outside + 0.5) / (inside + 0.5)))
    return costs


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The content of a page: its blocks in order, joined by empty lines.

    Character references are decoded and white space within a block becomes one
    space.  NULL, empty pages and pages without words give ''.
    """
    blocks: list[list[str]] = [[]]  # text of each block
    marks: list[tuple[int, float]] = []  # (number of the block before which a cost lies, the cost)
    stack: list[str] = []
    skipped = None  # depth of the element that is left out
    wraps = False  # it may hold the page all the same
    for kind, key, text in pieces(page or ""):
        if kind == "text":
            if skipped is None:
                blocks[-1].append(text)
            continue
        name = key.rstrip("!")
        breaks = name in BLOCKS or name in MARKED or name in AROUND and name not in INLINE
        if kind == "open":
            cost = costs.get(key, 0.0)
            if stack and (stack[-1] == "p" and breaks or stack[-1] == name and name in IMPLIED_END):
                stack.pop()
                if skipped is not None and len(stack) < skipped:
                    skipped, wraps = None, False
            if name not in VOID:
                stack.append(name)
                if skipped is None and name not in ("html", "body") and (
                        key.endswith("!") or name in HIDDEN or name in AROUND and cost > 0):
                    skipped, wraps = len(stack), name in ("form", "head") and not key.endswith("!")
                elif wraps and name in ("body", *MARKED) and not key.endswith("!"):
                    skipped, wraps = None, False
        else:
            if name not in stack:
                continue
            while stack.pop() != name:
                pass
            cost = costs.get(name, 0.0)
            if skipped is not None and len(stack) < skipped:
                skipped, wraps = None, False
                if breaks:
                    blocks.append([])
                continue
        if skipped is not None:
            continue
        if name in GAPS:
            blocks[-1].append(" ")
        elif breaks:
            blocks.append([])
        if cost > 0 and name not in VOID and name not in ("body", "html"):
            marks.append((len(blocks) - 1, cost))
    texts = [" ".join(html.unescape("".join(b)).split()) for b in blocks]
    cost_before = Counter()
    for number, cost in marks:
        cost_before[number] += cost
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for number, text in enumerate(texts):
        total -= cost_before[number]
        if total <= 0:
            total, start = 0.0, number
        total += text.count(" ") + 1 if text else 0
        if total > best:
            best, best_run = total, (start, number + 1)
    return "\n\n".join(t for t in texts[slice(*best_run)] if t)


def main_text_column(page: Column, costs: dict[str, float]) -> Column:
    """:func:`main_text` of a column of pages."""
    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, costs) for p in batch], dtype=object)

    return extracted(page)
