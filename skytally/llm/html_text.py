"""Extract the main text of web pages with wrappers inferred for each host.

A wrapper describes the pages of a host as one regular expression without
unions, kept as a tree: elements in order, each possibly optional or repeated,
and text slots. It starts as the first page and is aligned with one page after
another. Where texts differ, a slot results; elements that only one side has
become optional, and from an element to the next of its kind all is folded into one
repeated group. So each element has a kind of child once at most, and of texts only
hashes and sizes are kept: a wrapper grows with a host's templates, not with its
pages. Tasks infer wrappers from their own pages and these are aligned with each
other in two steps, so a host of any size needs no task that sees all its pages.

The wrapper tells where a host keeps its changing text. A page's main text is
that region without menus, notices and other furniture; a page that lacks the
region is its own wrapper.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table, staged

#: Elements that begin and end a block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset(["hr"])
#: An element of the first kind ends an open one of the kinds listed.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that hold no main text, unless they enclose it.
FURNITURE = frozenset("aside button dialog footer form header menu nav select".split())
#: Those that never enclose it.
MENUS = frozenset("button menu nav select".split())
#: Elements that hold the main text, if a page has them.
MAIN = frozenset(["article", "main"])
#: Words in a class, id or role that mark furniture.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus footer "
    "header menu nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
#: Groups of tasks whose wrappers of a host are merged first.
MERGED_PARTS = 64
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|template|noscript|svg|iframe|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'">])*+)>|<[!?][^>]*>|(?P<text>[^<]+|<)""",
    re.S | re.I,
)
_QUOTED = re.compile(r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))""")
#: Levels of the tree of a page.
DEEPEST = 100
_HINTS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def tokens(page: str) -> Iterator[re.Match | str]:
    """Tags, comments and texts in order; the bracket of a tag that never ends is text.

    To find out that a tag never ends takes a look at all that follows. Seen from a later tag, that has the same
    end unless the tag lies in quotes as seen from all earlier ones. So at most three such looks are needed, one for
    each way to be in or out of quotes.
    """
    at, last, looks = 0, page.rfind(">"), []
    while at < len(page):
        opens = page[at] == "<" and not page.startswith("<!--", at)
        if opens and (at > last or any(not _in_span(at, *look) for look in looks)):
            yield "<"
            at += 1
            continue
        token = _TOKEN.match(page, at)
        yield token if token["text"] is None else token["text"]
        if opens and token["text"] and page[at + 1 : at + 3].lstrip("/")[:1].isalpha():
            quoted = [m.span() for m in _QUOTED.finditer(page, at)]
            looks.append(([begin for begin, _ in quoted], [end for _, end in quoted]))
        at = token.end()


def _in_span(at: int, begins: list[int], ends: list[int]) -> bool:
    i = bisect_right(begins, at) - 1
    return i >= 0 and ends[i] > at


def parse(page: str) -> list:
    """The page as a tree: an element is [tag, children, hints], a text a string; end tags left out are supplied.

    Hints are its classes, id and role in lower case. Elements below level ``DEEPEST`` follow each other on that
    level, and go on in a new element after one inside them.
    """
    root: list = ["", [], []]
    # The open elements, each with its tag and where its content goes.
    stack, counts, texts = [("", root)], Counter(), []

    def flush() -> None:
        if not texts:
            return
        tag, place = stack[-1]
        if len(stack) > DEEPEST and (level := stack[DEEPEST - 1][1][1])[-1] is not place:
            place = [place[0], [], place[2]]
            level.append(place)
            stack[-1] = tag, place
        place[1].append("".join(texts))
        texts.clear()

    def close() -> str:
        flush()
        tag = stack.pop()[0]
        counts[tag] -= 1
        return tag

    for token in tokens(page):
        if isinstance(token, str):
            texts.append(token)
            continue
        tag = (token["tag"] or "").lower()
        if tag not in BLOCKS:
            if tag == "br":
                texts.append(" ")
            continue
        if token["end"]:
            while counts[tag] and close() != tag:
                pass
            continue
        while stack[-1][0] in ENDS.get(tag, {"p"}):
            close()
        flush()
        hints = [h for m in _HINTS.finditer(token["rest"]) for h in (m[1] or m[2] or m[3] or "").lower().split()]
        if len(stack) > DEEPEST and is_furniture(stack[-1][1], True):
            hints.append("ad")  # it lies in furniture, which the tree does not show here
        node = [tag, [], hints]
        stack[min(len(stack), DEEPEST) - 1][1][1].append(node)
        if tag not in VOID:
            stack.append((tag, node))
            counts[tag] += 1
    flush()
    return root


def is_furniture(node: list, in_article: bool) -> bool:
    """Whether an element looks like furniture by its tag or hints.

    In an article, and for headings and paragraphs, one word of a longer hint
    says nothing: "related-work" can name a section.
    """
    tag, _, hints = node
    if tag in FURNITURE:
        return True
    if tag in ("", "html", "body") or tag in MAIN:
        return False
    if not in_article and tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "p"):
        hints = [w for h in hints for w in re.findall(r"[^\W\d_]+", h)]
    return not MARKS.isdisjoint(hints)


def is_surely_furniture(node: list) -> bool:
    """Whether an element is furniture however much text it has: a form or a word of a longer hint is not enough."""
    return node[0] in FURNITURE - {"form"} or not MARKS.isdisjoint(node[2])


def clear_furniture(root: list) -> list:
    """The page with its furniture emptied.

    What looks like furniture stays if it encloses the article. What may be furniture, such as a form or a
    class "with-sidebar", also stays if it holds most of the text of the article or of a page without one.
    """
    sizes: dict[int, int] = {}
    articles: list[tuple[int, bool, list[list]]] = []
    outside = 0

    def measure(node: list, above: list[list], hidden: bool, in_article: bool) -> int:
        nonlocal outside
        if node[0] in MENUS:
            return 0
        here = [*above, node] if not in_article else above
        hidden = hidden or is_furniture(node, in_article)
        inner = in_article or node[0] in MAIN
        own = sum(len(c.strip()) for c in node[1] if isinstance(c, str))
        outside += 0 if hidden else own
        size = own + sum(measure(c, here, hidden, inner) for c in node[1] if not isinstance(c, str))
        sizes[id(node)] = size
        if size and inner and not in_article:
            articles.append((size, hidden, here))
        return size

    measure(root, [], False, False)
    # An article within apparent furniture is a teaser or comment, unless it has more text than all the rest.
    true = [a for a in articles if not a[1]] or [a for a in articles if a[0] > outside]
    path = max(true, key=lambda a: a[0])[2] if true else [root]
    enclosing, most = {id(n) for n in path}, sizes[id(path[-1])] / 2

    def clear(node: list, in_article: bool, in_scope: bool) -> None:
        in_article, in_scope = in_article or node[0] in MAIN, in_scope or node is path[-1]
        for child in node[1]:
            if isinstance(child, str):
                continue
            most_text = in_scope and sizes.get(id(child), 0) > most and not is_surely_furniture(child)
            kept = id(child) in enclosing or most_text
            if not kept and is_furniture(child, in_article):
                child[1].clear()
            else:
                clear(child, in_article, in_scope)

    clear(root, False, False)
    return root


def wrapper_of(node: list | str) -> dict:
    """The wrapper of one page: its elements with like ones folded together."""
    if isinstance(node, str):
        text = node.strip()
        return {"name": "#", "text": xxhash.xxh64_intdigest(text.encode("utf-8", "replace")), "size": len(text)}
    children = [wrapper_of(c) for c in node[1] if not isinstance(c, str) or c.strip()]
    return {"name": node[0], "size": sum(c["size"] for c in children), "of": _folded(children)}


def _folded(items: list[dict]) -> list[dict]:
    """Items with each name once: a repeated group takes in all from an item to the next of its name."""
    out: list[dict] = []
    places: dict[str, int] = {}
    for item in items:
        at = places.setdefault(item["name"], len(out))
        if at == len(out):
            out.append(item)
            continue
        out[at] = align(out[at], item)
        # What lies between need not occur in every round of the group.
        out[at:] = [x | {"repeated": True} | ({"optional": True} if len(out) - at > 1 else {}) for x in out[at:]]
    return out


def align(a: dict, b: dict) -> dict:
    """The wrapper of all that two wrappers of the same name describe. ``size`` adds up the text in slots."""
    both = {"name": a["name"], "size": a["size"] + b["size"]}
    both |= {k: True for k in ("optional", "repeated") if a.get(k) or b.get(k)}
    if a["name"] == "#":
        same = a["text"] is not None and a["text"] == b["text"]
        return both | {"text": a["text"] if same else None, "size": a["size"] if same else both["size"]}
    left, right, items = a["of"], b["of"], []
    names, others = [x["name"] for x in left], [x["name"] for x in right]
    if names == others:
        return both | {"of": [align(x, y) for x, y in zip(left, right, strict=True)]}
    matcher = SequenceMatcher(None, names, others, autojunk=False)
    for kind, i, i_end, j, j_end in matcher.get_opcodes():
        if kind == "equal":
            items += [align(x, y) for x, y in zip(left[i:i_end], right[j:j_end], strict=True)]
        else:
            items += [x | {"optional": True} for x in left[i:i_end] + right[j:j_end]]
    return both | {"of": _folded(items)}


def main_region(wrapper: dict) -> list[str]:
    """Names of the elements that lead to the region with the main text.

    That is the largest article or main element. Without one it is the whole
    page, as all text outside furniture may belong to it.
    """

    def inside(node: dict, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for child in node.get("of", []):
            if child["name"] != "#":
                here = [*path, child["name"]]
                if child["name"] in MAIN and child["size"]:
                    yield child["size"], here
                else:
                    yield from inside(child, here)

    if marked := max(inside(wrapper, []), default=None, key=lambda found: found[0]):
        return marked[1]
    return []


def _blocks(node: list) -> Iterator[str]:
    run = ""
    for child in node[1]:
        if isinstance(child, str):
            run += child
            continue
        yield run
        run = ""
        yield from _blocks(child)
    yield run


def main_text(page: str, region: list[str] | None) -> str:
    """Text blocks of the region, one to a line; of the page's own region if it lacks that one."""
    root = clear_furniture(parse(page))

    def found(path: list[str]) -> list[list]:
        nodes = [root]
        for name in path:
            nodes = [c for n in nodes for c in n[1] if not isinstance(c, str) and c[0] == name]
        return nodes

    nodes = found(region) if region is not None else []
    nodes = nodes or found(main_region(wrapper_of(root)))
    texts = (" ".join(html.unescape(b).split()) for node in nodes for b in _blocks(node))
    return "\n".join(t for t in texts if t)


def infer_regions(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """(host, region) for every host, region as JSON, from all its pages."""
    by_value(__name__)

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, dict] = {}
        for batch in batches:
            for name, text in zip(batch["host"], batch["page"], strict=True):
                new = wrapper_of(clear_furniture(parse(text)))
                wrappers[name] = align(wrappers[name], new) if name in wrappers else new
        yield pd.DataFrame({"host": wrappers.keys(), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(align, map(json.loads, group["wrapper"]))
        return pd.DataFrame({"host": [group["host"].iat[0]], "wrapper": [json.dumps(wrapper)]})

    def region(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: json.dumps(main_region(json.loads(w))))

    schema = "host string, wrapper string"
    known = pages.where(F.col(page).isNotNull()).select(F.col(host).alias("host"), F.col(page).alias("page"))
    partial = known.mapInPandas(of_task, schema).withColumn("part", F.spark_partition_id() % MERGED_PARTS)
    of_hosts = partial.groupBy("host", "part").applyInPandas(merged, schema).groupBy("host").applyInPandas(merged, schema)
    return of_hosts.select("host", F.pandas_udf(region, "string")("wrapper").alias("region"))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text``, its main text, and ``n_chars``, the characters in it.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks. Pages that are null, empty or
    without main text have an empty text. Pages without a host, by null or odd
    URLs, share one wrapper. Columns with the names of new ones are replaced.
    """
    by_value(__name__)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))
    placed = pages.withColumn("_host", host)
    # Stored, so that Spark knows its size and can choose how to join it.
    regions = staged(infer_regions(placed, "_host", page), "regions").withColumnRenamed("host", "_host")

    def make():
        def compute(texts: pa.Array, where: pa.Array) -> list[pa.Array]:
            found = [
                main_text(t.as_py() or "", json.loads(r.as_py()) if r.is_valid else None) for t, r in zip(texts, where, strict=True)
            ]
            return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]

        return compute

    joined = placed.join(regions, "_host", "left").drop("_host")
    return map_columns(joined, [page, "region"], "text string, n_chars long", make).drop("region")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
