"""Main text of web pages by wrappers inferred per host.

Pages of one host come from the same templates. Their token streams are aligned
one after another into a wrapper, a regular expression without alternatives:
neighbours that repeat become a repeated group, parts that some pages lack
become optional, and texts become slots that count their characters. Parts that
read the same on pages with different stories are boilerplate. The wrapper shows
which part of the page holds the article, and every page of the host is read by it.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import corpus_table, map_rows, written

# Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|annotation|iframe|object|select|textarea|button|title"
# What follows a tag's name. A quote opens a value only after an equals sign.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<silent>{_SILENT})\b{_REST}>.*?(?:</(?P=silent)\s*>|$)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>{_REST})>|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_CONTAINERS = frozenset("html head body div section article main nav aside header footer form ul ol dl table menu fieldset figure details dialog".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote address figcaption caption summary legend hr option label".split())
_ASIDE_TAGS = frozenset("head nav aside footer form menu dialog".split())
# Parts of a page's layout; a list or table belongs to the text around it.
_LAYOUT_TAGS = frozenset("div section header".split())
# These hold the page; whatever their class says, it is about the page.
_PAGE_TAGS = frozenset("html body main".split())
# Words that name what is not the article. A class, id or role counts if it
# consists of them and of words for places: "site-footer", but not "no-sidebar".
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disqus footer form hidden login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_PLACE_WORDS = frozenset(
    "area bar block bottom box buttons container content entry feed global icons inner item items left links list main outer page panel placement "
    "post posts primary reader readers right secondary section site slot text thread top unit user users visitor visitors wrap wrapper zone".split())

# Groups in which the wrappers of a host are combined before the last step.
WRAPPER_GROUPS = 64


class Element(NamedTuple):
    name: str
    aside: bool
    children: list  # elements, and (tag, text) for blocks of text


def parse(page: str) -> Element:
    """Containers and the blocks of text in them; markup may be broken.

    Character references are decoded, white space inside a block becomes one
    space, and inline markup (``<br>`` too) only separates words where it
    stands for white space.
    """
    root = Element("", False, [])
    stack, block, text = [root], "p", []
    opened: Counter[str] = Counter()

    def flush() -> None:
        plain = " ".join(html.unescape("".join(text)).split())
        if plain:
            stack[-1].children.append((block, plain))
        text.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in _CONTAINERS:
            flush()
            block = "p"
            if not token["close"]:
                name = tag if tag in _PAGE_TAGS else " ".join([tag, *_names(token["rest"])])
                # An article inside another can be a comment on it.
                story = tag == "article" and not opened["article"]
                element = Element(name, not story and _is_aside(name), [])
                stack[-1].children.append(element)
                if not token["rest"].endswith("/"):
                    stack.append(element)
                    opened[tag] += 1
            elif opened[tag]:
                closed = None
                while closed != tag:
                    closed = stack.pop().name.split(" ")[0]
                    opened[closed] -= 1
        elif tag in _BLOCKS:
            flush()
            block = "p" if token["close"] else tag
        elif tag == "br":
            text.append(" ")
    text.append(page[at:])
    flush()
    return root


def _names(attributes: str) -> list[str]:
    """Whole class, id and role names, without their digits."""
    found = []
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() in ("hidden", "aria-hidden"):
            found += ["hidden"] * (value != "false")
        else:
            found += filter(None, ("-".join(re.findall(r"[a-z]+", v)) for v in value.split()))
    return found


@lru_cache(maxsize=65536)
def _is_aside(name: str) -> bool:
    tag, *names = name.split(" ")
    words = [set(n.split("-")) for n in names]
    return tag in _ASIDE_TAGS or any(w & _ASIDE_WORDS and w <= _ASIDE_WORDS | _PLACE_WORDS for w in words)


# A wrapper node: [name, aside, optional, repeated, characters of text, children,
# digest of its text or None if pages differ in it, digest of the story it was
# seen with or None if there were several].
NAME, ASIDE, OPTIONAL, REPEATED, CHARS, CHILDREN, TEXT, STORY = range(8)


def page_wrapper(page: Element) -> list:
    # The longest block tells stories apart, also where one is on several pages.
    longest = max(_blocks_of(page) or _blocks_of(page, asides=True), key=lambda b: (len(b), b), default="")
    return _node(page, _digest(longest))


def _digest(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def _blocks_of(page: Element, asides: bool = False) -> list[str]:
    blocks, todo = [], [page]
    while todo:
        for child in todo.pop().children:
            if not isinstance(child, Element):
                blocks.append(child[1])
            elif asides or not child.aside:
                todo.append(child)
    return blocks


def _at_any_depth(function: Callable[..., Iterator]) -> Callable:
    """Lets functions on nested parts call each other however deep these are.

    Instead of calling, they yield what the called function's ``of`` gives; the
    calls wait on a list, not on the interpreter's stack.
    """
    def run(*args):
        calls, value = [function(*args)], None
        while calls:
            try:
                calls.append(calls[-1].send(value))
                value = None
            except StopIteration as end:
                calls.pop()
                value = end.value
        return value

    run.of = function
    return run


@_at_any_depth
def _node(element: Element, story: int):
    children = []
    for c in element.children:
        children.append((yield _node.of(c, story)) if isinstance(c, Element) else [f"#{c[0]}", False, False, False, len(c[1]), [], _digest(c[1]), story])
    text = _digest(" ".join(str(c[TEXT]) for c in children))
    return [element.name, element.aside, False, False, 0, (yield _fold.of(children)), text, story]


@_at_any_depth
def _fold(nodes: list):
    """Turn neighbouring repeats of one to three nodes into repeated groups."""
    out: list = []
    for node in nodes:
        out.append(node)
        for width in (1, 2, 3):
            first, second = out[-2 * width:-width], out[-width:]
            if len(first) == width and [n[NAME] for n in first] == [n[NAME] for n in second]:
                merged = []
                for a, b in zip(first, second):
                    merged.append((yield _merged.of(a, b, True)))
                out[-2 * width:] = merged
                break
    return out


@_at_any_depth
def _merged(a: list, b: list, repeated: bool = False):
    if repeated:
        text = None if a[TEXT] is None or b[TEXT] is None else _digest(f"{a[TEXT]} {b[TEXT]}")
    else:
        text = a[TEXT] if a[TEXT] == b[TEXT] else None
    return [a[NAME], a[ASIDE], a[OPTIONAL] or b[OPTIONAL], repeated or a[REPEATED] or b[REPEATED], a[CHARS] + b[CHARS],
            (yield _align.of(a[CHILDREN], b[CHILDREN])), text, a[STORY] if a[STORY] == b[STORY] else None]


@_at_any_depth
def _align(a: list, b: list):
    """Match two streams in order; what only one of them has is optional."""
    if not a and not b:
        return []
    out = []
    absent = lambda nodes: [[*n[:OPTIONAL], True, *n[OPTIONAL + 1:]] for n in nodes]
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, [n[NAME] for n in a], [n[NAME] for n in b], autojunk=False).get_opcodes():
        if kind != "equal":
            out += absent(a[a0:a1]) + absent(b[b0:b1])
            continue
        for x, y in zip(a[a0:a1], b[b0:b1]):
            out.append((yield _merged.of(x, y)))
    return (yield _fold.of(out))


def align_wrappers(a: list | None, b: list) -> list:
    return b if a is None else _merged(a, b)


def _is_fixed(node: list) -> bool:
    """Whether pages with different stories have this very text."""
    return node[TEXT] is not None and node[STORY] is None


def _all_chars(wrapper: list) -> dict[int, int]:
    """Characters of every node, by its ``id``, that can belong to the article."""
    nodes, chars = [wrapper], {}
    for node in nodes:  # grows while it is read: parts come after what holds them
        nodes += node[CHILDREN]
    for node in reversed(nodes):
        none = node[ASIDE] or (_is_fixed(node) and not node[CHILDREN])
        chars[id(node)] = 0 if none else node[CHARS] + sum(chars[id(c)] for c in node[CHILDREN])
    return chars


def _is_part(node: list) -> bool:
    return not node[NAME].startswith("#")


def _tag(node: list) -> str:
    return node[NAME].split(" ")[0]


def _below(at: int, name: str) -> int:
    """A number for the place of ``name`` under the place ``at``; the page is at 0."""
    return xxhash.xxh3_64_intdigest(name, at)


def settle_asides(wrapper: list) -> dict[int, bool]:
    """Correct in ``wrapper`` what names alone say about asides; returns for the
    corrected places whether they are asides.

    Layout parts with fixed text are asides, except within an ``article``. An aside is
    none if it holds ``main``, or so much of the text that the article must be in it.
    """
    fixed: dict[int, list[list]] = {}
    varied: set[int] = set()
    todo = [(wrapper, 0)]
    while todo:
        node, place = todo.pop()
        for child in filter(_is_part, node[CHILDREN]):
            at = _below(place, child[NAME])
            if _is_fixed(child) and _tag(child) in _LAYOUT_TAGS:
                fixed.setdefault(at, []).append(child)
            else:
                varied.add(at)
                if _tag(child) != "article":
                    todo.append((child, at))
    settled = {}
    # Parts of one name can't be told apart on a page: all are fixed, or none.
    for at, nodes in fixed.items():
        if at not in varied and not all(n[ASIDE] for n in nodes):
            settled[at] = True
            for node in nodes:
                node[ASIDE] = True

    while (found := _misnamed(wrapper)) is not None:
        at, node = found
        node[ASIDE] = settled[at] = False
    return settled


def _holds(node: list, tags: tuple[str, ...], open_chars: dict[int, int] | None = None) -> bool:
    """Whether one of ``tags`` is in ``node``; with ``open_chars``, one with text that isn't aside."""
    todo = [node]
    while todo:
        for c in filter(_is_part, todo.pop()[CHILDREN]):
            if open_chars is None or not c[ASIDE]:
                if _tag(c) in tags and (open_chars is None or open_chars[id(c)]):
                    return True
                todo.append(c)
    return False


def _misnamed(wrapper: list) -> tuple[int, list] | None:
    """The fullest of the outermost asides that must hold the article."""
    chars = _all_chars(wrapper)
    outside, marked = chars[id(wrapper)], _holds(wrapper, ("article", "main"), chars)

    def must_hold(node: list, inside: int) -> bool:
        if _holds(node, ("main",)):
            return True
        # Menus and footers are what their tags say, but a form can span the page.
        if _tag(node) in _ASIDE_TAGS - {"form"} or not _COMMENT_WORDS.isdisjoint(re.split("[ -]", node[NAME])):
            return False
        if not marked and _holds(node, ("article",)):
            return inside > outside
        # A single page can't show that a long aside is more than a notice.
        return inside > 9 * outside and (node[STORY] is None or not outside)

    fullest, most, todo = None, -1, [(wrapper, 0)]
    while todo:
        node, place = todo.pop()
        for child in filter(_is_part, node[CHILDREN]):
            at = _below(place, child[NAME])
            if not child[ASIDE]:
                todo.append((child, at))
            elif not _is_fixed(child):
                inside = sum(chars[id(c)] for c in child[CHILDREN])
                if inside > most and must_hold(child, inside):
                    fullest, most = (at, child), inside
    return fullest


def article_place(wrapper: list) -> int:
    """The place of the part that holds the article: the fullest ``article`` or
    ``main``, else the smallest part with all text that is neither aside nor fixed."""
    chars = _all_chars(wrapper)
    marked, level = (0, 0), [(wrapper, 0)]
    while level:
        # Level by level: of nested ones with the same text, the outermost.
        level = [(c, _below(place, c[NAME])) for node, place in level for c in node[CHILDREN] if not c[ASIDE] and _is_part(c)]
        for node, place in level:
            if _tag(node) in ("article", "main") and chars[id(node)] > marked[0]:
                marked = chars[id(node)], place
    if marked[0]:
        return marked[1]
    node, place = wrapper, 0
    while True:
        full = [c for c in node[CHILDREN] if chars[id(c)]]
        if len({c[NAME] for c in full}) != 1 or not _is_part(full[0]):
            return place
        place = _below(place, full[0][NAME])
        if len(full) > 1:  # equal names: a page's place leads to all of them
            return place
        node = full[0]


def article_text(page: Element, place: int, settled: dict[int, bool]) -> str | None:
    """The blocks at ``place``, one a line; None if the page has no such part.

    ``settled`` says of some places whether they are asides.
    """
    blocks, found = [], place == 0
    todo: list[tuple] = [(page, 0, found)]
    while todo:
        part, at, inside = todo.pop()
        if not isinstance(part, Element):
            if inside:
                blocks.append(part[1])
            continue
        for child in reversed(part.children):
            below = _below(at, child.name) if isinstance(child, Element) else at
            if below == at or not inside or not settled.get(below, child.aside):
                found |= below == place
                todo.append((child, below, inside or below == place))
    return "\n".join(blocks) if found else None


def reading_plan(wrapper: list) -> tuple[int, dict[int, bool]]:
    """Where the article is on a host's pages, and what is aside there."""
    settled = settle_asides(wrapper)
    return article_place(wrapper), settled


@lru_cache(maxsize=4096)
def _stored_plan(text: str) -> tuple[int, dict[int, bool]]:
    place, settled = json.loads(text)
    return place, dict(settled)


def wrapper_text(wrapper: list) -> str:
    """``wrapper`` as JSON: its nodes one after another, each with its depth."""
    rows, todo = [], [(0, wrapper)]
    while todo:
        depth, node = todo.pop()
        rows.append([depth, *node[:CHILDREN], *node[CHILDREN + 1:]])
        todo += [(depth + 1, child) for child in reversed(node[CHILDREN])]
    return json.dumps(rows)


def stored_wrapper(text: str) -> list:
    above: list[list] = []
    for depth, *node in json.loads(text):
        node.insert(CHILDREN, [])
        del above[depth:]
        if above:
            above[-1][CHILDREN].append(node)
        above.append(node)
    return above[0]


def _texts(ids: list, urls: list, pages: list, plans: list) -> Iterator[tuple]:
    for page_id, url, page, plan in zip(ids, urls, pages, plans):
        root = parse(page or "")
        place, settled = _stored_plan(plan) if plan else (0, {})
        text = article_text(root, place, settled) if plan else None
        if not text:  # the page fits no template of its host
            place, own = reading_plan(page_wrapper(root))
            text = article_text(root, place, own | settled)
        yield page_id, url, text or ""


def _task_wrappers(hosts: list, pages: list) -> Iterator[tuple]:
    known: dict = {}
    for host, page in zip(hosts, pages):
        known[host] = align_wrappers(known.get(host), page_wrapper(parse(page)))
    return ((host, wrapper_text(wrapper)) for host, wrapper in known.items())


def _combined(parts: Iterable[str]) -> list:
    wrapper = None
    for part in sorted(parts):
        wrapper = align_wrappers(wrapper, stored_wrapper(part))
    return wrapper


def extract_articles(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages`` (page_id, url, html): no menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, markup or comments.

    Blocks keep their order, one a line. Null, empty and textless pages give an
    empty text; pages without a url share one wrapper; repeated rows are read
    each; markup may be nested to any depth. Wrappers are combined within each
    task first and then in groups, so no task aligns all of a large host's.

    Returns page_id, url, text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    partial = map_rows(hosted.filter("html is not null"), ["host", "html"], _task_wrappers, "host string, wrapper string")

    def combine(key, rows):
        import pandas as pd
        return pd.DataFrame({"host": [key[0]], "wrapper": [wrapper_text(_combined(rows["wrapper"]))]})

    def plan(key, rows):
        import pandas as pd
        place, settled = reading_plan(_combined(rows["wrapper"]))
        return pd.DataFrame({"of_host": [key[0]], "plan": [json.dumps([place, list(settled.items())])]})

    groups = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(WRAPPER_GROUPS))).applyInPandas(combine, "host string, wrapper string")
    plans = written(groups.groupBy("host").applyInPandas(plan, "of_host string, plan string"), "host-wrappers")
    joined = hosted.join(plans, hosted["host"] == plans["of_host"], "left")
    return map_rows(joined, ["page_id", "url", "html", "plan"], _texts, "page_id long, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles of the whole page table, with their length in characters."""
    return extract_articles(corpus_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
