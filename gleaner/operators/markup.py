"""Startup cards in stored HTML pages, extracted in parallel.

Spark has no HTML parser, so this is the one place where Python runs on the
executors: ``mapInArrow`` hands each task Arrow batches of (page id, html) and
a standard-library ``html.parser`` pass turns every page into card rows. Only
the two needed columns cross into Python, and pages are filtered before the
pass so Catalyst can prune and push everything else down.

Parsing rules (what a browser-free parser sees): comments and script or style
contents hold no elements; entities are decoded; tag and attribute names are
case-insensitive; an end tag closes the most recent open element of that name
(and everything opened inside it) and is ignored when none is open; void
elements never hold content. A card is a ``div`` whose class tokens include
``startup-card``; nested cards are each a card, numbered in start-tag order.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                           "param", "source", "track", "wbr"})
# Elements whose content is raw text, not markup.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})

# The startup directory's cards and fields.
STARTUP_CARD = "div.startup-card"
STARTUP_FIELDS = {"name": "h4.startup-name", "location": "span.startup-location", "first_tag": "ul.tags li"}
STARTUP_ATTRS = {"data_id": "data-id"}
STARTUP_FLAGS = {"featured": "featured"}


def parse_selector(selector: str) -> list[tuple[str | None, str | None]]:
    """``tag.class`` steps separated by spaces (descendant); tag or class may be omitted."""
    steps = []
    for part in selector.split():
        tag, _, cls = part.partition(".")
        steps.append((tag.lower() or None, cls or None))
    if not steps or len(steps) > 2:
        raise ValueError(f"selector {selector!r}: use 'tag.class' or 'ancestor.class tag.class'")
    return steps


def _matches(step: tuple[str | None, str | None], tag: str, classes: frozenset[str]) -> bool:
    want_tag, want_cls = step
    return (want_tag is None or want_tag == tag) and (want_cls is None or want_cls in classes)


class _Element:
    __slots__ = ("tag", "classes", "card", "captures", "text", "order")

    def __init__(self, tag: str, classes: frozenset[str]):
        self.tag = tag
        self.classes = classes
        self.card: dict | None = None
        self.captures: list[tuple[dict, str]] = []
        self.text: list[str] = []
        self.order = 0


class CardParser(HTMLParser):
    """Collects one dict per card: its flags, attributes and, per field, the
    stripped text of the first matching descendant (or of every match, in
    start-tag order, for a list field)."""

    def __init__(self, card: str = STARTUP_CARD, fields: dict[str, str] | None = None,
                 attrs: dict[str, str] | None = None, flags: dict[str, str] | None = None):
        super().__init__(convert_charrefs=True)
        (self.card_step,) = parse_selector(card)
        chosen = STARTUP_FIELDS if fields is None else fields
        self.fields = {k: parse_selector(v.removesuffix("[]")) for k, v in chosen.items()}
        self.lists = {k for k, v in chosen.items() if v.endswith("[]")}
        self.attrs = STARTUP_ATTRS if attrs is None else attrs
        self.flags = STARTUP_FLAGS if flags is None else flags
        self.cards: list[dict] = []
        self.stack: list[_Element] = []
        self.counter = 0

    def handle_starttag(self, tag, attrs):
        classes = frozenset()
        values: dict[str, str] = {}
        for k, v in attrs:
            if k == "class" and v:
                classes = frozenset(v.split())
            values[k] = v if v is not None else ""  # A repeated attribute keeps its last value.
        el = _Element(tag, classes)
        el.order = self.counter
        self.counter += 1
        open_cards = [e.card for e in self.stack if e.card is not None]
        if open_cards:
            for field, steps in self.fields.items():
                if not _matches(steps[-1], tag, classes):
                    continue
                if len(steps) == 2 and not any(_matches(steps[0], e.tag, e.classes) for e in self.stack):
                    continue
                for card in open_cards:
                    if field in self.lists:
                        el.captures.append((card, field))
                    elif field not in card["_seen"]:
                        card["_seen"].add(field)
                        el.captures.append((card, field))
        if _matches(self.card_step, tag, classes):
            el.card = {"_seen": set(), **{f: ([] if f in self.lists else None) for f in self.fields},
                       **{a: values.get(attr) for a, attr in self.attrs.items()},
                       **{f: token in classes for f, token in self.flags.items()}}
            self.cards.append(el.card)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)
        else:
            self._finish(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._finish(self.stack.pop())
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1].tag in RAW_TEXT_ELEMENTS:
            return
        for el in self.stack:
            if el.captures:
                el.text.append(data)

    def _finish(self, el: _Element):
        if el.captures:
            text = "".join(el.text).strip()
            for card, field in el.captures:
                if field in self.lists:
                    card[field].append((el.order, text))
                else:
                    card[field] = text

    def close(self):
        super().close()
        while self.stack:
            self._finish(self.stack.pop())


def parse_cards(html: str, card: str = STARTUP_CARD, fields: dict[str, str] | None = None,
                attrs: dict[str, str] | None = None, flags: dict[str, str] | None = None) -> list[dict]:
    """Cards of one page, in start-tag order."""
    parser = CardParser(card, fields, attrs, flags)
    parser.feed(html)
    parser.close()
    for card in parser.cards:
        card.pop("_seen", None)
        for field in parser.lists:
            card[field] = [text for _, text in sorted(card[field])]
    return parser.cards


def _card_batches_for(keep: list[str], arrow_schema: pa.Schema, card: str, fields: dict[str, str],
                      attrs: dict[str, str], flags: dict[str, str]):
    names = [f.name for f in arrow_schema]
    extracted = [*flags, *attrs, *fields]

    def run(batches):
        out = {k: [] for k in names}
        for batch in batches:
            kept = {k: batch.column(k).to_pylist() for k in keep}
            pages = batch.column("_html").to_pylist()
            for row, html in enumerate(pages):
                if html is None:
                    continue
                for i, c in enumerate(parse_cards(html, card, fields, attrs, flags)):
                    for k in keep:
                        out[k].append(kept[k][row])
                    out["card_index"].append(i)
                    for k in extracted:
                        out[k].append(c[k])
            if len(out["card_index"]) >= 4096:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                out = {k: [] for k in names}
        if out["card_index"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def _ship_by_value():
    """Send this module's code with the task, so executors need not have the
    library installed."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def html_extract_fields(pages: DataFrame, html: str, card: str, fields: dict[str, str],
                        keep: list[str], attrs: dict[str, str] | None = None,
                        flags: dict[str, str] | None = None) -> DataFrame:
    """One row per element matching ``card`` (``tag.class``) in each page, in
    start-tag order: the ``keep`` columns, ``card_index``, one boolean per
    class-token flag, one text per attribute, and per field the stripped text
    of the first descendant matching its selector (``tag.class`` or
    ``ancestor.class tag``); no match gives null and the card is kept. A
    selector ending in ``[]`` collects the texts of every match, in document
    order, as an array.
    Pages with null html give no rows.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    attrs, flags = attrs or {}, flags or {}
    _ship_by_value()
    in_types = {f.name: f.dataType for f in pages.schema.fields}
    schema = T.StructType([T.StructField(k, in_types[k]) for k in keep]
                          + [T.StructField("card_index", T.IntegerType())]
                          + [T.StructField(f, T.BooleanType()) for f in flags]
                          + [T.StructField(a, T.StringType()) for a in attrs]
                          + [T.StructField(f, T.ArrayType(T.StringType()) if sel.endswith("[]") else T.StringType())
                             for f, sel in fields.items()])
    slim = pages.select(*[F.col(k) for k in keep], F.col(html).alias("_html"))
    # Parsing is CPU-bound Python: with fewer files than cores, spread the pages
    # round-robin first. Large inputs have many files and skip this shuffle.
    # Listing the files runs no job.
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if len(pages.inputFiles()) < cores:
        slim = slim.repartition(cores)
    fn = _card_batches_for(list(keep), to_arrow_schema(schema), card, dict(fields), dict(attrs), dict(flags))
    return slim.mapInArrow(fn, schema)


def html_extract_cards(pages: DataFrame, html: str, card: str, keep: list[str]) -> DataFrame:
    """One row per element matching ``card`` with its zero-based ``card_index``."""
    return html_extract_fields(pages, html, card, {}, keep)


def extract_cards(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Startup cards: ``page_id``, ``card_index``, ``featured``, ``data_id``,
    ``name``, ``location`` and ``first_tag`` per card of each page.

    Field text is all descendant text joined, entities decoded, with leading
    and trailing white space removed; a missing field is null, an element with
    only spaces gives ''.
    """
    slim = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(html).alias("html"))
    return html_extract_fields(slim, "html", STARTUP_CARD, STARTUP_FIELDS, ["page_id"],
                               STARTUP_ATTRS, STARTUP_FLAGS).select(
        "page_id", "card_index", "featured", "data_id", "name", "location", "first_tag")
