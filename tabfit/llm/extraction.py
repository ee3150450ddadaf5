"""Main text of web pages by wrappers that pages of the same host teach.

The pages of a host are aligned one after the other. Where an element has more
or fewer children of a kind in a row, the kind becomes a repeated group; where
it is missing, an optional one; where texts differ, a text slot. The wrapper so
found, a regular expression without alternatives, tells a page's own text from
what stands around it, and is then laid over every page of the host.

Each task aligns the pages that it reads, host by host, and only these small
wrappers are shuffled and aligned with one another. The pages stay where they are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed
from tabfit.llm.url_filter import host_of

#: Hosts whose wrappers a task holds before it passes them on.
HELD_HOSTS = 500
#: Places where a host's wrappers are aligned before all of them are.
MERGE_PLACES = 32
#: Bytes of wrappers that are sent to every task; beyond that, pages and wrappers are joined by host.
SENT_BYTES = 32 << 20
#: What lies deeper than this is read as part of the element at this depth.
DEEPEST = 150
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open paragraph, and whose text stands apart from what comes before and after.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
          "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that never hold main text.
AROUND = {"aside", "button", "datalist", "dialog", "fieldset", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
          "script", "select", "style", "svg", "template", "textarea", "title"}
#: Elements that hold a part of the page. On others, such as headings and paragraphs, only a class that is nothing but one of the words below counts.
PARTS = {"div", "ul", "ol", "dl", "table", "section", "details", "center", "figure"}
#: Words in an element's class, id or role that say the same.
AROUND_WORDS = re.compile(
    r"(?:^|[\W_])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|login|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo|recommended|related|replies|respond|search|share|sidebar|signup|social|sponsored?|"
    r"subscribe|toolbar|widget)(?:$|[\W_\d])")
MAIN = {"article", "main"}
#: Elements whose class, id or role tells of the page's layout or of what they hold besides main text, not that they hold none.
WHOLE = MAIN | {"html", "body"}
#: What may stay open when another of its kind begins.
ONE_OPEN = {"li": {"ul", "ol", "menu"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table", "tbody", "thead", "tfoot"}, "dt": {"dl"},
            "dd": {"dl"}, "option": {"select"}}


@dataclass
class Element:
    """An element of a page: its parts are texts and elements, in their order."""

    name: str
    marks: str = ""
    around: bool = False
    parts: list[str | Element] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.name} {re.sub(r'[0-9]+', '0', self.marks)}"

    def elements(self) -> list[Element]:
        return [p for p in self.parts if not isinstance(p, str)]


def stands_around(tag: str, classes: str, own_id: str) -> bool:
    """Whether an element stands around the main text, by its name, or by its class, role or id.

    Sections and headings often have ids made of their headings, which say what they are about.
    """
    if tag in AROUND:
        return True
    if tag in WHOLE:
        return False
    if tag not in PARTS:
        return any(match and match[0] == word for word in classes.split() if (match := AROUND_WORDS.search(word)))
    is_section = tag == "section" or "section" in classes.split()
    return bool(AROUND_WORDS.search(classes if is_section else f"{classes} {own_id}"))


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and tag != "br":
            self._end("p", {"article", "aside", "body", "div", "section", "main", "td", "li", "form", "blockquote", "button"})
        if tag in ONE_OPEN:
            self._end(tag, ONE_OPEN[tag])
        found = {k: v.lower() for k, v in reversed(attrs) if v}
        classes, own_id = f"{found.get('class', '')} {found.get('role', '')}".strip(), found.get("id", "")
        element = Element(tag, f"{classes} {own_id}".strip(), stands_around(tag, classes, own_id))
        if len(self.open) < DEEPEST:
            self.open[-1].parts.append(element)
        elif tag in BLOCKS:
            self.open[DEEPEST - 1].parts.append("\n")
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, set())

    def handle_data(self, data: str) -> None:
        if len(self.open) <= DEEPEST:
            self.open[-1].parts.append(data)
        elif not any(element.around for element in self.open[DEEPEST:]):
            self.open[DEEPEST - 1].parts.append(data)

    def _end(self, tag: str, within: set[str]) -> None:
        """Close the innermost open element of this name, unless it lies outside one of those given."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                if i >= DEEPEST and tag in BLOCKS:
                    self.open[DEEPEST - 1].parts.append("\n")
                del self.open[i:]
                return
            if self.open[i].name in within:
                return


def read_page(html: str) -> Element:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.open[0]


@dataclass
class Slot:
    """An element of a wrapper. ``text``: a digest of what it says on every page, None if that differs."""

    label: str
    name: str = ""
    around: bool = False
    text: str | None = ""
    letters: int = 0
    optional: bool = False
    repeated: bool = False
    kept: bool = False
    below: list[Slot] = field(default_factory=list)


def _slot(element: Element) -> Slot:
    text = " ".join(" ".join(p for p in element.parts if isinstance(p, str)).split())
    slot = Slot(element.label, element.name, element.around, blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), len(text))
    if not element.around and element.name not in MAIN:  # these are kept or dropped as a whole
        slot.below = _folded(list(map(_slot, element.elements())))
    return slot


def _folded(slots: list[Slot]) -> list[Slot]:
    """One slot for each kind, where it first stands: more of a kind are a repeated group."""
    kinds: dict[str, Slot] = {}
    for slot in slots:
        if slot.label in kinds:
            kinds[slot.label] = _aligned(kinds[slot.label], slot)
            kinds[slot.label].repeated = True
        else:
            kinds[slot.label] = slot
    return list(kinds.values())


def _aligned(a: Slot, b: Slot) -> Slot:
    """What two elements have in common, with optional groups for what only one has and a slot where texts differ."""
    out = Slot(a.label, a.name, a.around, a.text if a.text == b.text else None, a.letters + b.letters, a.optional or b.optional, a.repeated or b.repeated)
    below: list[Slot] = []
    for kind, i, j, k, m in SequenceMatcher(None, [x.label for x in a.below], [x.label for x in b.below], autojunk=False).get_opcodes():
        if kind == "equal":
            below += [_aligned(x, y) for x, y in zip(a.below[i:j], b.below[k:m])]
        else:
            for x in [*a.below[i:j], *b.below[k:m]]:
                x.optional = True
                below.append(x)
    out.below = _folded(below)
    return out


def _own_letters(slot: Slot) -> int:
    """Letters of text that differs from page to page, links and what stands around left out."""
    if slot.around or slot.name == "a":
        return 0
    return (slot.letters if slot.text is None else 0) + sum(map(_own_letters, slot.below))


def _mains(slot: Slot) -> list[Slot]:
    if slot.around:
        return []
    return [slot] if slot.name in MAIN or "role=main" in slot.label else [x for below in slot.below for x in _mains(below)]


def with_mains(wrapper: Slot) -> Slot:
    """Mark what holds the pages' main text."""
    mains = _mains(wrapper)
    if not mains:  # go down to where most of the pages' own text is
        at = wrapper
        while heavy := [x for x in at.below if _own_letters(x) > 0.7 * max(1, _own_letters(at)) and (x.below or x.name in ("html", "body"))]:
            if heavy[0].name == "p":
                break
            at = heavy[0]
        mains = [at]
    for main in mains:
        main.kept = True
    return wrapper


def infer_wrapper(pages: list[str]) -> Slot:
    """The wrapper that a few pages teach."""
    return with_mains(reduce(_aligned, (_slot(read_page(page)) for page in pages)))


def _written(slot: Slot) -> dict:
    return {"l": slot.label, "k": slot.kept, "b": [_written(x) for x in slot.below if not x.around]}


def _to_json(slot: Slot) -> list:
    return [slot.label, slot.name, slot.around, slot.text, slot.letters, slot.optional, slot.repeated, slot.kept, [_to_json(x) for x in slot.below]]


def _from_json(values: list) -> Slot:
    return Slot(*values[:-1], [_from_json(x) for x in values[-1]])


def _collect(element: Element, wrapper: dict | None, kept: bool, out: list[str]) -> None:
    """Append the element's text, blocks apart by a line end, where the wrapper keeps it."""
    if element.around:
        return
    kept = kept or element.name in MAIN or bool(wrapper and wrapper["k"])
    slots, at = (wrapper["b"] if wrapper and not kept else []), 0
    block = element.name in BLOCKS
    if block:
        out.append("\n")
    for part in element.parts:
        if isinstance(part, str):
            if kept:
                out.append(part)
            continue
        slot = next((i for i in [*range(at, len(slots)), *range(at)] if slots[i]["l"] == part.label), None)
        at = at if slot is None else slot
        _collect(part, None if slot is None else slots[slot], kept, out)
    if block:
        out.append("\n")


def main_text(html: str | None, wrapper: dict | None) -> str:
    """The page's main text. A page that its host's wrapper doesn't fit, or without one, teaches its own."""
    if not html:
        return ""
    page, out = read_page(html), []
    if wrapper:
        _collect(page, wrapper, False, out)
    text = " ".join("".join(out).split())
    if not text:
        out = []
        _collect(page, _written(infer_wrapper([html])), False, out)
        text = " ".join("".join(out).split())
    return text


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pages of each host that a task reads."""
    held: dict[str | None, Slot] = {}

    def passed_on() -> pa.RecordBatch:
        rows = [list(held), [json.dumps(_to_json(slot)) for slot in held.values()]]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in rows], ["host", "wrapper"])
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            slot = _slot(read_page(html))
            held[host] = _aligned(held[host], slot) if host in held else slot
            if len(held) > HELD_HOSTS:
                yield passed_on()
    if held:
        yield passed_on()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    merged: Slot | None = None
    for wrapper in sorted(rows["wrapper"]):
        slot = _from_json(json.loads(wrapper))
        merged = slot if merged is None else _aligned(merged, slot)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(_to_json(merged))]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host, from all of its pages: rows (host, wrapper)."""
    wrappers = pages.filter("html is not null").select("host", "html").mapInArrow(_learn, "host string, wrapper string")
    place = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PLACES)).alias("place")
    for keys in (["host", place], ["host"]):
        wrappers = wrappers.groupBy(*keys).applyInPandas(_merge, "host string, wrapper string")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [json.dumps(_written(with_mains(_from_json(json.loads(w))))) for w in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(written, pa.string())], ["host", "wrapper"])
    return wrappers.mapInArrow(finish, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The rows with ``text``, in place of a column of that name; ``pages`` has url and html.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
    styles and readers' comments are left out, character references decoded,
    white space is one space, and blocks are joined by one. Null and empty pages
    have an empty text. Pages without a host teach and share a wrapper, too.
    """
    hosted = pages.drop("text").withColumn("host_", host_of(F.col("url")))
    wrappers = checkpointed(host_wrappers(hosted.select(F.col("host_").alias("host"), "html")).withColumnRenamed("host", "host_"))
    if (wrappers.agg(F.sum(F.octet_length("wrapper") + 64)).first()[0] or 0) <= SENT_BYTES:
        wrappers = F.broadcast(wrappers)
    joined = hosted.join(wrappers, "host_", "left").withColumn("text", F.lit(""))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper is not None and wrapper not in known:
                    if len(known) > 200:
                        known.clear()
                    known[wrapper] = json.loads(wrapper)
                texts.append(main_text(html, known.get(wrapper)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)
    return joined.mapInArrow(extract, joined.schema).drop("host_", "wrapper")
