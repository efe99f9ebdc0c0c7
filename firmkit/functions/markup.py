"""Page structure: one Arrow-batched pass that turns stored HTML into a struct.

The only Python on the hot path of the library. It tokenizes each page with the
standard library's ``html.parser`` and returns structure only:

* ``text``      the page's character data, concatenated with no separator,
* ``headings``  h1/h2/h3 elements in start-tag order, with their raw text,
* ``blocks``    ``div`` elements with class token ``qanda-body`` and the text of
                their first ``span.text-bold`` descendant,
* ``links``     ``a`` elements with an ``href``, raw and resolved to absolute.

Every field rule (names, emails, phones, codes, revenue, ...) is a native Spark
expression over this struct, so it runs in the JVM and stays in codegen.

Tree rules: an end tag closes the most recent open element of that name and
every element opened after it; an end tag with no open element of its name is
ignored; void elements never hold content. Text of ``script`` and ``style`` is
left out. A run of character data between two tags that is made only of ASCII
white space becomes one newline when it holds one, else one space, except
inside ``pre`` and ``textarea``.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

# Workers get this module's code with the function, so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADING_TAGS = ("h1", "h2", "h3")
BLOCK_CLASS = "qanda-body"
BOLD_CLASS = "text-bold"

# Elements that never hold content (HTML void elements).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param "
    "source track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
HIDDEN_TEXT_TAGS = frozenset(("script", "style"))
KEEP_SPACE_TAGS = frozenset(("pre", "textarea"))
ASCII_SPACE = " \n\t\x0c\r"
# Elements whose attributes a rule reads.
ATTR_TAGS = frozenset(("div", "span", "a"))

PARSED_TYPE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField(
            "headings",
            T.ArrayType(
                T.StructType(
                    [T.StructField("level", T.StringType()), T.StructField("text", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "blocks",
            T.ArrayType(
                T.StructType(
                    [T.StructField("text", T.StringType()), T.StructField("bold", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [T.StructField("href", T.StringType()), T.StructField("url", T.StringType())]
                )
            ),
        ),
        T.StructField("error", T.StringType()),
    ]
)


def _class_tokens(attrs: dict) -> list[str]:
    value = attrs.get("class") or ""
    return [t for t in "".join(" " if c in ASCII_SPACE else c for c in value).split(" ") if t]


def _absolute(base: str | None, href: str) -> str | None:
    """The link's absolute URL; None if it is malformed, such as ``http://[x``."""
    try:
        return urljoin(base, href) if base else href
    except ValueError:
        return None


class _Element:
    __slots__ = ("name", "start", "end", "bold")

    def __init__(self, name: str, start: int):
        self.name = name
        self.start = start
        self.end = None
        self.bold = None


class PageReader(HTMLParser):
    """Collects text offsets of the elements the field rules read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.size = 0
        self.pending: list[str] = []
        self.stack: list[_Element] = []
        self.open_names: Counter = Counter()
        self.hidden = 0
        self.keep_space = 0
        self.headings: list[_Element] = []
        self.blocks: list[_Element] = []
        self.open_blocks: list[_Element] = []
        self.hrefs: list[str] = []

    # character data -------------------------------------------------------
    def flush(self):
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if self.hidden:
            return
        if not self.keep_space and not data.strip(ASCII_SPACE):
            data = "\n" if "\n" in data else " "
        self.pieces.append(data)
        self.size += len(data)

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self.flush()

    def handle_decl(self, decl):
        self.flush()

    def handle_pi(self, data):
        self.flush()

    def unknown_decl(self, data):
        # A CDATA section's content is text; other declarations are not.
        self.flush()
        if data.upper().startswith("CDATA["):
            self.pending.append(data[6:])
            self.flush()

    def parse_marked_section(self, i, report=1):
        # Browsers read an unknown section, such as <![foo[x]]>, as a comment up to the next ">".
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self.flush()
            return self.rawdata.find(">", i) + 1 or -1

    # elements -------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        self._close_top()

    def _open(self, tag, attr_list):
        self.flush()
        attrs = {}
        if tag in ATTR_TAGS:
            for key, value in attr_list:
                attrs[key] = "" if value is None else value
        el = _Element(tag, self.size)
        self.stack.append(el)
        self.open_names[tag] += 1
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden += 1
        if tag in KEEP_SPACE_TAGS:
            self.keep_space += 1
        if tag in HEADING_TAGS:
            self.headings.append(el)
        elif tag == "div" and BLOCK_CLASS in _class_tokens(attrs):
            self.blocks.append(el)
            self.open_blocks.append(el)
        elif tag == "span" and self.open_blocks and BOLD_CLASS in _class_tokens(attrs):
            for block in self.open_blocks:
                if block.bold is None:
                    block.bold = el
        elif tag == "a" and "href" in attrs:
            self.hrefs.append(attrs["href"])

    def _close_top(self):
        el = self.stack.pop()
        el.end = self.size
        self.open_names[el.name] -= 1
        if el.name in HIDDEN_TEXT_TAGS:
            self.hidden -= 1
        if el.name in KEEP_SPACE_TAGS:
            self.keep_space -= 1
        if self.open_blocks and self.open_blocks[-1] is el:
            self.open_blocks.pop()

    def handle_endtag(self, tag):
        self.flush()
        if not self.open_names[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].name == tag:
                while len(self.stack) > i:
                    self._close_top()
                return

    # result ---------------------------------------------------------------
    def finish(self, base: str | None) -> dict:
        self.close()
        self.flush()
        text = "".join(self.pieces)

        def span(el):
            return text[el.start : self.size if el.end is None else el.end]

        return {
            "text": text,
            "headings": [{"level": h.name, "text": span(h)} for h in self.headings],
            "blocks": [
                {"text": span(b), "bold": None if b.bold is None else span(b.bold)}
                for b in self.blocks
            ],
            "links": [
                {"href": h, "url": _absolute(base, h)} for h in self.hrefs
            ],
            "error": None,
        }


def parse_page(html: str | None, base: str | None) -> dict | None:
    """Structure of one page; None for a missing page."""
    if html is None:
        return None
    try:
        reader = PageReader()
        reader.feed(html)
        return reader.finish(base)
    except Exception as exc:  # a bad page must not fail the batch
        return {"text": None, "headings": [], "blocks": [], "links": [], "error": repr(exc)}


_EMPTY = {"text": None, "headings": None, "blocks": None, "links": None, "error": None}
#: Pages parsed at a time. Spark hands over thousands in one batch; their structures as
#: Python objects take many times the memory of the pages.
PAGES_AT_ONCE = 64


def _in_pieces(batches: Iterator[tuple[pa.Array, ...]], parse: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``parse`` of every row, given back a few pages at a time."""
    for columns in batches:
        for at in range(0, len(columns[0]), PAGES_AT_ONCE):
            rows = zip(*(column.slice(at, PAGES_AT_ONCE).to_pylist() for column in columns))
            yield pa.array([parse(*row) for row in rows], kind)


@arrow_udf(PARSED_TYPE)
def _parse_batch(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return _in_pieces(batches, lambda html, base: parse_page(html, base) or _EMPTY, to_arrow_type(PARSED_TYPE))


# Marked nondeterministic so that Catalyst evaluates it once per row even when
# several fields of the struct are filtered and projected.
_parse_once = _parse_batch.asNondeterministic()


def parse_html(html: Column | str, base: Column | str) -> Column:
    """Struct ``parsed`` of a page: text, headings, blocks, links, error.

    NULL html gives a struct of NULL fields.
    """
    html = F.col(html) if isinstance(html, str) else html
    base = F.col(base) if isinstance(base, str) else base
    return _parse_once(html, base)


# --- tables ---------------------------------------------------------------------

STATEMENT_CLASS = "fin"
STATEMENTS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))


class StatementReader(PageReader):
    """Also collects the cells of ``table`` elements with class token ``fin``.

    A row belongs to the innermost open table. A row without an end tag of its own has
    no cells, as a cut page may have lost some.
    """

    def __init__(self):
        super().__init__()
        self.tables: list[list[tuple[_Element, list[_Element]]]] = []
        self.open_tables: list[tuple[_Element, list | None]] = []
        self.ended: set[_Element] = set()

    def _open(self, tag, attr_list):
        super()._open(tag, attr_list)
        el = self.stack[-1]
        if tag == "table":
            wanted = STATEMENT_CLASS in _class_tokens({k: v or "" for k, v in reversed(attr_list)})
            self.open_tables.append((el, [] if wanted else None))
            if wanted:
                self.tables.append(self.open_tables[-1][1])
        elif self.open_tables and self.open_tables[-1][1] is not None:
            rows = self.open_tables[-1][1]
            if tag == "tr":
                rows.append((el, []))
            elif tag in ("td", "th") and rows and rows[-1][0].end is None:
                rows[-1][1].append(el)

    def _close_top(self):
        if self.open_tables and self.open_tables[-1][0] is self.stack[-1]:
            self.open_tables.pop()
        super()._close_top()

    def handle_endtag(self, tag):
        if tag == "tr" and self.open_names[tag]:
            self.ended.add(next(el for el in reversed(self.stack) if el.name == tag))
        super().handle_endtag(tag)

    def statements(self) -> list[list[list[str]]]:
        """Per table, per row, the texts of the cells."""
        self.close()
        self.flush()
        text = "".join(self.pieces)
        return [[[text[c.start : c.end] for c in cells] if row in self.ended else [] for row, cells in rows] for rows in self.tables]


def page_statements(html: str | None) -> list[list[list[str]]]:
    """Statement tables of one page; none for a missing or unreadable one."""
    try:
        reader = StatementReader()
        reader.feed(html or "")
        return reader.statements()
    except Exception:  # a bad page must not fail the batch
        return []


@arrow_udf(STATEMENTS_TYPE)
def _statements_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _in_pieces(((html,) for html in batches), page_statements, to_arrow_type(STATEMENTS_TYPE))


def parse_statements(html: Column | str) -> Column:
    """Array of statement tables, each an array of rows of cell texts."""
    return _statements_batch.asNondeterministic()(html)
