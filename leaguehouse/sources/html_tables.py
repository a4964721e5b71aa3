"""Cell texts of HTML tables in fetched pages.

Spark's ``xpath`` functions need well-formed XML, which fetched HTML rarely
is, so pages are parsed on the executors with the standard library's
tolerant HTML tokenizer inside ``mapInPandas`` (Arrow batches, no per-row
serialization). Each page is handled independently; there is no shuffle.

Tree rules follow a lenient HTML reader: an end tag closes the most recent
open element with that name (and everything opened inside it), an unmatched
end tag is ignored, void elements such as ``<br>`` and ``<img>`` have no
content, and a start tag never closes an earlier one, so unclosed cells nest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HTML void elements: they never hold text or children.
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input",
    "link", "meta", "param", "source", "track", "wbr",
}

# Ship this module's parser with the task itself, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """Descendant elements in document order."""
        return (child for child in self._walk() if isinstance(child, _Node))

    def texts(self):
        """Text pieces in document order, without those of style and script."""
        return (child for child in self._walk(skip=("style", "script")) if isinstance(child, str))

    def _walk(self, skip: tuple[str, ...] = ()):
        """Everything below this node; a stack of its own allows any depth."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            yield child
            if isinstance(child, _Node) and child.tag not in skip:
                waiting.extend(reversed(child.children))

    def text(self) -> str:
        """Each text piece stripped of surrounding white space, empty pieces
        dropped, joined with no separator ('A<br/>B' gives 'AB')."""
        return "".join(s for s in (t.strip() for t in self.texts()) if s)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]
        self.pending: list[str] = []

    def _flush(self):
        if self.pending:
            self.stack[-1].children.append("".join(self.pending))
            self.pending = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_comment(self, data):
        self._flush()

    def handle_data(self, data):
        self.pending.append(data)

    def close(self):
        super().close()
        self._flush()


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first_table_rows(html: str, css_class: str) -> list[list[str]]:
    """Cell texts of every ``tr`` (document order, nested ones included) of the
    first ``table`` whose class list holds ``css_class``; [] without one."""
    root = parse_html(html)
    table = next(
        (n for n in root.iter() if n.tag == "table" and css_class in n.attrs.get("class", "").split()),
        None,
    )
    if table is None:
        return []
    return [
        [cell.text() for cell in row.iter() if cell.tag in ("td", "th")]
        for row in table.iter()
        if row.tag == "tr"
    ]


def extract_html_table(pages: DataFrame, css_class: str = "wikitable", html_col: str = "html",
                       id_col: str = "page_id", keep: list[str] | None = None) -> DataFrame:
    """One row per ``tr`` of each page's first table of class ``css_class``:
    (page_id, row_no from 0, cells, *keep). Pages without such a table give
    no rows. ``keep`` columns of the page are copied onto each of its rows."""
    keep = [c for c in (keep or []) if c != id_col]
    src = pages.select(F.col(id_col).cast("long").alias("page_id"), *keep, html_col)
    schema = T.StructType(CELLS_SCHEMA.fields + [src.schema[c] for c in keep])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {"page_id": [], "row_no": [], "cells": [], **{c: [] for c in keep}}
            for i, html in enumerate(batch[html_col]):
                if html is None:
                    continue
                for row_no, row in enumerate(first_table_rows(html, css_class)):
                    out["page_id"].append(batch["page_id"].iat[i])
                    out["row_no"].append(row_no)
                    out["cells"].append(row)
                    for c in keep:
                        out[c].append(batch[c].iat[i])
            if out["cells"]:  # without a row, Arrow cannot tell that the column holds lists
                yield pd.DataFrame(out, columns=list(out))

    return src.mapInPandas(parse, schema)
