"""HTML to well-formed XML, so Spark's built-in ``xpath`` functions can read pages.

Fetched pages are HTML, not XML: they carry ``&nbsp;``, unclosed ``<br>``,
a doctype and script bodies holding markup. Spark's ``xpath`` family needs
well-formed XML. :func:`tidy` re-emits each page as balanced, escaped
markup using the standard library's ``html.parser`` (an event tokenizer);
the XPath evaluation itself stays in the JVM.

Tidying keeps what the extraction rules depend on:

* comments and whitespace stay, because they split text nodes and the
  field rules pick text nodes by position;
* entities are decoded (``&nbsp;`` becomes U+00A0) and text re-escaped;
* void elements are closed, ``p``/``li``/``dt``/``dd``/``tr``/``td`` end
  where HTML implies, stray end tags are dropped, open elements are closed
  at the end; no ``tbody`` is invented;
* script and style bodies, the doctype and processing instructions go;
* everything is wrapped in one ``<doc>`` root, so ``//`` paths work.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentlens.functions.batches import small_parts
from rentlens.session import ensure_on_workers

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
SKIP_BODY = frozenset(("script", "style"))
# Start tags that end an open <p> (HTML's implied end of a paragraph).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# Implied ends: opening the key closes an open element of the listed kinds,
# searching no further than the listed boundary elements.
IMPLIED = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table", "thead", "tbody", "tfoot")),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select", "datalist")),
}
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9._-]*\Z")
_BAD_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def _text(s: str) -> str:
    s = _BAD_XML_CHARS.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _attr(s: str) -> str:
    return _text(s).replace('"', "&quot;")


class _Tidier(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out: list[str] = []
        self.stack: list[str] = []
        self.skip = 0

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            self.out.append(f"</{self.stack.pop()}>")

    def _implied_end(self, tag: str) -> None:
        if tag in CLOSES_P and "p" in self.stack:
            self._close_to(len(self.stack) - 1 - self.stack[::-1].index("p"))
        rule = IMPLIED.get(tag)
        if rule:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i] in bounds:
                    break
                if self.stack[i] in closes:
                    self._close_to(i)
                    break

    def _start(self, tag: str, attrs, empty: bool) -> None:
        if self.skip:
            return
        if not _NAME.match(tag):
            return
        if tag in SKIP_BODY:
            if not empty:
                self.skip += 1
            return
        self._implied_end(tag)
        seen = set()
        parts = [tag]
        for name, value in attrs:
            if name in seen or not _NAME.match(name) or name.lower().startswith("xml"):
                continue
            seen.add(name)
            parts.append(f'{name}="{_attr(value or "")}"')
        if tag in VOID or empty:
            self.out.append(f"<{' '.join(parts)}/>")
        else:
            self.out.append(f"<{' '.join(parts)}>")
            self.stack.append(tag)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        if tag in SKIP_BODY:
            self.skip = max(0, self.skip - 1)
            return
        if self.skip or tag not in self.stack:
            return
        self._close_to(len(self.stack) - 1 - self.stack[::-1].index(tag))

    def handle_data(self, data):
        if not self.skip and data:
            self.out.append(_text(data))

    def handle_comment(self, data):
        if not self.skip:
            body = re.sub("-(?=-)", "- ", _BAD_XML_CHARS.sub("", data))
            if body.endswith("-"):
                body += " "
            self.out.append(f"<!--{body}-->")

    def result(self) -> str:
        self.close()
        self._close_to(0)
        return "<doc>" + "".join(self.out) + "</doc>"


def tidy(html: str | None) -> str | None:
    """Return ``html`` as well-formed XML under a ``<doc>`` root (None stays None)."""
    if html is None:
        return None
    parser = _Tidier()
    parser.feed(html)
    return parser.result()


def tidy_batches(batches: Iterable[pd.DataFrame], html_col: str,
                 out_col: str) -> Iterator[pd.DataFrame]:
    """``batches`` with ``html_col`` replaced by ``out_col``, its tidied XML."""
    for batch in batches:
        for part in small_parts(batch):
            xml = part[html_col].map(tidy, na_action="ignore")
            yield part.drop(columns=[html_col]).assign(**{out_col: xml})


def with_xml(df: DataFrame, html_col: str = "html", out_col: str = "xml") -> DataFrame:
    """Replace ``html_col`` by ``out_col`` holding the tidied XML.

    Runs as one ``mapInPandas`` pass over Arrow batches, a plan boundary
    that filters are not pushed through, so each page is tidied once. The XML
    of few pages is held at a time, so memory does not grow with the table."""
    ensure_on_workers(df.sparkSession)
    keep = [f for f in df.schema.fields if f.name != html_col]
    schema = StructType(keep + [StructField(out_col, StringType(), True)])
    return df.mapInPandas(lambda batches: tidy_batches(batches, html_col, out_col), schema)


def xpath_values(xml: Column | str, path: str) -> Column:
    """Text or attribute values matched by ``path``, in document order.

    ``path`` must select ``text()`` or ``@attr`` nodes: an element match has
    no node value and comes back as null."""
    xml = F.col(xml) if isinstance(xml, str) else xml
    return F.xpath(xml, F.lit(path))


def xpath_text(xml: Column | str, path: str) -> Column:
    """String value of the first node matched by ``path`` ('' when none)."""
    xml = F.col(xml) if isinstance(xml, str) else xml
    return F.xpath_string(xml, F.lit(path))
