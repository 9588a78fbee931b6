"""Field extraction from fetched pages of both portals.

Pages are tidied once into XML (see :mod:`rentlens.functions.html`), each
distinct XPath is evaluated once per page into an array of text nodes, and
the per-field rules pick, strip and clean elements of those arrays with
built-in expressions. The rules are data (:data:`SCOUT_RULES`,
:data:`GATE_RULES`), so a layout change is a table edit.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rentlens.functions.batches import small_parts
from rentlens.functions.html import tidy, with_xml, xpath_values
from rentlens.functions.text import (AREA, CURRENCY, ROOMS, SEPARATORS, decimal_comma,
                                     drop_thousands_mark, non_empty, pick_element, pick_token,
                                     strip_chars)
from rentlens.functions.urls import strip_query
from rentlens.session import ensure_on_workers

RAW_FIELDS = ("address", "zip_code", "city", "canton", "rooms", "area_m2", "price_chf",
              "date_scraped", "date_available", "date_last_seen", "floor", "utilities_chf",
              "url")

# XPaths of the scout detail layout.
SCOUT_PATHS = {
    "location": '//article[h2="Standort"]//p/text()',
    "headline": "//article[1]/h2/text()",
    "price": "//article[1]/div/h2/text()",
    "available": '//article[h2="Hauptangaben"]//tr[td="Verfügbarkeit"]//text()',
    "floor": '//article[h2="Hauptangaben"]//tr[td="Stockwerk"]//text()',
    "utilities": '//article[h2="Preis"]//tr[starts-with(td,"Neben")]//text()',
}
# XPaths of the gate detail layout.
GATE_PATHS = {
    "address": "//address/span/text()",
    "rooms": '//div[h2="Eckdaten"]//dt[text()="Anzahl Zimmer:"]/following-sibling::*[1]//text()',
    "area": '//div[h2="Eckdaten"]//dt[text()="Wohnfläche:"]/following-sibling::*[1]/text()',
    "rent": '//div[h2="Kosten"]//dt[text()="Miete:"]/following-sibling::*[1]//text()',
    "available": ('//div[h2="Verfügbarkeit"]//dt[text()="Verfügbar ab:"]'
                  "/following-sibling::*[1]//text()"),
    "floor": '//div[h2="Eckdaten"]//dt[text()="Etage:"]/following-sibling::*[1]/text()',
    "utilities": '//div[h2="Kosten"]//dt[text()="Nebenkosten:"]/following-sibling::*[1]//text()',
}

# Field rules: (path key, element index, list of steps). A step is
# ("strip", chars), ("token", i), ("comma",) or ("thousands",).
SCOUT_RULES = {
    "address": ("location", 0, []),
    "zip_code": ("location", 1, []),
    "city": ("location", 3, []),
    "canton": ("location", 4, [("strip", SEPARATORS)]),
    "rooms": ("headline", 0, [("strip", ROOMS)]),
    "area_m2": ("headline", 2, [("strip", AREA)]),
    "price_chf": ("price", 0, [("strip", CURRENCY)]),
    "date_available": ("available", 1, []),
    "floor": ("floor", 1, []),
    "utilities_chf": ("utilities", 1, [("strip", CURRENCY)]),
}
GATE_RULES = {
    "address": ("address", 0, [("strip", SEPARATORS)]),
    "zip_code": ("address", 1, [("token", 0)]),
    "city": ("address", 1, [("token", 1)]),
    "rooms": ("rooms", 0, [("strip", SEPARATORS), ("comma",)]),
    "area_m2": ("area", 0, [("strip", AREA)]),
    "price_chf": ("rent", 1, [("strip", CURRENCY), ("thousands",)]),
    "date_available": ("available", 0, []),
    "floor": ("floor", 0, [("strip", SEPARATORS)]),
    "utilities_chf": ("utilities", 1, [("strip", CURRENCY)]),
}


def apply_rule(arrays: dict[str, Column], rule) -> Column:
    """Run one field rule left to right; an empty result leaves the field null."""
    key, index, steps = rule
    c = pick_element(arrays[key], index)
    for step in steps:
        if step[0] == "strip":
            c = strip_chars(c, step[1])
        elif step[0] == "token":
            c = pick_token(c, step[1])
        elif step[0] == "comma":
            c = decimal_comma(c)
        elif step[0] == "thousands":
            c = drop_thousands_mark(c)
        else:
            raise ValueError(f"unknown step {step!r}")
    return non_empty(c)


def tidy_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """Successful pages with their HTML as XML in column ``xml``; only the
    ``keep`` columns and the page text leave the scan."""
    return with_xml(pages.where(F.col("status") == 200).select(*keep, "html"))


def select_nodes(xml_pages: DataFrame, paths: dict[str, str], *keep: str) -> DataFrame:
    """One array of matched text or attribute values per path, per page."""
    return xml_pages.select(*keep, *[xpath_values("xml", p).alias(f"_x_{k}")
                                     for k, p in paths.items()])


LAYOUTS = {"scout": (SCOUT_PATHS, SCOUT_RULES), "gate": (GATE_PATHS, GATE_RULES)}


def extract_listings(pages: DataFrame, *sites: str) -> DataFrame:
    """Detail pages of ``sites`` (default: both) to raw listing rows.

    Pages are read and tidied once; each is then read by the rules of its own
    site. Scout URLs lose their query; gate rows take the canton of the page's
    context."""
    sites = sites or tuple(LAYOUTS)
    src = pages.where((F.col("kind") == "detail") & F.col("site").isin(*sites))
    keep = ("page_id", "site", "url", "canton", "fetch_date", "fetched_at")
    nodes = tidy_pages(src, *keep).select(*keep, *[
        F.when(F.col("site") == site, xpath_values("xml", path)).alias(f"_{site}_{key}")
        for site in sites for key, path in LAYOUTS[site][0].items()])

    def field(name: str) -> Column:
        found = []
        for site in sites:
            paths, rules = LAYOUTS[site]
            if name in rules:
                arrays = {key: F.col(f"_{site}_{key}") for key in paths}
                found.append(F.when(F.col("site") == site, apply_rule(arrays, rules[name])))
        return F.coalesce(*found) if found else F.lit(None).cast("string")

    fields = {name: field(name) for name in RAW_FIELDS}
    fields["canton"] = F.when(F.col("site") == "gate", F.col("canton")).otherwise(fields["canton"])
    fields["date_scraped"] = fields["date_last_seen"] = F.col("fetch_date")
    fields["url"] = F.when(F.col("site") == "scout", strip_query("url")).otherwise(F.col("url"))
    return nodes.select("page_id", "site", *[fields[f].alias(f) for f in RAW_FIELDS],
                        "fetched_at")


def extract_scout(pages: DataFrame) -> DataFrame:
    """Scout detail pages to raw listing rows."""
    return extract_listings(pages, "scout")


def extract_gate(pages: DataFrame) -> DataFrame:
    """Gate detail pages to raw listing rows."""
    return extract_listings(pages, "gate")


PAGE_PRICE_PATH = "//article[1]/div/h2/text()"


def extract_prices(pages: DataFrame, *more: str) -> DataFrame:
    """Raw price text of price-check pages, and the columns named in ``more``.

    The price is the first text of an h2 right inside a div right inside the
    first article among its siblings, without currency characters at both
    ends; null when absent or empty."""
    keep = ("page_id", "url", "fetch_date", *more)
    nodes = select_nodes(tidy_pages(pages.where(F.col("kind") == "price"), *keep),
                         {"price": PAGE_PRICE_PATH}, *keep)
    price = non_empty(strip_chars(F.get(F.col("_x_price"), F.lit(0)), CURRENCY))
    return nodes.select("page_id", strip_query("url").alias("url"),
                        F.col("fetch_date").alias("date"), price.alias("price_chf"), *more)


# -- labelled values ------------------------------------------------------

LABELLED_SCHEMA = ArrayType(StructType([
    StructField("section", StringType()), StructField("label", StringType()),
    StructField("value", StringType())]))


def _text_of(el) -> str:
    return "".join(el.itertext()).strip()


def _title(el) -> str | None:
    for child in el:
        if child.tag == "h2":
            t = _text_of(child)
            return t if t else None
    return None


def labelled_pairs(xml: str | None) -> list[tuple[str, str, str]] | None:
    """(section, label, value) in document order from both layouts:
    dt/next-sibling pairs inside a div titled by its h2, and first/second
    cells of table rows inside an article titled by its h2."""
    if xml is None:
        return None
    out = []

    def walk(el, div_title, art_title):
        if el.tag == "div":
            div_title = _title(el) or div_title
        elif el.tag == "article":
            art_title = _title(el) or art_title
        children = list(el)
        for i, child in enumerate(children):
            if child.tag == "dt" and div_title is not None:
                value = _text_of(children[i + 1]) if i + 1 < len(children) else ""
                out.append((div_title, _text_of(child), value))
            elif child.tag == "tr" and art_title is not None:
                cells = [c for c in child if c.tag in ("td", "th")]
                if cells:
                    out.append((art_title, _text_of(cells[0]),
                                _text_of(cells[1]) if len(cells) > 1 else ""))
            walk(child, div_title, art_title)

    walk(ET.fromstring(xml), None, None)
    return out


def _labelled(html: str | None) -> list[dict[str, str]] | None:
    return None if html is None else [{"section": s, "label": lab, "value": v}
                                      for s, lab, v in labelled_pairs(tidy(html))]


@F.arrow_udf(LABELLED_SCHEMA)
def _labelled_udf(html: pa.Array) -> pa.Array:
    rows = pa.list_(pa.struct([(f.name, pa.string()) for f in LABELLED_SCHEMA.elementType]))
    return pa.concat_arrays([pa.array(map(_labelled, part.to_pylist()), rows)
                             for part in small_parts(html)])


def labelled_values(pages: DataFrame) -> DataFrame:
    """Label/value rows of detail and price pages, ``pos`` in page order."""
    ensure_on_workers(pages.sparkSession)
    src = (pages.where((F.col("status") == 200) & F.col("kind").isin("detail", "price"))
           .select("page_id", "html"))
    # posexplode_outer: the inner form adds a size filter that the optimizer
    # would push below the projection, running the parser twice per page.
    return (src.select("page_id", F.posexplode_outer(_labelled_udf("html")).alias("pos", "p"))
            .where(F.col("p").isNotNull())
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    "p.section", "p.label", "p.value"))
