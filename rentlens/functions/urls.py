"""URL expressions: resolving links, cutting queries, checking hosts.

The common link shapes (absolute http(s), root-relative, query-only,
fragment-only) resolve with built-in string functions. Anything else
(relative paths, dot segments, scheme-relative) falls back to an
Arrow-batched ``urllib.parse.urljoin``, so results always equal urljoin's.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from rentlens.functions.batches import small_parts

_ABSOLUTE_HTTP = r"\Ahttps?://[^/?#]+(/[^?#]*)?(\?[^#]+)?(#.+)?\z"
_REST = r"\A(/[^?#]*)?(\?[^#]+)?(#.+)?\z"
_DOT_SEGMENT = r"(\A|/)\.\.?(/|\?|#|\z)"
_AUTHORITY = r"\A([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
_NO_QUERY = r"\A([^?#]*)"
_NO_FRAGMENT = r"\A([^#]*)"
_UNSAFE = r"[\s\\]|(?<!:)//"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@F.pandas_udf(StringType())
def _urljoin_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([None if b is None or h is None else urljoin(b, h)
                      for b, h in zip(base, href)], dtype=object)


def _join_all(base: str | None, hrefs: list[str | None] | None) -> list[str | None] | None:
    if base is None or hrefs is None:
        return None
    return [None if h is None else urljoin(base, h) for h in hrefs]


@F.arrow_udf(ArrayType(StringType()))
def _urljoin_all_udf(base: pa.Array, hrefs: pa.Array) -> pa.Array:
    return pa.concat_arrays([
        pa.array(map(_join_all, b.to_pylist(), h.to_pylist()), hrefs.type)
        for b, h in zip(small_parts(base), small_parts(hrefs))])


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """``href`` made absolute against the page URL ``base``, as urljoin does.
    Plain absolute, root-relative, query-only and fragment-only links are
    resolved with built-in expressions; the rest go through urljoin."""
    b, h = _c(base), _c(href)
    base_ok = b.rlike(_ABSOLUTE_HTTP) & ~b.rlike(_DOT_SEGMENT) & ~b.rlike(_UNSAFE)
    simple = (~h.rlike(_DOT_SEGMENT) & ~h.rlike(_UNSAFE) & base_ok
              & (h.rlike(_ABSOLUTE_HTTP) | h.rlike(_REST)))
    authority = F.regexp_extract(b, _AUTHORITY, 1)
    return (F.when(b.isNull() | h.isNull(), F.lit(None).cast("string"))
            .when(simple & h.rlike(_ABSOLUTE_HTTP), h)
            .when(simple & h.startswith("/") & ~h.startswith("//"), F.concat(authority, h))
            .when(simple & h.startswith("?"), F.concat(F.regexp_extract(b, _NO_QUERY, 1), h))
            .when(simple & h.startswith("#") & (h != "#"),
                  F.concat(F.regexp_extract(b, _NO_FRAGMENT, 1), h))
            .otherwise(_urljoin_udf(b, h)))


def resolve_urls(base: Column | str, hrefs: Column | str) -> Column:
    """Every element of the array ``hrefs`` resolved against ``base`` with
    urljoin, one Arrow-batched call per page rather than per link."""
    return _urljoin_all_udf(_c(base), _c(hrefs))


def strip_query(url: Column | str) -> Column:
    """Everything before the first '?'; a URL without one is unchanged."""
    return F.substring_index(_c(url), "?", 1)


def host(url: Column | str) -> Column:
    """Lower-case host of a URL, null when it has none."""
    return F.lower(F.try_parse_url(_c(url), F.lit("HOST")))


def on_host(url: Column | str, page_host: Column) -> Column:
    """True when ``url``'s host is ``page_host`` or one of its subdomains."""
    h = host(url)
    return F.coalesce((h == page_host) | h.endswith(F.concat(F.lit("."), page_host)), F.lit(False))


def on_domains(url: Column | str, domains: list[str]) -> Column:
    """True when ``url``'s host is one of ``domains`` or a subdomain of one."""
    h = host(url)
    cond = F.lit(False)
    for d in domains:
        d = d.lower()
        cond = cond | (h == d) | h.endswith("." + d)
    return F.coalesce(cond, F.lit(False))
