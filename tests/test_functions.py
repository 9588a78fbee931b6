"""Column helpers against plain-Python definitions on generated inputs."""

import datetime as dt
import re
import xml.etree.ElementTree as ET
from urllib.parse import urljoin

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.functions import text as T
from rentlens.functions.html import tidy
from rentlens.functions.urls import resolve_url, resolve_urls, strip_query

WS = " \t\n\xa0  　"


def _py_int(s):
    """Integer text: optional sign and ASCII digits after Python-style strip."""
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def _py_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"( [0-9]|[0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1).strip()))
    except ValueError:
        return None


int_texts = st.one_of(
    st.none(),
    st.builds(lambda a, sign, d, b: a + sign + d + b,
              st.text(alphabet=WS, max_size=2), st.sampled_from(["", "+", "-"]),
              st.text(alphabet="0123456789", min_size=0, max_size=21),
              st.text(alphabet=WS, max_size=2)),
    st.text(alphabet="0123456789.,’' -+a", max_size=8),
    st.sampled_from(["９", "1_000", "12e3", "9223372036854775807", "9223372036854775808",
                     "-9223372036854775808", "auf Anfrage", ""]))

date_texts = st.one_of(
    st.none(),
    st.builds(lambda sp, d, m, y: f"{sp}{d}.{m}.{y}", st.sampled_from(["", " ", "  "]),
              st.integers(0, 40), st.integers(0, 14), st.integers(0, 2100).map(lambda y: f"{y:04d}")),
    st.sampled_from(["01.04.21", "sofort", "1.4.2021 ", "29.2.2023", "29.2.2024", "001.1.2024"]))


@settings(max_examples=30, deadline=None)
@given(st.lists(int_texts, min_size=1, max_size=40))
def test_int_or_null_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(T.int_or_null("v").alias("i")).collect()]
    assert got == [_py_int(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_dmy_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(T.dmy_date_or_null("v").alias("d")).collect()]
    assert got == [_py_date(v) for v in values]


hrefs = st.one_of(
    st.sampled_from(["/a", "/a/b?x=1", "?ep=2", "#f", "", "b/c", "../up", "./x", "//cdn.example.net/y",
                     "https://www.example.com/z", "HTTP://Example.com/Q", " /s", "/a//b", "/p?"]),
    st.builds(lambda a, b: a + b, st.sampled_from(["/", "?", "#", "", "../"]),
              st.text(alphabet="ab/?#.=&", max_size=6)))
bases = st.sampled_from(["https://www.example.com/list", "https://www.example.com/a/b?q=1",
                         "https://shop.example.org/x/y/#frag", "http://example.net"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(bases, hrefs), min_size=1, max_size=30))
def test_url_resolution_matches_urljoin(spark, pairs):
    df = spark.createDataFrame(pairs, "b string, h string")
    out = df.select(resolve_url("b", "h").alias("r"),
                    resolve_urls("b", F.array("h")).alias("rs")).collect()
    for (b, h), r in zip(pairs, out):
        assert r.r == urljoin(b, h)
        assert r.rs == [urljoin(b, h)]


def test_strip_query(spark):
    df = spark.createDataFrame([("a?b?c",), ("a#f",), ("a",), (None,)], "u string")
    assert [r.c for r in df.select(strip_query("u").alias("c")).collect()] == \
        ["a", "a#f", "a", None]


def test_pick_and_strip_helpers(spark):
    df = spark.createDataFrame([(["a", "", "c"], "9000  St. Gallen", ", GR ,")],
                               "arr array<string>, s string, c string")
    r = df.select(T.pick_element("arr", 5).alias("e5"), T.pick_element("arr", 2).alias("e2"),
                  T.first_non_empty("arr").alias("f"), T.pick_token("s", 1).alias("t1"),
                  T.pick_token("s", 2).alias("t2"), T.strip_chars("c", T.SEPARATORS).alias("x"),
                  T.decimal_comma(T.strip_chars(F.lit("4.5 Zimmer"), T.ROOMS)).alias("r"),
                  T.drop_thousands_mark(F.lit("1’850'")).alias("k")).collect()[0]
    assert (r.e5, r.e2, r.f, r.t1, r.t2, r.x, r.r, r.k) == ("", "c", "a", "", "St.", "GR", "4,5",
                                                            "1850'")


markup = st.lists(st.one_of(
    st.sampled_from(["<p>", "</p>", "<br>", "<div data-x='1'>", "</div>", "<td>", "<tr>",
                     "<table>", "</table>", "<!-- c -->", "<!-- a--b -->", "<!-- --- nav --- -->", "<!------>", "&nbsp;", "&amp;",
                     "&bogus;", "<script>x</p>y</script>", "<a href=\"/q?a=1&b=2\">",
                     "</a>", "<dt>", "<dd>", "<x:y>", "<!DOCTYPE html>", "</br>", "<?pi?>",
                     "\x01", "<li>", "</span>"]),
    st.text(alphabet="ab <>&\"'", max_size=4)), max_size=30)


@settings(max_examples=200, deadline=None)
@given(markup)
def test_tidy_always_gives_xml(parts):
    ET.fromstring(tidy("".join(parts)))
