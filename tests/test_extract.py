"""Page extraction, links and pagination on small hand-made pages.

All pages, addresses and hosts below are made up for the tests."""

import datetime as dt
import xml.etree.ElementTree as ET

from rentlens.functions.html import tidy
from rentlens.operators import extract as X
from rentlens.operators import frontier as U
from rentlens.operators import listings as L

SCOUT_PAGE = """<html><body>
<article><h2>3,5 Zimmer<!-- -->, <!-- -->85 m²</h2><div><h2>CHF 1850.—</h2></div></article>
<article><h2>Standort</h2><p>Musterweg 7<br/>7000<!-- --> <!-- -->Chur<!-- -->, GR</p></article>
<article><h2>Hauptangaben</h2><table><tr><td>Verfügbarkeit</td><td>01.04.2021</td></tr><tr><td>Stockwerk</td><td>2. Stock</td></tr></table></article>
<article><h2>Preis</h2><table><tr><td>Nebenkosten (Monat)</td><td>CHF 200.—</td></tr></table></article>
</body></html>"""

GATE_PAGE = """<!DOCTYPE html><html><head><script>var t='</p>';</script></head><body>
<address><span>Beispielgasse 3, </span><span>9000 St. Gallen</span></address>
<div><h2>Kosten</h2><dl><dt>Nebenkosten:</dt><dd><span>CHF </span><span>250.–</span></dd><dt>Miete:</dt><dd><span>CHF </span><span>2’150.–</span></dd></dl></div>
<div><h2>Eckdaten</h2><dl><dt>Anzahl Zimmer:</dt><dd>4.5</dd><dt>Etage:</dt><dd>3</dd><dt>Wohnfläche:</dt><dd>102 m<sup>2</sup></dd></dl></div>
<div><h2>Verfügbarkeit</h2><dl><dt>Verfügbar ab:</dt><dd>sofort</dd></dl></div>
<p>Treffer&nbsp;3<br></p>
</body></html>"""

RESULT_PAGE = """<html><body>
<div data-test="result-list"><a href="/mieten/1">a</a><a href="/mieten/2">b</a><a href="/mieten/2">b</a></div>
<a aria-label="Zur nächsten Seite" href="?ep=2">next</a>
<article><a href="/d/1?s=1">a</a><a href="/d/2?s=1">b</a><a href="/d/2?s=2">b</a><a href="https://ads.example.org/x">ad</a></article>
<section><div><button>1</button><button>3</button></div><div><button><span>Vorwärts</span></button></div></section>
</body></html>"""

PAGE_SCHEMA = ("page_id bigint, url string, site string, kind string, canton string, "
               "url_template string, fetch_date date, fetched_at timestamp, status int, "
               "html string")
DAY = dt.date(2024, 4, 1)
TS = dt.datetime(2024, 4, 1, 8, 0)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_tidy_output_is_well_formed_and_keeps_text_nodes():
    xml = tidy(GATE_PAGE)
    root = ET.fromstring(xml)
    assert "</p>" not in "".join(root.itertext())       # script body dropped
    assert "Treffer\xa03" in "".join(root.itertext())    # entity decoded
    assert tidy(None) is None
    assert ET.fromstring(tidy("<p>a<b>b<p>c</td></p>x&y<br>")) is not None


def test_scout_detail_page(spark):
    pages = _pages(spark, [(1, "https://www.example.com/d/1?s=1", "scout", "detail", None, None,
                            DAY, TS, 200, SCOUT_PAGE)])
    r = X.extract_scout(pages).collect()[0]
    assert (r.address, r.zip_code, r.city, r.canton) == ("Musterweg 7", "7000", "Chur", "GR")
    assert (r.rooms, r.area_m2, r.price_chf) == ("3,5", "85", "1850")
    assert (r.date_available, r.floor, r.utilities_chf) == ("01.04.2021", "2. Stock", "200")
    assert r.url == "https://www.example.com/d/1" and r.date_scraped == DAY


def test_gate_detail_page(spark):
    pages = _pages(spark, [(2, "https://www.example.com/mieten/9?ref=top", "gate", "detail",
                            "SG", None, DAY, TS, 200, GATE_PAGE)])
    r = X.extract_gate(pages).collect()[0]
    assert (r.address, r.zip_code, r.city, r.canton) == ("Beispielgasse 3", "9000", "St.", "SG")
    assert (r.rooms, r.area_m2, r.price_chf) == ("4,5", "102", "2150")
    assert (r.date_available, r.floor, r.utilities_chf) == ("sofort", "3", "250")
    assert r.url == "https://www.example.com/mieten/9?ref=top"


def test_extracted_rows_validate(spark):
    pages = _pages(spark, [
        (1, "https://www.example.com/d/1", "scout", "detail", None, None, DAY, TS, 200, SCOUT_PAGE),
        (2, "https://www.example.com/m/9", "gate", "detail", "SG", None, DAY, TS, 200, GATE_PAGE)])
    raw = X.extract_scout(pages).unionByName(X.extract_gate(pages)).withColumnRenamed(
        "page_id", "item_id")
    rows = {r.item_id: r for r in L.validate_listings(raw).collect()}
    assert rows[1].price_chf == 1850 and rows[1].area_m2 == 85
    assert rows[1].date_available == dt.date(2021, 4, 1)
    assert rows[2].price_chf == 2150 and rows[2].date_available is None
    assert rows[2].utilities_chf == 250


def test_price_page_text(spark):
    pages = _pages(spark, [
        (5, "https://www.example.com/d/1?s=1", "scout", "price", None, None, DAY, TS, 200,
         SCOUT_PAGE),
        (6, "https://www.example.com/m/9", "gate", "price", None, None, DAY, TS, 200, GATE_PAGE),
        (7, "https://www.example.com/m/8", "gate", "price", None, None, DAY, TS, 0, None)])
    got = {r.page_id: (r.url, r.price_chf) for r in X.extract_prices(pages).collect()}
    assert got == {5: ("https://www.example.com/d/1", "1850"),
                   6: ("https://www.example.com/m/9", None)}


def test_result_page_links(spark):
    rows = [(10, "https://www.example.com/list", "gate", "results", "ZH", None, DAY, TS, 200,
             RESULT_PAGE),
            (11, "https://www.example.com/list", "scout", "results", None,
             "https://www.example.com/list?pn={}", DAY, TS, 200, RESULT_PAGE)]
    rp = U.result_pages(_pages(spark, rows))
    links = {(r.page_id, r.pos): r.url for r in U.advert_links(rp).collect()}
    assert [links[(10, i)] for i in range(3)] == [
        "https://www.example.com/mieten/1", "https://www.example.com/mieten/2",
        "https://www.example.com/mieten/2"]
    assert [links[(11, i)] for i in range(3)] == [
        "https://www.example.com/d/1", "https://www.example.com/d/2",
        "https://www.example.com/d/2"]
    assert (11, 3) not in links                     # off-site advert dropped
    nxt = [(r.page_id, r.url) for r in U.next_links(rp).collect()]
    assert nxt == [(10, "https://www.example.com/list?ep=2")]
    more = sorted((r.page_no, r.url) for r in U.expanded_pages(rp).collect())
    assert more == [(2, "https://www.example.com/list?pn=2"),
                    (3, "https://www.example.com/list?pn=3")]


def test_frontier_and_last_seen(spark):
    rows = [(10, "https://www.example.com/list", "gate", "results", "ZH", None, DAY, TS, 200,
             RESULT_PAGE)]
    pages = _pages(spark, rows)
    listings = spark.createDataFrame(
        [("https://www.example.com/mieten/1", dt.date(2024, 3, 1)),
         ("https://www.example.com/mieten/1", dt.date(2024, 5, 1)),
         ("https://www.example.com/other", dt.date(2024, 3, 1))],
        "url string, date_last_seen date")
    plan = {r.url: (r.kind, r.canton) for r in U.plan_frontier(pages, listings).collect()}
    assert plan == {"https://www.example.com/mieten/2": ("detail", "ZH"),
                    "https://www.example.com/list?ep=2": ("results", "ZH")}
    touched = sorted(tuple(r) for r in U.touch_last_seen(listings, U.sightings(pages)).collect())
    assert touched == [("https://www.example.com/mieten/1", DAY),
                       ("https://www.example.com/mieten/1", dt.date(2024, 5, 1)),
                       ("https://www.example.com/other", dt.date(2024, 3, 1))]
    twice = U.touch_last_seen(U.touch_last_seen(listings, U.sightings(pages)), U.sightings(pages))
    assert sorted(tuple(r) for r in twice.collect()) == touched


def test_labelled_values(spark):
    pages = _pages(spark, [(2, "https://www.example.com/m/9", "gate", "detail", "SG", None, DAY,
                            TS, 200, GATE_PAGE),
                           (1, "https://www.example.com/d/1", "scout", "detail", None, None,
                            DAY, TS, 200, SCOUT_PAGE)])
    got = {(r.page_id, r.pos): (r.section, r.label, r.value)
           for r in X.labelled_values(pages).collect()}
    assert got[(2, 0)] == ("Kosten", "Nebenkosten:", "CHF 250.–")
    assert got[(2, 4)] == ("Eckdaten", "Wohnfläche:", "102 m2")
    assert got[(1, 0)] == ("Hauptangaben", "Verfügbarkeit", "01.04.2021")
    assert got[(1, 2)] == ("Preis", "Nebenkosten (Monat)", "CHF 200.—")


def test_all_sample_pages_tidy_to_xml(spark, sf01):
    from rentlens.sources.tables import read_table
    html = [r.html for r in read_table(spark, sf01, "crawl_pages").where("html is not null")
            .select("html").collect()]
    for h in html:
        ET.fromstring(tidy(h))


def test_domain_filter_and_known_urls(spark):
    df = spark.createDataFrame([("https://www.example.com/a",), ("https://example.com/b",),
                                ("https://badexample.com/c",), ("not a url",), (None,)],
                               "url string")
    kept = [r.url for r in U.filter_domains(df, ["Example.com"]).collect()]
    assert sorted(kept) == ["https://example.com/b", "https://www.example.com/a"]
    assert U.known_urls(df.union(df)).count() == 5
