"""Link extraction and the iterative walks against plain-Python versions over
the sf0.01 pages."""

import xml.etree.ElementTree as ET
from collections import deque
from urllib.parse import urljoin, urlsplit

from rentlens.functions.html import tidy
from rentlens.operators import frontier as U
from rentlens.sources.tables import read_table


def _host(u):
    try:
        return (urlsplit(u).hostname or "").lower()
    except ValueError:
        return ""


def _on_host(u, page):
    h, p = _host(u), _host(page)
    return bool(h) and (h == p or h.endswith("." + p))


def _hrefs(xml, site):
    root = ET.fromstring(xml)
    out = []
    if site == "gate":
        for div in root.iter("div"):
            if div.get("data-test") == "result-list":
                out += [a.get("href") for a in div.iter("a") if a.get("href") is not None]
    else:
        seen = set()
        for art in root.iter("article"):
            for a in art.iter("a"):
                if id(a) not in seen and a.get("href") is not None:
                    seen.add(id(a))
                    out.append(a.get("href").split("?")[0])
    return out


def test_advert_links_match_python(spark, sf01):
    pages = read_table(spark, sf01, "crawl_pages")
    rows = pages.where("kind = 'results' and status = 200").select(
        "page_id", "url", "site", "html").collect()
    expected = set()
    for r in rows:
        kept = [urljoin(r.url, h) for h in _hrefs(tidy(r.html), r.site)]
        kept = [u for u in kept if _on_host(u, r.url)]
        expected |= {(r.page_id, i, u) for i, u in enumerate(kept)}
    got = {(r.page_id, r.pos, r.url) for r in
           U.advert_links(U.result_pages(pages)).collect()}
    assert got == expected


def test_reachable_matches_python_bfs(spark, sf01):
    pages = read_table(spark, sf01, "crawl_pages")
    seeds = read_table(spark, sf01, "canton_seeds")
    edges = {}
    for r in U.page_links(U.result_pages(pages)).select("page_url", "url").collect():
        edges.setdefault(r.page_url, set()).add(r.url)
    depth = {r.url: 0 for r in seeds.collect()}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in edges.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    fetched = {r.url for r in pages.where("status = 200").select("url").collect()}
    got = {r.url: (r.depth, r.fetched) for r in U.reachable(seeds, pages).collect()}
    assert got == {u: (d, u in fetched) for u, d in depth.items()}


def test_pagination_matches_python_walk(spark, sf01):
    pages = read_table(spark, sf01, "crawl_pages")
    seeds = read_table(spark, sf01, "canton_seeds")
    latest = {}
    rp = U.result_pages(pages.where("site = 'gate'")).select("page_id", "url", "next_href")
    for r in rp.collect():
        if r.url not in latest or r.page_id > latest[r.url][0]:
            latest[r.url] = (r.page_id, r.next_href)
    expected = {}
    for s in seeds.where("site = 'gate'").collect():
        cur, reached, seen = s.url, 0, set()
        while cur in latest and cur not in seen:
            seen.add(cur)
            reached += 1
            href = latest[cur][1]
            if href is None:
                break
            cur = urljoin(cur, href)
        expected[s.canton] = (reached, cur)
    got = {r.canton: (r.pages_reached, r.last_url)
           for r in U.pagination_depth(seeds, pages).collect()}
    assert got == expected


def _tree(xml):
    return ET.fromstring(xml, parser=ET.XMLParser(target=ET.TreeBuilder(insert_comments=True)))


def _direct_texts(el):
    """Text-node children of ``el`` in document order (comments split them)."""
    out = [el.text] if el.text else []
    for child in el:
        if child.tail:
            out.append(child.tail)
    return out


def test_page_prices_match_python(spark, sf01):
    from rentlens.functions.text import CURRENCY
    from rentlens.operators import extract as X
    pages = read_table(spark, sf01, "crawl_pages")
    rows = pages.where("kind = 'price' and status = 200").select("page_id", "html").collect()
    expected = {}
    for r in rows:
        root = _tree(tidy(r.html))
        firsts = [[c for c in parent if c.tag == "article"][:1] for parent in root.iter()]
        texts = [t for found in firsts for article in found
                 for div in article if div.tag == "div"
                 for h2 in div if h2.tag == "h2" for t in _direct_texts(h2)]
        value = texts[0].strip(CURRENCY) or None if texts else None
        expected[r.page_id] = value
    got = {r.page_id: r.price_chf for r in X.extract_prices(pages).collect()}
    assert got == expected
