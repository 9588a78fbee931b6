"""Crawl planning: links on result pages, pagination, sightings and the frontier.

A crawl round reads fetched result pages and emits the URLs to fetch next:
new advert pages (detail), the next result page of gate chains, and the
further result pages announced on scout first pages. Stored adverts seen on
a result page get their last-seen date moved forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.html import xpath_text, xpath_values
from rentlens.functions.text import int_or_null
from rentlens.functions.urls import host, on_domains, on_host, resolve_urls
from rentlens.operators.extract import tidy_pages
from rentlens.session import checkpoint_root

FRONTIER_COLUMNS = ("url", "site", "kind", "canton", "url_template")

GATE_ADVERTS = '//div[@data-test="result-list"]//a/@href'
GATE_NEXT = '(//a[@aria-label="Zur nächsten Seite"])[1]/@href'
SCOUT_ADVERTS = "//article//a/@href"
# Last child of the div right before the div that holds the 'Vorwärts' span.
SCOUT_LAST_PAGE = ('//span[text()="Vorwärts"]/ancestor::div[1]'
                   "/preceding-sibling::*[1][self::div]/*[last()]")


def result_pages(pages: DataFrame) -> DataFrame:
    """Successful result pages, tidied, with the node arrays the link rules use."""
    src = pages.where(F.col("kind") == "results")
    keep = ("page_id", "url", "site", "canton", "url_template", "fetch_date")
    xml = tidy_pages(src, *keep)
    return xml.select(
        *keep,
        F.when(F.col("site") == "gate", xpath_values("xml", GATE_ADVERTS))
        .when(F.col("site") == "scout", xpath_values("xml", SCOUT_ADVERTS)).alias("hrefs"),
        F.when(F.col("site") == "gate", F.get(xpath_values("xml", GATE_NEXT), F.lit(0)))
        .alias("next_href"),
        F.when(F.col("site") == "scout", xpath_text("xml", SCOUT_LAST_PAGE)).alias("last_text"))


def _kept_links(hrefs, page_url):
    """Array of ``hrefs`` resolved against ``page_url`` and kept only when on
    the page's host or one of its subdomains."""
    resolved = resolve_urls(page_url, hrefs)
    page_host = host(page_url)
    return F.filter(resolved, lambda u: on_host(u, page_host))


def advert_links(rp: DataFrame) -> DataFrame:
    """One row per kept advert link occurrence, ``pos`` its place among the
    page's kept links. Scout hrefs are cut at their first '?' before they
    are resolved; links off the page's host and its subdomains are dropped.

    Each page's links stay one array until the end: resolution is one
    Arrow-batched call per page, the host check a built-in array filter,
    and ``pos`` the index in the kept array, so no shuffle is needed."""
    hrefs = F.when(F.col("site") == "scout",
                   F.transform("hrefs", lambda h: F.substring_index(h, "?", 1))
                   ).otherwise(F.col("hrefs"))
    kept = rp.select("page_id", "url", "site", "canton", "fetch_date",
                     _kept_links(hrefs, F.col("url")).alias("links"))
    # posexplode_outer: the inner form adds a size filter that the optimizer
    # would push below the projection and so resolve every page twice.
    return (kept.select("page_id", "url", "site", "canton", "fetch_date",
                        F.posexplode_outer("links").alias("pos", "link"))
            .where(F.col("link").isNotNull())
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    F.col("link").alias("url"), "site", "canton", "fetch_date",
                    F.col("url").alias("page_url")))


def next_links(rp: DataFrame, same_host: bool = False) -> DataFrame:
    """Next result page of each gate page that has one, resolved (and kept
    only on the page's host when ``same_host``)."""
    arr = F.array(F.col("next_href"))
    links = _kept_links(arr, F.col("url")) if same_host else resolve_urls(F.col("url"), arr)
    return (rp.where(F.col("next_href").isNotNull())
            .select("page_id", F.get(links, 0).alias("next_url"), "canton",
                    F.col("url").alias("page_url"), "site")
            .where(F.col("next_url").isNotNull())
            .withColumnRenamed("next_url", "url")
            .select("page_id", "url", "canton", "page_url", "site"))


def expanded_pages(rp: DataFrame) -> DataFrame:
    """Pages 2..N of scout first pages whose last page number N is >= 2."""
    n = int_or_null(F.col("last_text"))
    src = (rp.where(F.col("url_template").isNotNull() & (F.col("site") == "scout"))
           .withColumn("n", n).where(F.col("n") >= 2))
    return (src.select("page_id", "url_template", "site", F.col("url").alias("page_url"),
                       F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("n"))).alias("no"))
            .select("page_id", F.col("no").cast("int").alias("page_no"),
                    F.replace("url_template", F.lit("{}"), F.col("no").cast("string"))
                    .alias("url"), "site", "page_url"))


def page_links(rp: DataFrame, drop_off_host: bool = True) -> DataFrame:
    """All links a result page yields: (page_id, page_url, url, site, kind,
    canton). Adverts are 'detail' rows; next and further pages are 'results'.

    One projection builds each page's links as a single array of structs
    and one explode emits them, so every page is read and tidied once."""
    url = F.col("url")
    page_host = host(url)
    keep = (lambda arr: F.filter(arr, lambda u: on_host(u, page_host))) if drop_off_host \
        else (lambda arr: arr)
    hrefs = F.when(F.col("site") == "scout",
                   F.transform("hrefs", lambda h: F.substring_index(h, "?", 1))
                   ).otherwise(F.col("hrefs"))
    adverts = _kept_links(hrefs, url)
    nxt = keep(resolve_urls(url, F.when(F.col("next_href").isNotNull(),
                                        F.array(F.col("next_href")))
                            .otherwise(F.array().cast("array<string>"))))
    n = int_or_null(F.col("last_text"))
    more_n = F.when((F.col("site") == "scout") & F.col("url_template").isNotNull() & (n >= 2), n)
    more = keep(F.coalesce(
        F.transform(F.sequence(F.lit(2).cast("bigint"), more_n),
                    lambda i: F.replace(F.col("url_template"), F.lit("{}"), i.cast("string"))),
        F.array().cast("array<string>")))
    advert_canton = F.when(F.col("site") == "gate", F.col("canton"))

    def tag(arr, kind, canton):
        return F.transform(arr, lambda u: F.struct(u.alias("url"), F.lit(kind).alias("kind"),
                                                   canton.alias("canton")))

    links = F.concat(tag(adverts, "detail", advert_canton),
                     tag(nxt, "results", F.col("canton")),
                     tag(more, "results", F.lit(None).cast("string")))
    # explode_outer: the inner form adds a size filter that the optimizer
    # would push below this projection and so build every array twice.
    return (rp.select("page_id", F.col("url").alias("page_url"), "site",
                      F.explode_outer(links).alias("l"))
            .where(F.col("l").isNotNull() & F.col("l.url").isNotNull())
            .select("page_id", "page_url", F.col("l.url").alias("url"), "site",
                    F.col("l.kind").alias("kind"), F.col("l.canton").alias("canton")))


def plan_frontier(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """URLs to fetch next: one row per URL, context from the smallest page_id
    yielding it; stored adverts are left out."""
    links = page_links(result_pages(pages))
    known = known_urls(listings).withColumn("_stored", F.lit(True))
    # A left join with a flag (not a union of two filtered branches) keeps
    # the pages read and tidied once.
    links = (links.join(known, "url", "left")
             .where((F.col("kind") != "detail") | F.col("_stored").isNull()))
    first = F.min(F.struct("page_id", "site", "kind", "canton")).alias("f")
    return (links.groupBy("url").agg(first)
            .select("url", "f.site", "f.kind", "f.canton",
                    F.lit(None).cast("string").alias("url_template")))


def sightings(pages: DataFrame) -> DataFrame:
    """(url, date): advert links on result pages with each page's fetch date,
    one row per URL and date."""
    links = advert_links(result_pages(pages))
    return links.select("url", F.col("fetch_date").alias("date")).distinct()


def touch_last_seen(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Every listing row, with ``date_last_seen`` moved to the latest sighting
    of its exact URL when that is later. Repeated rows are kept; applying the
    same sightings twice changes nothing."""
    latest = seen.groupBy("url").agg(F.max("date").alias("_seen"))
    cols = [F.greatest("date_last_seen", "_seen").alias(c) if c == "date_last_seen"
            else F.col(c) for c in listings.columns]
    return listings.join(latest, "url", "left").select(*cols)


def known_urls(listings: DataFrame) -> DataFrame:
    """Snapshot of the stored advert URLs at the start of a run."""
    return listings.select("url").distinct()


def filter_domains(df: DataFrame, domains: list[str], col: str = "url") -> DataFrame:
    """Rows whose ``col`` URL is on one of ``domains`` or a subdomain of one."""
    return df.where(on_domains(col, domains))


def seed_requests(seeds: DataFrame) -> DataFrame:
    """The first result page of every canton on both sites, as requests."""
    return seeds.select(
        "url", "site", F.lit("results").alias("kind"),
        F.when(F.col("site") == "gate", F.col("canton")).alias("canton"),
        F.when(F.col("site") == "scout", F.col("url_template")).alias("url_template"))


def _cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder: cuts the lineage
    of an iterative plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def depths(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """``url`` and ``depth``, the fewest ``steps`` (src, dst) from a start, of
    every URL that can be reached.

    Steps are joined with themselves each round, so what is known doubles in
    depth and a chain of n pages takes about log2(n) rounds."""
    parts = [_cut(starts.select("url").distinct().withColumn("depth", F.lit(0)))]
    jumps, length = _cut(steps.select("src", "dst").distinct()), 1
    while True:
        known = _union_all(parts)
        ahead = _cut(known.join(jumps, F.col("url") == F.col("src"))
                     .groupBy("dst").agg((F.min("depth") + length).alias("depth"))
                     .withColumnRenamed("dst", "url").join(known.select("url"), "url", "left_anti"))
        if ahead.isEmpty():
            return known
        parts.append(ahead)
        onward = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("_end"))
        jumps = _cut(jumps.join(onward, "dst").select("src", F.col("_end").alias("dst")).distinct())
        length *= 2


def reachable(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """All URLs that lead from the seeds through fetched result pages, with the
    fewest links to each and whether it was fetched.

    Links come from every successful fetch of a results URL (advert, next and
    further-page links, off-host links dropped); links on pages never fetched do
    not exist. Only pages with links of their own can lead on."""
    edges = _cut(page_links(result_pages(pages))
                 .select(F.col("page_url").alias("src"), F.col("url").alias("dst"))
                 .distinct())
    onward = edges.select(F.col("src").alias("dst")).distinct()
    inner = depths(seeds, edges.join(onward, "dst", "left_semi"))
    ends = edges.join(inner, F.col("src") == F.col("url")).select(
        F.col("dst").alias("url"), (F.col("depth") + 1).alias("depth"))
    fetched = (pages.where(F.col("status") == 200).select("url").distinct()
               .withColumn("fetched", F.lit(True)))
    return (inner.union(ends).groupBy("url").agg(F.min("depth").cast("int").alias("depth"))
            .join(fetched, "url", "left")
            .select("url", "depth", F.coalesce("fetched", F.lit(False)).alias("fetched")))


def pagination_depth(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """How far each gate seed's next-page chain leads through the fetched pages.

    A URL's next link comes from its fetch with the greatest page_id. A walk
    ends at a URL that was not fetched, has no next link, or was visited
    before; ``last_url`` is that URL and ``pages_reached`` counts the fetched
    ones. Links are joined with themselves each round, so known stretches
    double in length and a chain of n pages takes about log2(n) rounds."""
    rp = result_pages(pages.where(F.col("site") == "gate"))
    latest = (rp.groupBy("url")
              .agg(F.max_by(F.struct("page_id", "next_href"), "page_id").alias("p")))
    fetched = _cut(latest.select("url", F.get(resolve_urls(F.col("url"), F.array("p.next_href")), 0)
                                 .alias("next_url")))
    jumps = fetched.where("next_url IS NOT NULL").select("url", F.col("next_url").alias("to"))
    chain = _cut(seeds.where(F.col("site") == "gate")
                 .select("seed_id", "canton", "url", F.lit(0).cast("bigint").alias("pos")))
    step = 1
    while True:
        ahead = _cut(chain.join(jumps, "url").select(
            "seed_id", "canton", F.col("to").alias("url"), (F.col("pos") + step).alias("pos")))
        closed = ahead.join(chain, ["seed_id", "url"], "left_anti").isEmpty()
        chain = chain.union(ahead)
        if closed:
            break
        onward = jumps.select(F.col("url").alias("to"), F.col("to").alias("_end"))
        jumps = _cut(jumps.join(onward, "to").select("url", F.col("_end").alias("to")))
        step *= 2

    known = fetched.select("url", F.lit(True).alias("is_fetched"))
    # A URL visited twice closes a loop: the walk ends where it comes back.
    places = (chain.join(known, "url", "left").groupBy("seed_id", "canton", "url")
              .agg(F.min("pos").alias("pos"), F.max("is_fetched").alias("is_fetched")))
    reached = places.groupBy("seed_id", "canton").agg(
        F.count("is_fetched").cast("int").alias("pages_reached"), F.count("*").alias("_n"))
    return (chain.drop("canton").join(reached, "seed_id").where(F.col("pos") <= F.col("_n"))
            .groupBy("seed_id", "canton", "pages_reached")
            .agg(F.max_by("url", "pos").alias("last_url"))
            .select("canton", "pages_reached", "last_url"))


def attach_context(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """The context of each result and detail page's request: its ``depth`` from
    the seeds, and the ``canton`` and ``url_template`` that it carried.

    Requests start with the seeds and go on through the links of fetched result
    pages. Links on gate pages hand the canton on; scout links carry nothing, so
    only seeds have a template. Of several requests for a URL the one of least
    depth counts, then the one linked from the smallest page_id. Adverts are
    matched without their query. All three columns are null for a page that no
    link leads to.

    Depths are found first. They leave one request above each URL, and following
    these upwards, twice as far each round, finds the seed and tells whether all
    pages on the way handed the canton on."""
    first = seed_requests(seeds).groupBy("url").agg(
        F.min(F.struct("canton", "url_template")).alias("s"))
    first = first.select("url", "s.canton", "s.url_template")
    templates = first.select("url", "url_template")
    rp = result_pages(pages).drop("url_template").join(templates, "url", "left")
    links = _cut(page_links(rp).select("page_id", "page_url", "site", "kind", "url").distinct())
    results = links.where("kind = 'results'")

    def requested(by: DataFrame, links: DataFrame, target: Column) -> DataFrame:
        """The request for each linked target, from requests ``by`` for the pages."""
        source = by.select(F.col("url").alias("page_url"), "depth", F.col("canton").alias("_canton"))
        handed = F.when(F.col("site") == "gate", F.col("_canton")).alias("canton")
        return (links.join(source, "page_url").groupBy(target.alias("url"))
                .agg(F.min(F.struct((F.col("depth") + 1).alias("depth"), "page_id", handed))
                     .alias("r"))
                .select("url", "r.depth", "r.canton",
                        F.lit(None).cast("string").alias("url_template")))

    depth = _cut(depths(first, results.select(F.col("page_url").alias("src"), F.col("url").alias("dst"))))
    source = depth.select(F.col("url").alias("page_url"), (F.col("depth") + 1).alias("depth"))
    above = (results.join(source, "page_url").join(depth, ["url", "depth"]).groupBy("url")
             .agg(F.min(F.struct("page_id", "page_url", "site")).alias("p"))
             .select("url", F.col("p.page_url").alias("top"), (F.col("p.site") == "gate").alias("handed")))
    above = _cut(above.union(first.select("url", "url", F.lit(True))))
    for _ in range(int(depth.agg(F.max("depth")).first()[0] or 0).bit_length()):
        further = above.select(F.col("url").alias("top"), F.col("top").alias("_top"),
                               F.col("handed").alias("_handed"))
        above = _cut(above.join(further, "top").select(
            "url", F.col("_top").alias("top"), (F.col("handed") & F.col("_handed")).alias("handed")))
    canton = first.select(F.col("url").alias("top"), "canton")
    reached = (depth.join(above, "url").join(canton, "top").join(templates, "url", "left")
               .select("url", "depth", F.when(F.col("handed"), F.col("canton")).alias("canton"),
                       "url_template"))
    key = F.substring_index("url", "?", 1)
    adverts = requested(reached, links.where("kind = 'detail'"), key)
    requests = (reached.withColumn("kind", F.lit("results"))
                .unionByName(adverts.withColumn("kind", F.lit("detail"))))
    return (pages.where(F.col("kind").isin("results", "detail"))
            .select("page_id", "kind", F.when(F.col("kind") == "results", F.col("url"))
                    .otherwise(key).alias("url"))
            .join(requests, ["kind", "url"], "left")
            .select("page_id", "depth", "canton", "url_template"))


STAGES = ("linked", "requested", "fetched", "extracted", "valid", "stored")


def advert_coverage(pages: DataFrame, raw: DataFrame, valid: DataFrame,
                    listings: DataFrame) -> DataFrame:
    """Every advert that result pages link to, with the first day of a link and
    the furthest of ``STAGES`` it reached. Adverts are URLs without their query.

    Each table marks its adverts with a stage, and one aggregate picks the
    furthest, so nothing is joined."""
    details = pages.where("kind = 'detail'").select(
        "url", F.when(F.col("status") == 200, 2).otherwise(1).alias("stage"))
    marks = details
    for table, stage in ((raw, 3), (valid, 4), (listings, 5)):
        marks = marks.union(table.select("url", F.lit(stage)))
    links = advert_links(result_pages(pages)).select("url", F.lit(0).alias("stage"), "fetch_date")
    rows = marks.withColumn("fetch_date", F.lit(None).cast("date")).unionByName(links)
    names = F.array(*[F.lit(s) for s in STAGES])
    return (rows.groupBy(F.substring_index("url", "?", 1).alias("advert"))
            .agg(F.min("fetch_date").alias("first_linked"), F.max("stage").alias("stage"))
            .where("first_linked IS NOT NULL")
            .select("advert", "first_linked", F.get(names, "stage").alias("stage")))


def last_status(pages: DataFrame) -> DataFrame:
    """``status`` (200 or 404) and ``fetched_at`` of the latest detail or price
    fetch of each advert; ``key`` is its URL without the query."""
    return (pages.where(F.col("kind").isin("detail", "price") & F.col("status").isin(200, 404))
            .groupBy(F.substring_index("url", "?", 1).alias("key"))
            .agg(F.max(F.struct("fetched_at", "page_id", "status")).alias("m"))
            .select("key", "m.status", "m.fetched_at"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The most recent successful fetch of each URL."""
    last = F.max(F.struct("fetched_at", "page_id", "kind", "fetch_date")).alias("m")
    return (pages.where(F.col("status") == 200).groupBy("url").agg(last)
            .select("url", "m.page_id", "m.kind", "m.fetch_date", "m.fetched_at"))


def plan_refetch(urls: DataFrame, pages: DataFrame, headers: DataFrame, as_of: str) -> DataFrame:
    """Requests for ``urls`` whose last fetch is no longer fresh at the end of
    ``as_of``, with the validators that let a server answer "not modified".

    A fetch is fresh for the smallest max-age of its Cache-Control header,
    unless that also says no-cache or no-store."""
    said = F.transform(F.split(F.lower("cache_control"), ","),
                       lambda d: F.regexp_replace(d, r"^\s+|\s+$", ""))
    ages = F.filter(F.transform(said, lambda d: F.regexp_extract(d, r"^max-age=([0-9]{1,9})\z", 1)
                                .try_cast("bigint")), lambda n: n.isNotNull())
    until = F.unix_micros(F.col("fetched_at").cast("timestamp")) + F.array_min(ages) * 1_000_000
    midnight = F.unix_micros(F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp"))
    fresh = (until > midnight) & ~F.arrays_overlap(said, F.array(F.lit("no-cache"), F.lit("no-store")))
    last = latest_pages(pages).select("url", "page_id", "fetched_at")
    return (urls.select("url").join(last, "url", "left").join(headers, "page_id", "left")
            .where(~F.coalesce(fresh, F.lit(False)))
            .select("url", F.col("etag").alias("if_none_match"),
                    F.col("last_modified").alias("if_modified_since")))
