"""Python steps hold a small part of their rows at a time, and give the same results."""

import tracemalloc
from urllib.parse import urljoin

import numpy as np
import pandas as pd
import pyarrow as pa

from rentlens.functions.html import tidy, tidy_batches
from rentlens.functions.urls import _urljoin_all_udf
from rentlens.streaming.jobs import PriceLog

PAGES = 4000


def _peak(step):
    """What ``step`` returns, and the most bytes of Python objects it held."""
    tracemalloc.start()
    try:
        return step(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pages_are_tidied_few_at_a_time():
    page = "<p>Zimmer" + "<br>" * 500
    batch = pd.DataFrame({"html": [page] * (PAGES - 1) + [None], "page_id": range(PAGES)})
    xml = tidy(page)

    def read():
        ids, last = [], None
        for part in tidy_batches([batch], "html", "xml"):
            ids += part["page_id"].tolist()
            last = part["xml"].iloc[-1]
            assert part["xml"].iloc[0] == xml
        return ids, last

    found, peak = _peak(read)
    assert found == (list(range(PAGES)), None)
    assert peak < len(page) * PAGES / 2


def test_links_are_resolved_few_pages_at_a_time():
    page, links = "https://a.example/list/1", [f"../flat/{n}?" + "q" * 80 for n in range(20)]
    pages, hrefs = pa.array([page] * PAGES), pa.array([links] * (PAGES - 1) + [None])
    found, peak = _peak(lambda: _urljoin_all_udf.func(pages, hrefs))
    assert found.to_pylist() == [[urljoin(page, h) for h in links]] * (PAGES - 1) + [None]
    assert peak < hrefs.nbytes / 2


class _Urls(dict):
    """The part of a state map that the price log uses."""

    getValue = dict.get
    updateValue = dict.__setitem__


def test_price_stream_keeps_a_busy_advert_as_plain_numbers():
    rows, at_once = 200_000, 10_000
    log = PriceLog()
    log.urls = _Urls()

    def frames():
        # The latest rows come first; the price changes at every hundredth.
        for start in range(rows - at_once, -1, -at_once):
            seq = np.arange(start, start + at_once)
            yield pd.DataFrame({"url": "https://a.example/1", "seq": seq, "day": seq // 1000,
                                "price_int": 1000 + seq // 100, "valid": True, "has_seed": True,
                                "seed_day": 0, "seed_price": 1000})

    found, peak = _peak(lambda: pd.concat(log.handleInputRows((0,), frames(), None)))
    assert found["seq"].tolist() == list(range(100, rows, 100))
    assert set(found["outcome"]) == {"change"}
    assert log.urls == {("https://a.example/1",): (199, rows - 100, 2999, rows - 1)}
    assert peak < 100 * rows
