"""Index and detail pages: anchors, paging, ranks, credits and years.

Every page here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from cadenza.operators import fetch

BASE = "https://c.test"
TS = dt.datetime(2026, 1, 1)


def responses(spark, rows):
    """rows: (url, status, html or bytes or None, fetched_at offset seconds)."""
    data = []
    for url, status, body, sec in rows:
        if isinstance(body, str):
            body = body.encode("utf-8")
        data.append((url, status, bytearray(body) if body is not None else None, TS + dt.timedelta(seconds=sec)))
    return spark.createDataFrame(data, "url string, status int, body binary, fetched_at timestamp_ntz")


def catalogs(spark):
    return spark.createDataFrame([("cl-1", BASE, "Test Site")], "catalog_id string, base_url string, site_name string")


def page(*anchors):
    return "<html><body><table><tr><td>" + "".join(anchors) + "</td></tr></table></body></html>"


def _pages(spark, pages):
    """pages: list of entries per page (list of slugs), 'E404', 'E500', 'DOWN' or None (not landed)."""
    rows = []
    for n, content in enumerate(pages, start=1):
        url = f"{BASE}/compositions/index{'' if n == 1 else n}.htm"
        if content is None:
            continue
        if content == "DOWN":
            rows.append((url, None, None, n))
        elif isinstance(content, str):
            rows.append((url, int(content[1:]), "<html>error</html>", n))
        else:
            rows.append((url, 200, page(*[f'<a href="../compositions-0/{s}.htm">{s.upper()}</a>' for s in content]), n))
    return fetch.latest_responses(responses(spark, rows))


def credit_page(cells, prose="", year_text=""):
    tds = "".join(f"<td>{c}</td>" for c in cells)
    return (
        "<html><body><table class=frame><tr><td><table class=nav><tr><td>Home</td><td>Music</td></tr></table>"
        f"<p>{year_text}</p><table class=origin><tr>{tds}</tr></table><p>{prose}</p></td></tr></table></body></html>"
    )


X80, X81 = "x" * 80, "y" * 81


def test_latest_fetch_and_decoding(spark):
    url = f"{BASE}/compositions-0/a.htm"
    latin = "Café (1931)".encode("iso-8859-1")
    rows = [
        (url, 503, b"", 0),
        (url, 200, latin, 1),
        (f"{BASE}/x", 200, "<p>Café</p>", 0),
        (f"{BASE}/tie", 500, b"b", 0),
        (f"{BASE}/tie", 200, b"z", 0),
        (f"{BASE}/tie", 200, b"a", 0),
        (f"{BASE}/down", None, None, 0),
        (f"{BASE}/gone", 410, b"gone", 0),
    ]
    got = {r.url: r for r in fetch.latest_responses(responses(spark, rows)).collect()}
    assert got[url].html == "Café (1931)" and got[url].n_fetches == 2 and got[url].outcome == "ok"
    assert got[f"{BASE}/x"].html == "<p>Café</p>"
    assert got[f"{BASE}/tie"].html == "a" and got[f"{BASE}/tie"].n_fetches == 3
    assert got[f"{BASE}/down"].outcome == "transport_error" and got[f"{BASE}/down"].html is None
    assert got[f"{BASE}/gone"].outcome == "http_error" and got[f"{BASE}/gone"].html is None
