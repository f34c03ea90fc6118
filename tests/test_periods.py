"""Listing checks against expected SQL; archive links against a brute-force parse of the pages."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest

from ledgerlake.plans import periods as jobs
from ledgerlake.plans.periods import refresh_periods
from ledgerlake.sources import listing
from ledgerlake.tables import path_exists
from tests.oracle import duckdb_rows

CASES = [
    (jobs.period_completeness, "period_completeness"),
    (jobs.period_any_file, "period_any_file"),
    (jobs.periods_to_load, "periods_to_load"),
    (jobs.conditional_quarter_refresh, "conditional_quarter_refresh"),
]


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self._href, self._text = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href") is not None:
            self._href, self._text = dict(attrs)["href"], []

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)

    def handle_endtag(self, tag):
        if tag == "a" and self._href is not None:
            self.found.append((self._href, "".join(self._text).strip()))
            self._href, self._text = None, None


def brute_force_links(pages, year, quarter=None):
    out = []
    for page_id, url, html in pages:
        p = _Anchors()
        p.feed(html)
        for href, text in p.found:
            if not href.endswith(".zip") or str(year) not in text:
                continue
            tokens = text.split()
            token = tokens[1] if len(tokens) >= 2 else None
            if quarter is not None and token != f"Q{quarter}":
                continue
            out.append((page_id, href, text, token, urljoin(url, href),
                        f"{year}_{token}.zip" if token is not None else None))
    return Counter(out)


@pytest.mark.parametrize("year,quarter", [(2023, None), (2014, None), (2012, 4), (2019, 3), (2021, 3)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_links_match_brute_force(spark, request, which, year, quarter):
    data_dir = request.getfixturevalue(which)
    _, pages = duckdb_rows(data_dir, "SELECT page_id, url, html FROM index_pages")
    got = Counter(tuple(r) for r in jobs.archive_links(spark, data_dir, year, quarter).collect())
    assert got == brute_force_links(pages, year, quarter)


def test_archive_links_edge_cases(spark):
    # made-up page: no-break spaces, relative, absolute and root hrefs, wrong year, lower-case quarter, nested markup
    html = ('<a href="files/2020q1.zip">2020&nbsp;Q1</a><a href="/a/2020q2.zip"><b>2020 Q2</b></a>'
            '<a href="https://x.test/2020q3.zip">2020 q3</a><a href="2020q4.zip">2021 Q4</a>'
            '<a href="n.html">2020 Q1 notes</a><a href="../up/2020Q4.zip">2020Q4</a><a>2020 Q1</a>')
    pages = spark.createDataFrame([(1, "https://h.test/d/index.html", html)], "page_id long, url string, html string")
    from ledgerlake.sources.index_pages import archive_links
    rows = {r.href: r for r in archive_links(pages, 2020).collect()}
    assert set(rows) == {"files/2020q1.zip", "/a/2020q2.zip", "https://x.test/2020q3.zip", "../up/2020Q4.zip"}
    assert rows["files/2020q1.zip"].url == "https://h.test/d/files/2020q1.zip"
    assert rows["/a/2020q2.zip"].url == "https://h.test/a/2020q2.zip" and rows["/a/2020q2.zip"].link_text == "2020 Q2"
    assert rows["../up/2020Q4.zip"].url == "https://h.test/up/2020Q4.zip"
    assert rows["../up/2020Q4.zip"].quarter_token is None and rows["../up/2020Q4.zip"].target_name is None
    assert [r.href for r in archive_links(pages, 2020, 3).collect()] == []
    assert [r.target_name for r in archive_links(pages, 2020, 1).collect()] == ["2020_Q1.zip"]


MEMBERS = {
    "num": ["adsh\ttag\tversion\tddate\tqtrs\tuom\tvalue", "{0}\tAssets\tv\t20200331\t0\tUSD\t10"],
    "pre": ["adsh\treport\tline\tstmt\ttag\tversion\tplabel", "{0}\t1\t1\tBS\tAssets\tv\tTotal"],
    "sub": ["adsh\tcik\tname\tfiled\tfy\tfp", "{0}\t7\tCo\t20200415\t2020\tQ1"],
    "tag": ["tag\tversion"],
}


def landed(spark, *periods):
    """A made-up listing of complete, unconverted periods (bucket, year, quarter), and its actions."""
    rows = [(b, f"raw/{y}/q{q}/{k}.txt", 1, None) for b, y, q in periods for k in MEMBERS]
    return listing.refresh_actions(spark.createDataFrame(rows, "bucket string, key string, size_bytes long, last_modified timestamp"))


def delivered(spark, *parts):
    """Made-up archive lines: (archive, filing, members)."""
    rows = [(a, f"{k}.txt", i, x.format(adsh)) for a, adsh, kinds in parts for k in kinds for i, x in enumerate(MEMBERS[k])]
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line string")


def refreshed(spark, actions, lines, folder):
    """Periods loaded by one refresh, and the filings then in the typed numbers and in the marts."""
    loaded = sorted(tuple(r) for r in refresh_periods(spark, actions, lines, folder).collect())
    if not path_exists(spark, f"{folder}/marts"):
        return loaded, [], []
    filings = lambda path: sorted((r.adsh, r.year, r.quarter) for r in spark.read.parquet(path).collect())
    return loaded, filings(f"{folder}/typed/typed/kind=num"), filings(f"{folder}/marts")


def test_refresh_takes_files_that_arrive_in_two_steps(spark, out_dir):
    arch = "b/archives/2020_Q1.zip"
    actions = landed(spark, ("b", 2020, 1))
    assert refreshed(spark, actions, delivered(spark, (arch, "A1", ["num"])), out_dir) == ([], [], [])
    whole = delivered(spark, (arch, "A1", MEMBERS))
    rows = [("A1", 2020, 1)]
    assert refreshed(spark, actions, whole, out_dir) == ([("b", 2020, 1)], rows, rows)
    assert refreshed(spark, actions, whole, out_dir) == ([], rows, rows)
    more = whole.union(spark.createDataFrame([(arch, "num.txt", 2, MEMBERS["num"][1].format("A1"))]))
    assert refreshed(spark, actions, more, out_dir) == ([("b", 2020, 1)], rows * 2, rows)


def test_refresh_keeps_buckets_apart(spark, out_dir):
    one, two, other = "b/archives/2020_Q1.zip", "c/archives/2020_Q1.zip", "b/archives/2020_Q2.zip"
    first = delivered(spark, (one, "A1", MEMBERS), (other, "A3", MEMBERS))
    actions = landed(spark, ("b", 2020, 1), ("b", 2020, 2))
    rows = [("A1", 2020, 1), ("A3", 2020, 2)]
    assert refreshed(spark, actions, first, out_dir) == ([("b", 2020, 1), ("b", 2020, 2)], rows, rows)
    both = first.union(delivered(spark, (two, "A2", MEMBERS)))
    actions = landed(spark, ("b", 2020, 1), ("b", 2020, 2), ("c", 2020, 1))
    rows = [("A1", 2020, 1), ("A2", 2020, 1), ("A3", 2020, 2)]
    assert refreshed(spark, actions, both, out_dir) == ([("c", 2020, 1)], rows, rows)
    assert refreshed(spark, actions, both, out_dir) == ([], rows, rows)


def test_archive_to_marts_equals_marts_of_typed_loads(spark, odd):
    from collections import Counter as C
    from pyspark.sql import functions as F
    from ledgerlake.operators import statements as st
    from ledgerlake.plans import ingest
    from ledgerlake.sources import raw_lines as rl
    got = C(tuple(r) for r in jobs.archive_to_marts(spark, odd).collect())
    lines = rl.complete_archive_lines(ingest.lines(spark, odd))
    typed = {k: rl.typed_load(lines, k).drop("archive", "line_no") for k in ("num", "sub", "pre")}
    want = C(tuple(r) for r in st.statement_mart(typed["num"], typed["sub"], typed["pre"], stmts=st.STATEMENTS)
             .select(*[F.col(c) for c in st.MART_OUTPUT]).collect())
    assert got == want and len(got) > 0
