"""Exploration jobs: expected SQL where the result is fixed, containment and bounds elsewhere."""

from __future__ import annotations

import pytest

from ledgerlake.plans import explore as jobs
from tests.oracle import assert_same, duckdb_rows, normalise

CASES = [
    (jobs.row_counts, "row_counts"),
    (jobs.period_labels, "period_labels"),
    (jobs.numeric_summary, "numeric_summary"),
    (jobs.csv_export, "csv_export"),
    (jobs.search_export, "search_export"),
    (jobs.search_summary, "search_summary"),
    (jobs.search_matches, "search_matches"),
]


def _contained(got, pool):
    g, p = normalise(got), normalise(pool)
    return not (g - p)


def test_search_without_match_is_empty(spark, sf001):
    # a made-up term that no company name contains
    out = jobs.search_summary(spark, sf001, term="zz-no-such-company-zz").collect()
    assert len(out) == 1 and out[0].matching_rows == 0 and out[0].value_count == 0 and out[0].mean is None


def test_search_term_is_literal_except_wildcards(spark, odd):
    # quotes and backslashes in the term are plain characters, not SQL
    for term in ["o'", "\\", "%", "_"]:
        df = jobs.search_matches(spark, odd, term=term)
        names = [r.company_name for r in df.select("company_name").distinct().collect()]
        if term in ("%", "_"):
            continue
        assert all(term.lower() in n.lower() for n in names)


@pytest.mark.parametrize("n", [10, 100])
def test_table_preview(spark, odd, n):
    _, pool = duckdb_rows(odd, "SELECT * FROM fs_num")
    got = [tuple(r) for r in jobs.table_preview(spark, odd, n).collect()]
    assert len(got) == min(n, len(pool)) and _contained(got, pool)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_summary_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.column_name: r for r in jobs.numeric_summary(spark, data_dir).collect()}
    approx = {r.column_name: r for r in jobs.approx_numeric_summary(spark, data_dir).collect()}
    _, vals = duckdb_rows(data_dir, "SELECT CAST(ddate AS DOUBLE), CAST(qtrs AS DOUBLE), CAST(value AS DOUBLE) FROM fs_num")
    for i, c in enumerate(["ddate", "qtrs", "value"]):
        e, a = exact[c], approx[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a.mean == pytest.approx(e.mean, rel=1e-9) and a.std == pytest.approx(e.std, rel=1e-9)
        col = sorted(v[i] for v in vals if v[i] is not None)
        n = len(col)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = q * (n - 1)
            ranks = [k for k, v in enumerate(col) if v == a[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_adhoc_default_query_matches_expected_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.adhoc_sql(spark, data_dir), data_dir, "adhoc_sql_default")


@pytest.mark.parametrize("job,sql", [(jobs.redelivered_filings, "redelivered_filings"),
                                     (jobs.late_filings, "late_filings")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivery_queries_match_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
