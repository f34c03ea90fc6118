"""Golden test on a small hand-built example whose results follow from the definitions."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerlake.plans import explore, quality, statements
from ledgerlake.schemas import NUM_SCHEMA, PRE_SCHEMA, SUB_SCHEMA, TAG_SCHEMA

LABEL = "2023q4"


def _rows(schema, values):
    names = schema.fieldNames()
    out = []
    for v in values:
        row = {n: None for n in names}
        row.update(v)
        row["source_file"] = LABEL
        out.append(tuple(row[n] for n in names))
    return out


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    # made-up filings: two companies and one orphan filing A9
    d = str(tmp_path_factory.mktemp("example"))
    sub = [dict(adsh="A1", cik=1, name="Pineapple Example Inc", filed=20231103, fy=2023, fp="FY"),
           dict(adsh="A2", cik=2, name="O'Example Corp", filed=20231110, fy=2023, fp="Q3")]
    n = lambda a, t, dd, q, v, seg=None: dict(adsh=a, tag=t, version="v1", ddate=dd, qtrs=q, uom="USD", segments=seg,
                                              value=None if v is None else Decimal(v))
    num = [n("A1", "Assets", 20230930, 0, 100), n("A1", "Assets", 20230930, 0, 40, "Seg=X"),
           n("A1", "Assets", 20220930, 0, 61), n("A1", "Goodwill", 20230930, 0, None),
           n("A1", "NetIncome", 20230930, 4, 30), n("A2", "Assets", 20230930, 0, 5),
           n("A2", "Equity", 20230930, 0, -5), n("A9", "Assets", 2023093, 0, 7)]
    p = lambda a, r, ln, s, t, ver, lab: dict(adsh=a, report=r, line=ln, stmt=s, tag=t, version=ver, plabel=lab,
                                              inpth=0, rfile="H", negating=0)
    pre = [p("A1", 1, 1, "BS", "Assets", "v1", "Total assets"), p("A1", 1, 2, "BS", "Goodwill", "v2", "Goodwill"),
           p("A1", 2, 1, "IS", "NetIncome", "v1", "Net income"), p("A1", 3, 1, "CF", "NetIncome", "v1", "Net income"),
           p("A1", 3, 1, "CF", "NetIncome", "v1", "Net income"), p("A2", 1, 1, "BS", "Assets", "v1", "Total assets"),
           p("A2", 1, 2, "BS", "Equity", "v1", "Equity"), p("A9", 1, 1, "BS", "Assets", "v1", "Total assets")]
    for name, schema, values in (("fs_sub", SUB_SCHEMA, sub), ("fs_num", NUM_SCHEMA, num),
                                 ("fs_pre", PRE_SCHEMA, pre), ("fs_tag", TAG_SCHEMA, [])):
        spark.createDataFrame(_rows(schema, values), schema).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def test_fact_defaults_missing_value_and_ignores_version(spark, example_dir):
    rows = statements.fact_balance_sheet(spark, example_dir).collect()
    assert len(rows) == 7
    assert [float(r.value) for r in rows if r.tag == "Goodwill"] == [-1.0]


def test_share_of_total(spark, example_dir):
    rows = statements.balance_sheet_metrics_build(spark, example_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.adsh, []).append(r)
    assert float(by["A1"][0].total_value) == 200
    assert sorted(r.percentage_of_total for r in by["A1"]) == [-0.5, 20.0, 30.5, 50.0]
    assert float(by["A2"][0].total_value) == 0 and all(r.percentage_of_total is None for r in by["A2"])
    assert [r.percentage_of_total for r in by["A9"]] == [100.0]


def test_marts(spark, example_dir):
    bs = sorted((r.adsh, r.tag, r.report_date, None if r.total_value is None else float(r.total_value))
                for r in statements.balance_sheet_mart(spark, example_dir).collect())
    assert bs == [("A1", "Assets", 20220930, 61.0), ("A1", "Assets", 20230930, 140.0),
                  ("A1", "Goodwill", 20230930, None), ("A2", "Assets", 20230930, 5.0), ("A2", "Equity", 20230930, -5.0)]
    assert [float(r.total_value) for r in statements.income_statement_mart(spark, example_dir).collect()] == [30.0]
    assert [float(r.total_value) for r in statements.cash_flow_mart(spark, example_dir).collect()] == [60.0]


def test_search_and_checks(spark, example_dir):
    hits = explore.company_search(spark, example_dir, term="APPLE").collect()
    assert len(hits) == 4 and {r.adsh for r in hits} == {"A1"}
    assert [r.adsh for r in quality.num_date_width(spark, example_dir).collect()] == ["A9"]
    assert [r.adsh for r in quality.num_orphan_rows(spark, example_dir).collect()] == ["A9"]
    assert [tuple(r) for r in quality.pre_duplicate_keys(spark, example_dir).collect()] == [("A1", 3, 1, 2)]
    quotes = explore.search_matches(spark, example_dir, term="o'ex").collect()
    assert {r.adsh for r in quotes} == {"A2"}


def test_match_version_option(spark, example_dir):
    from ledgerlake.operators import statements as st
    num = spark.read.parquet(f"{example_dir}/fs_num.parquet")
    pre = spark.read.parquet(f"{example_dir}/fs_pre.parquet")
    sub = spark.read.parquet(f"{example_dir}/fs_sub.parquet")
    assert st.statement_facts(num, pre, match_version=True).count() == 6
    tags = {r.tag for r in st.statement_mart(num, sub, pre, match_version=True).collect()}
    assert tags == {"Assets", "Equity"}
