"""Physical-plan shape: pushed filters, pruned columns, no windows in marts, Python only where needed."""

from __future__ import annotations

import re

from ledgerlake.operators import quality as q
from ledgerlake.operators import statements as st
from ledgerlake.sources.index_pages import archive_links
from ledgerlake.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, d):
    return [read_table(spark, d, t) for t in ("fs_num", "fs_sub", "fs_pre")]


def test_marts_have_no_window_and_prune_columns(spark, sf001):
    num, sub, pre = _tables(spark, sf001)
    plan = _plan(st.statement_mart(num, sub, pre, stmts=("BS",)))
    assert "Window" not in plan
    # columns the mart does not use are never read
    assert "segments" not in plan and "footnote" not in plan and "coreg" not in plan


def test_period_filter_reaches_the_scan(spark, sf001):
    num, _, pre = _tables(spark, sf001)
    plan = _plan(st.statement_facts(num, pre, stmts=("BS",), period=(2023, 4)))
    # both scans carry the period's label spellings as a pushed filter
    assert plan.count("In(source_file, [") >= 2 and re.search(r"stmt#\d+ = BS", plan)


def test_totals_are_aggregated_not_windowed(spark, sf001):
    num, _, pre = _tables(spark, sf001)
    plan = _plan(st.share_of_total(st.statement_facts(num, pre)))
    assert "Window" not in plan and "HashAggregate" in plan


def test_no_python_in_statement_and_quality_plans(spark, sf001):
    num, sub, pre = _tables(spark, sf001)
    for df in (st.statement_facts(num, pre, stmts=st.STATEMENTS), st.statement_mart(num, sub, pre),
               q.num_violations(num, sub), q.sub_violations(sub)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_python_only_for_url_resolution_in_links(spark, sf001):
    plan = _plan(archive_links(read_table(spark, sf001, "index_pages"), 2023))
    assert "ArrowEvalPython" in plan
