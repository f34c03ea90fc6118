"""Quality checks against their expected SQL, and the suite report against the checks."""

from __future__ import annotations

import pytest

from ledgerlake.operators import quality as q
from ledgerlake.plans import quality as jobs

CASES = [
    (jobs.dq_num_violations, "dq_num_violations"),
    (jobs.dq_sub_violations, "dq_sub_violations"),
    (jobs.dq_pre_violations, "dq_pre_violations"),
    (jobs.dq_tag_violations, "dq_tag_violations"),
    (jobs.dq_fact_violations, "dq_fact_violations"),
    (jobs.num_orphan_rows, "num_orphan_rows"),
    (jobs.num_date_width, "num_date_width"),
    (jobs.pre_duplicate_keys, "pre_duplicate_keys"),
    (jobs.sub_duplicate_adsh, "sub_duplicate_adsh"),
    (jobs.quarantine_num, "quarantine_num"),
    (jobs.statement_marts_build, "statement_marts"),
]


def test_catalogue_has_71_checks():
    assert len(q.ALL_CHECKS) == 71
    per_table = {}
    for c in q.ALL_CHECKS:
        key = "fact" if c.table.startswith("fact_") else c.table
        per_table[key] = per_table.get(key, 0) + 1
    assert per_table == {"num": 8, "tag": 17, "sub": 29, "pre": 9, "fact": 8}


def test_suite_report_counts_each_check(spark, odd):
    rows = jobs.quality_suite_run(spark, odd).collect()
    assert len(rows) == 71
    report = {(r.table_name, r.check_name): r for r in rows}
    # six hand-written checks repeat a declared one (num adsh; tag tag, version, crdr, datatype, iord)
    assert len(report) == 65
    viol = jobs.dq_num_violations(spark, odd).groupBy("rule").count().collect()
    by_rule = {r["rule"]: r["count"] for r in viol}
    assert report[("num", "range:qtrs")].failures == by_rule.get("qtrs_min", 0)
    assert report[("num", "foreign_key:adsh")].failures == by_rule.get("adsh_in_sub", 0)
    dup = jobs.pre_duplicate_keys(spark, odd).count()
    assert report[("pre", "composite_key:adsh,report,line")].failures == dup
    sub_rules = {r["rule"]: r["count"] for r in jobs.dq_sub_violations(spark, odd).groupBy("rule").count().collect()}
    for c in q.SUB_CHECKS:
        assert report[("sub", c.check_name)].failures == sub_rules.get(c.rule, 0), c
    for r in rows:
        assert r.status == ("pass" if r.failures == 0 else "fail")
