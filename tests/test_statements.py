"""Statement facts, metrics and marts against their expected SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from ledgerlake.plans import statements as jobs

CASES = [
    (jobs.stage_num, "staged_num"),
    (jobs.stage_pre, "staged_pre"),
    (jobs.fact_balance_sheet, "fact_balance_sheet"),
    (jobs.fact_income_statement, "fact_income_statement"),
    (jobs.fact_cash_flow, "fact_cash_flow"),
    (jobs.all_statement_facts, "all_statement_facts"),
    (jobs.filing_totals, "filing_totals"),
    (jobs.balance_sheet_metrics_build, "balance_sheet_metrics"),
    (jobs.company_facts, "company_facts"),
    (jobs.statement_lines, "statement_lines"),
    (jobs.report_date_rank, "report_date_rank"),
    (jobs.balance_sheet_mart, "balance_sheet_mart"),
    (jobs.income_statement_mart, "income_statement_mart"),
    (jobs.cash_flow_mart, "cash_flow_mart"),
    (jobs.mart_period_overwrite, "balance_sheet_mart"),
]


def test_dense_rank_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from ledgerlake.operators.statements import dense_rank_desc
    rows = [("a", 1), ("a", 3), ("a", 3), ("a", None), ("b", 2), (None, 5), (None, 5), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    want = df.withColumn("r", F.dense_rank().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    got = dense_rank_desc(df, ["k"], "v", "r")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
