"""Concept histories, restatements, printed statements and the stores built from the latest deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.concepts import latest_rows, mark_superseded
from ledgerlake.plans import concepts as jobs


def test_quarter_reload_replaces_and_leaves_others(spark, sf0001, out_dir):
    counts = lambda df: {(r.table_name, r.column_name): (r.n_rows, r.n_filled, r.n_distinct) for r in df.collect()}
    first = counts(jobs.typed_quarter_load(spark, sf0001, 2023, 4, out_dir))
    assert first["num", "source_file"][0] > 0
    empty = counts(jobs.typed_quarter_load(spark, sf0001, 1999, 1, out_dir))
    assert empty.keys() == first.keys() and set(empty.values()) == {(0, 0, 0)}
    assert counts(jobs.typed_quarter_load(spark, sf0001, 2023, 4, out_dir)) == first
    assert spark.read.parquet(f"{out_dir}/num/year=2023").count() == first["num", "source_file"][0]


def test_rows_of_one_filing_stay_in_several_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = spark.range(2000).selectExpr("'a' AS adsh", "id % 1000 AS value", "if(id % 10 < 3, '2020q1', '2020_2') AS source_file")
        marked = mark_superseded(rows.groupBy("adsh", "source_file").count(), ["adsh"])
        kept = latest_rows(rows, ["adsh"], marked).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(r.value for r in kept) == [v for v in range(1000) if v % 10 >= 3]
    assert len({r.task for r in kept}) > 1
