"""A second run into the same folder gives what a run into a new one gives, whatever the first one left there."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlake.plans import concepts, ingest, quality, statements, store

JOBS = [statements.fact_balance_sheet, statements.balance_sheet_mart, quality.quality_suite_run, quality.quarantine_num,
        ingest.quarter_raw_ingest, ingest.archive_to_typed_tables, concepts.latest_delivery_store, store.consolidated_store]


@pytest.fixture(scope="session")
def few_rows(spark, sf0001, tmp_path_factory):
    """Tables of one period without broken rows of any kind, and archive lines of one archive."""
    folder = str(tmp_path_factory.mktemp("few"))
    for table, keep in (("fs_num", "adsh is not null and value > 0"), ("fs_sub", "true"), ("fs_pre", "stmt = 'BS'"), ("fs_tag", "custom = 0")):
        spark.read.parquet(f"{sf0001}/{table}.parquet").where(f"source_file = '2023q4' and {keep}").limit(40).write.parquet(f"{folder}/{table}.parquet")
    lines = spark.read.parquet(f"{sf0001}/tsv_lines.parquet")
    lines.where(lines.archive == lines.agg({"archive": "min"}).first()[0]).write.parquet(f"{folder}/tsv_lines.parquet")
    spark.read.parquet(f"{sf0001}/json_files.parquet").limit(2).write.parquet(f"{folder}/json_files.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_second_run_equals_a_fresh_one(spark, odd, few_rows, out_dir, job):
    rows = lambda df: Counter(str(r) for r in df.collect())
    job(spark, odd, output_dir=f"{out_dir}/again")
    assert rows(job(spark, few_rows, output_dir=f"{out_dir}/again")) == rows(job(spark, few_rows, output_dir=f"{out_dir}/fresh"))
