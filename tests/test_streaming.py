"""Streaming ingestion equals the batch jobs, in any batch sizes, and restarts add nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.plans import ingest, json_jobs
from ledgerlake.streaming import json_records, raw_ingest
from tests.oracle import assert_same, normalise


def _split_copy(spark, src, dest, parts):
    spark.read.parquet(src).repartition(parts).write.mode("overwrite").parquet(dest)


def test_raw_stream_matches_batch_in_small_batches_and_survives_restart(spark, odd, out_dir):
    src = f"{out_dir}/in"
    # rows arrive shuffled over several files, so headers land in arbitrary batches
    spark.read.parquet(f"{odd}/tsv_lines.parquet").orderBy(F.rand(7)).repartition(5).write.parquet(src)
    table, ckpt = f"{out_dir}/raw", f"{out_dir}/ckpt"
    raw_ingest.start_raw_ingest(spark, src, table, ckpt, files_per_batch=2).awaitTermination()
    first = Counter(normalise([tuple(r) for r in raw_ingest.read_raw_table(spark, table).collect()]))
    raw_ingest.start_raw_ingest(spark, src, table, ckpt, files_per_batch=2).awaitTermination()
    again = Counter(normalise([tuple(r) for r in raw_ingest.read_raw_table(spark, table).collect()]))
    assert first == again
    batch = Counter(normalise([tuple(r) for r in ingest.quarter_raw_ingest(spark, odd).collect()]))
    assert first == batch


def test_raw_stream_job_matches_expected_sql(spark, sf001):
    assert_same(raw_ingest.streaming_raw_ingest(spark, sf001), sf001, "quarter_raw_ingest")


def test_json_stream_matches_batch_and_survives_restart(spark, odd, out_dir):
    src = f"{out_dir}/in"
    _split_copy(spark, f"{odd}/json_files.parquet", src, 4)
    folder = f"{out_dir}/stream"
    json_records.start_json_record_load(spark, src, folder, files_per_batch=1).awaitTermination()
    json_records.start_json_record_load(spark, src, folder, files_per_batch=1).awaitTermination()
    got = normalise([tuple(r) for r in json_records.read_records(spark, folder).collect()], (3,))
    want = normalise([tuple(r) for r in json_jobs.json_record_load(spark, odd).collect()], (3,))
    assert got == want
    quarantined = {r.path for r in json_records.read_quarantine(spark, folder).collect()}
    assert quarantined == {r.path for r in json_jobs.malformed_json_files(spark, odd).collect()}


def test_streams_read_tables_stored_as_folders(spark, sf0001, out_dir):
    for name in ("tsv_lines", "json_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    assert raw_ingest.streaming_raw_ingest(spark, out_dir).count() == raw_ingest.streaming_raw_ingest(spark, sf0001).count() > 0
    assert (json_records.streaming_json_record_load(spark, out_dir).count()
            == json_records.streaming_json_record_load(spark, sf0001).count() > 0)
