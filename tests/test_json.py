"""JSON loads, chunks, bundles and section views."""

from __future__ import annotations

import glob
import gzip
import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import json_jobs as jobs
from ledgerlake.sources import json_files as jf
from tests.oracle import duckdb_rows

CASES = [
    (jobs.json_record_load, "json_record_load", (3,)),
    (jobs.json_document_load, "json_document_load", (5,)),
    (jobs.malformed_json_files, "malformed_json_files", ()),
    (jobs.json_combined_view, "json_combined_view", (3,)),
    (jobs.json_record_chunks, "json_record_chunks", (6,)),
    (jobs.json_chunk_ingest, "json_chunk_ingest", (6,)),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, body string")


def test_nan_and_malformed_bodies(spark):
    # made-up files: bare NaN, the text "NaN" inside strings, a cut-off upload, trailing garbage
    rows = [
        ("b/json/2020q1/run0/num_0.json.gz", '[{"a": NaN, "b": "NaN", "c": "x NaN, y"}, {"d": 1234.0}]'),
        ("b/json/2020q1/run0/pre_sub_1.json.gz", "[]"),
        ("b/json/2020q1/run0/tag_2.json.gz", '[{"a": 1}, {"b": '),
        ("b/json/2020q1/run0/tag_3.json.gz", '[1] tail'),
        ("b/bundles/2020q1/bundle_0.json", '{"num": [{"v": NaN}], "pre": [], "sub": 5}'),
        ("b/bundles/2020q1/bundle_1.json", '[1, 2]'),
    ]
    files = _files(spark, rows)
    recs = {(r.path, r.element_index): r for r in jf.records(files).collect()}
    first = recs[("b/json/2020q1/run0/num_0.json.gz", 0)]
    assert json.loads(first.record) == {"a": None, "b": "NaN", "c": "x NaN, y"}
    assert first.kind == "num"
    assert json.loads(recs[("b/json/2020q1/run0/num_0.json.gz", 1)].record) == {"d": 1234}
    assert len(recs) == 2
    bad = {r.path for r in jf.malformed_files(files).collect()}
    assert bad == {"b/json/2020q1/run0/tag_2.json.gz", "b/json/2020q1/run0/tag_3.json.gz"}
    docs = jf.documents(files).collect()
    assert len(docs) == 1 and (docs[0].n_num, docs[0].n_pre, docs[0].n_sub, docs[0].n_tag) == (1, 0, None, None)
    assert json.loads(docs[0].doc)["num"] == [{"v": None}]
    assert file_kind_of(spark, "x/json/p/pre_sub_1.json.gz") == "pre_sub"


def file_kind_of(spark, path):
    return spark.createDataFrame([(path,)], "p string").select(jf.file_kind(F.col("p"))).first()[0]


def test_combined_view_triples_records(spark, sf001):
    assert jobs.json_combined_view(spark, sf001).count() == 3 * jobs.json_record_load(spark, sf001).count()
    assert spark.table("JSON_FV").count() == 3 * spark.table("JSON_BS").count()


@pytest.mark.parametrize("n", [7, 1000])
def test_bundle_laws(spark, odd, n):
    out = jobs.json_bundle_ingest(spark, odd, n=n).collect()
    _, want = duckdb_rows(odd, """
        WITH t AS (
          SELECT 'num' AS kind, source_file FROM fs_num UNION ALL SELECT 'pre', source_file FROM fs_pre
          UNION ALL SELECT 'sub', source_file FROM fs_sub UNION ALL SELECT 'tag', source_file FROM fs_tag)
        SELECT CAST(substr(source_file, 1, 4) AS INTEGER), CAST(right(source_file, 1) AS INTEGER), kind, COUNT(*)
        FROM t WHERE regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') GROUP BY ALL""")
    counts = {}
    for y, q, k, c in want:
        counts.setdefault((y, q), {})[k] = c
    got = {}
    for r in out:
        got.setdefault((r.year, r.quarter), []).append(r)
    assert set(got) == set(counts)
    for period, docs in got.items():
        largest = max(counts[period].values())
        assert sorted(d.bundle_no for d in docs) == list(range(max(1, math.ceil(largest / n))))
        for k in ("num", "pre", "sub", "tag"):
            assert sum(d[f"n_{k}"] for d in docs) == counts[period].get(k, 0)
            assert all(d[f"n_{k}"] <= n for d in docs)


def archive_lines(spark, path, *archives):
    """Made-up number files: (archive, its values)."""
    rows = [(a, "num.txt", i, x) for a, values in archives for i, x in enumerate(["value", *values])]
    spark.createDataFrame(rows, "archive string, member string, line_no long, line string").write.mode("overwrite").parquet(f"{path}/tsv_lines.parquet")


def test_later_archives_leave_stored_records_alone(spark, out_dir):
    data, out = f"{out_dir}/data", f"{out_dir}/out"
    found = lambda: sorted((r.archive, r.line_no, json.loads(r.record)["value"]) for r in jobs.json_chunk_ingest(spark, data, out, n=2).collect())
    b = ("b/archives/2020_Q1.zip", ["1", "2", "2"])
    archive_lines(spark, data, b)
    first = [(b[0], i, v) for i, v in enumerate(b[1], 1) for _ in range(3)]
    assert found() == first
    archive_lines(spark, data, ("a/archives/2020_Q1.zip", ["9"]), b, ("a/archives/2020_Q2.zip", ["7"]))
    assert found() == [("a/archives/2020_Q2.zip", 1, "7")] * 3 + first


def test_folders_grow_with_periods_only(spark, odd, out_dir):
    chunks = jobs.json_record_chunks(spark, odd, n=5, output_dir=out_dir).collect()
    folders = glob.glob(f"{out_dir}/json/year=*/quarter=*")
    assert len(folders) == len({(r.year, r.quarter) for r in chunks}) and not glob.glob(f"{out_dir}/json/year=*/quarter=*/*/")
    files = glob.glob(f"{out_dir}/json/year=*/quarter=*/*.gz")
    assert len(files) == len(chunks) and all(len(json.loads(gzip.open(f).read())) <= 5 for f in files[:20])


def test_route_by_stmt_option(spark):
    # made-up records: two presentation lines and one number without a statement
    recs = spark.createDataFrame([("p", 0, "pre", '{"stmt": "BS"}'), ("p", 1, "pre", '{"stmt": "CF"}'),
                                  ("n", 0, "num", '{"value": 1}')],
                                 "path string, element_index int, kind string, record string")
    views = jf.section_views(recs, route_by_stmt=True)
    assert {k: v.count() for k, v in views.items()} == {"Balance Sheet": 1, "Cash Flow": 1, "Income Statement": 0}
    assert sorted(r.section_type for r in jf.combined_view(recs, route_by_stmt=True).collect()) == [
        "Balance Sheet", "Cash Flow"]
    assert jf.combined_view(recs).count() == 9


@pytest.mark.parametrize("n_records,chunks", [(0, 0), (200, 1), (201, 2), (450, 3)])
def test_chunk_boundaries(spark, n_records, chunks):
    # made-up numbered records of one kind and period
    rows = [(2020, 1, "num", i, f"b/archives/2020_Q1.zip", i + 1, json.dumps({"i": str(i), "x": None}))
            for i in range(n_records)]
    df = spark.createDataFrame(rows, "year int, quarter int, kind string, record_no long, archive string, "
                                     "line_no long, record string")
    out = sorted(jobs.chunk_records(df).collect(), key=lambda r: r.chunk_no)
    assert len(out) == chunks
    assert [r.n_records for r in out] == [min(200, n_records - 200 * c) for c in range(chunks)]
    if out:
        first = json.loads(out[0].body)
        assert first[0] == {"i": "0", "x": None} and out[-1].name == f"num_{chunks - 1}.json.gz"


def test_jobs_on_empty_inputs(spark, out_dir):
    from ledgerlake.schemas import KIND_SCHEMAS, TABLE_OF_KIND
    empty = f"{out_dir}/empty"
    spark.createDataFrame([], "archive string, member string, line_no long, line string") \
         .write.parquet(f"{empty}/tsv_lines.parquet")
    for kind, table in TABLE_OF_KIND.items():
        spark.createDataFrame([], KIND_SCHEMAS[kind]).write.parquet(f"{empty}/{table}.parquet")
    assert jobs.json_chunk_ingest(spark, empty).count() == 0
    assert jobs.json_bundle_ingest(spark, empty).count() == 0


def test_staged_files_hold_few_documents(spark, out_dir):
    documents = spark.range(50).coalesce(1).selectExpr("2020 AS year", "1 AS quarter", "id AS bundle_no", "to_json(named_struct('n', id)) AS body")
    assert jobs.write_documents(documents, out_dir).orderBy("bundle_no").collect() == documents.collect()
    files = spark.read.parquet(f"{out_dir}/staged").groupBy("_metadata.file_path").count()
    assert sum(r["count"] for r in files.collect()) == 50 and files.where(f"count > {jobs.STAGED_DOCUMENTS}").isEmpty()
