"""Raw-line ingest against expected SQL, plus load-behaviour checks on built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import ingest as jobs
from ledgerlake.sources import raw_lines as rl

CASES = [
    (jobs.quarter_raw_ingest, "quarter_raw_ingest"),
    (jobs.typed_num_load, "typed_num_load"),
    (jobs.typed_sub_load, "typed_sub_load"),
    (jobs.typed_pre_load, "typed_pre_load"),
    (jobs.typed_tag_load, "typed_tag_load"),
    (jobs.header_conformance, "header_conformance"),
    (jobs.cast_failures, "cast_failures"),
    (jobs.ragged_rows, "ragged_rows"),
    (jobs.archive_members, "archive_members"),
    (jobs.archive_to_typed_tables, "archive_load_report"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line string")


def test_binding_and_typing_edge_cases(spark):
    # made-up archive lines covering the three num layouts and damaged numbers
    rows = [
        ("b/archives/2020_Q1.zip", "num.txt", 0, "adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue\tfootnote\r"),
        ("b/archives/2020_Q1.zip", "num.txt", 1, "A1\tT\tv\t\t20200331\t1e0\tUSD\t1e3\t\r"),
        ("b/archives/2020_Q1.zip", "num.txt", 2, "A2\tT\tv\tC\t2020.5\tNaN\tUSD\tNaN\textra\tmore\r"),
        ("b/archives/2020_Q1.zip", "num.txt", 3, "A3\tT\r"),
        ("b/archives/2020_Q1.zip", "num.txt", 4, ""),
        ("c/archives/2021_Q2.zip", "num.txt", 0, "adsh\ttag\tversion\tddate\tqtrs\tuom\tvalue\tfootnote\tcoreg"),
        ("c/archives/2021_Q2.zip", "num.txt", 1, 'A4\t"T\tv\t 12\t-0\tUSD\t1.5\t\tX'),
        ("c/archives/2021_Q2.zip", "sub.txt", 0, "adsh\tcik\tzipba\tfye\tcountryba\tname\tname"),
        ("c/archives/2021_Q2.zip", "sub.txt", 1, "A4\t1.0\t00123\t0930\tNA\tFirst\tSecond"),
    ]
    lines = _lines(spark, rows)
    num = {r.adsh: r for r in rl.typed_load(lines, "num").collect()}
    assert set(num) == {"A1", "A2", "A3", "A4"}
    assert num["A1"].qtrs == 1 and float(num["A1"].value) == 1000.0 and num["A1"].coreg is None
    assert num["A1"].segments is None and num["A1"].source_file == "2020q1"
    assert num["A2"].ddate is None and num["A2"].qtrs is None and num["A2"].value is None
    assert num["A2"].footnote == "extra" and num["A2"].coreg == "C"
    assert num["A3"].version is None and num["A3"].value is None
    assert num["A4"].tag == '"T' and num["A4"].ddate == 12 and num["A4"].qtrs == 0
    assert float(num["A4"].value) == 1.5 and num["A4"].coreg == "X"
    sub = rl.typed_load(lines, "sub").collect()[0]
    assert (sub.cik, sub.zipba, sub.fye, sub.countryba, sub.name) == (1, "00123", 930, "NA", "First")
    fails = {(r.line_no, r.column_name): r.raw_value for r in rl.cast_failures(lines).collect()}
    assert fails == {(2, "ddate"): "2020.5", (2, "qtrs"): "NaN", (2, "value"): "NaN"}
    ragged = {(r.archive[0], r.line_no) for r in rl.ragged_rows(lines).collect()}
    assert ragged == {("b", 2), ("b", 3)}


def test_incomplete_archive_is_refused(spark):
    rows = [("b/archives/2020_Q1.zip", m, 0, "adsh") for m in ("num.txt", "pre.txt", "sub.txt")]
    members = rl.archive_members(_lines(spark, rows))
    with pytest.raises(rl.IncompleteArchiveError, match="tag.txt"):
        rl.require_complete(members)
    assert rl.complete_archive_lines(_lines(spark, rows)).count() == 0


def test_typed_tables_skip_incomplete_and_reload_in_place(spark, odd, out_dir):
    lines = jobs.lines(spark, odd)
    folder = f"{out_dir}/typed"
    paths = jobs.write_typed_tables(spark, lines, folder)
    first = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    jobs.write_typed_tables(spark, lines, folder)
    again = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    assert first == again
    complete = rl.archive_members(lines).where("complete").count()
    expected = rl.typed_load(rl.complete_archive_lines(lines), "num").count()
    assert first["num"] == expected and complete > 0
    written = spark.read.parquet(paths["num"]).where(F.col("source_file").isNull()).count()
    assert written == 0


def test_load_archive_refuses_incomplete_and_loads_complete(spark, sf001, out_dir):
    members = {r.archive: r for r in rl.archive_members(jobs.lines(spark, sf001)).collect()}
    bad = next(a for a, r in members.items() if not r.complete)
    good = next(a for a, r in members.items() if r.complete)
    with pytest.raises(rl.IncompleteArchiveError, match=members[bad].missing[0]):
        jobs.load_archive(spark, sf001, bad, out_dir)
    paths = jobs.load_archive(spark, sf001, good, out_dir)
    assert jobs.read_typed_table(spark, paths["num"], "num").count() == \
        rl.typed_load(jobs.lines(spark, sf001).where(F.col("archive") == good), "num").count()
