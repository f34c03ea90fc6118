"""ZIP unpacking, TSV file loads, the Parquet store and ad-hoc SQL."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import casting, json_text
from ledgerlake.plans import explore
from ledgerlake.sources import archives, index_pages, tsv_files
from ledgerlake.sources.raw_lines import typed_load
from tests.oracle import duckdb_rows


def _write_archives(lines_rows, root):
    """Pack archive lines back into ZIP files (one file per archive, one member per name)."""
    members = {}
    for archive, member, line_no, line in lines_rows:
        members.setdefault(archive, {}).setdefault(member, {})[line_no] = line
    for archive, mem in members.items():
        path = os.path.join(root, archive)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with zipfile.ZipFile(path, "w") as zf:
            for name, lines in mem.items():
                zf.writestr(name, "\n".join(lines[i] for i in sorted(lines)))


def test_zip_round_trip_equals_archive_lines(spark, odd, out_dir):
    _, rows = duckdb_rows(odd, "SELECT archive, member, line_no, line FROM tsv_lines")
    _write_archives(rows, out_dir)
    got = [tuple(r) for r in archives.unpack_archives(spark, out_dir).collect()]
    assert Counter(got) == Counter(rows)


def test_zip_with_invalid_utf8_and_crlf(spark, out_dir):
    # made-up archive with a damaged byte and Windows line ends
    path = os.path.join(out_dir, "b", "archives", "2020_Q1.zip")
    os.makedirs(os.path.dirname(path))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("num.txt", b"adsh\ttag\r\nA\xff1\tT\r\n")
        zf.writestr("readme.htm", b"<p>x</p>")
    got = {(r.member, r.line_no): r.line for r in archives.unpack_archives(spark, out_dir).collect()}
    assert got[("num.txt", 0)] == "adsh\ttag\r" and got[("num.txt", 1)] == "A�1\tT\r"
    assert got[("num.txt", 2)] == "" and ("readme.htm", 0) in got
    lines = archives.unpack_archives(spark, out_dir)
    assert typed_load(lines, "num").first().adsh == "A�1"


def test_raw_and_header_tsv_reads(spark, out_dir):
    path = os.path.join(out_dir, "pre.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write('adsh\treport\tplabel\n"A1\t1\tSay "hi"\nA2\t2\nA3\t3\tx\textra\n')
    raw = [tuple(r) for r in tsv_files.read_raw_tsv(spark, path, 3).collect()]
    assert raw == [('"A1', "1", 'Say "hi"'), ("A2", "2", None), ("A3", "3", "x")]
    header = tsv_files.read_header_tsv(spark, path)
    assert header.columns == ["adsh", "report", "plabel"]


def test_adhoc_sql_binds_values(spark, sf001):
    out = explore.adhoc_sql(spark, sf001).collect()
    assert out and all(r.year >= 2009 for r in out)
    n = explore.adhoc_sql(spark, sf001, "SELECT COUNT(*) AS n FROM SUB WHERE name = :name",
                          {"name": "x' OR '1'='1"}).first().n
    assert n == 0


def test_adhoc_sql_over_raw_and_json_namespaces(spark, sf001):
    names = explore.register_views(spark, sf001, explore.NAMESPACES)
    assert {"NUM", "FACT_CASHFLOW", "RAW_NUM", "JSON_FV"} <= set(names)
    raw = explore.adhoc_sql(spark, sf001, "SELECT COUNT(*) AS n FROM RAW_SUB WHERE n_fields >= :k", {"k": 1},
                            namespaces=("raw",)).first().n
    _, want = duckdb_rows(sf001, "SELECT COUNT(*) FROM tsv_lines WHERE member = 'sub.txt' AND line_no > 0 "
                                 "AND regexp_replace(line, '\\r$', '') <> ''")
    assert raw == want[0][0]
    n = explore.adhoc_sql(spark, sf001, "SELECT COUNT(*) AS n FROM JSON_FV", {}, namespaces=("json",)).first().n
    assert n == 3 * spark.table("JSON_BS").count()


def test_empty_archive_gives_no_lines(spark, out_dir):
    path = os.path.join(out_dir, "b", "archives", "2021_Q1.zip")
    os.makedirs(os.path.dirname(path))
    with zipfile.ZipFile(path, "w"):
        pass
    assert archives.unpack_archives(spark, out_dir).count() == 0


def test_empty_members_and_last_lines_survive():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in (("tag.txt", ""), ("num.txt", "a\nb\n"), ("sub.txt", "a\r\nb"), ("pre.txt", "\n")):
            archive.writestr(name, text)
    got = list(archives._member_lines(buffer.getvalue()))
    assert got == [("tag.txt", 0, ""), ("num.txt", 0, "a"), ("num.txt", 1, "b"), ("num.txt", 2, ""),
                   ("sub.txt", 0, "a\r"), ("sub.txt", 1, "b"), ("pre.txt", 0, ""), ("pre.txt", 1, "")]


def test_whole_numbers_are_told_by_their_digits(spark):
    cases = {"1.00000000001": None, "0.00000000001": None, "1.0": 1, "1e3": 1000, "1.5e1": 15, "15e-1": None, "100e-2": 1,
             "0e-5": 0, "-0": 0, " 12": 12, "0930": 930, "abc": None, "NaN": None, "": None, ".": None}
    rows = spark.createDataFrame([(x,) for x in cases], "x string").select("x", casting.whole_number(F.col("x"), T.LongType()).alias("n"))
    assert {r.x: r.n for r in rows.collect()} == cases


def test_anchors_of_untidy_pages(spark):
    html = ("<!-- <a href='old.zip'>2020 Q9</a> --><a href=x.zip>2020\n Q1 </a><a data-href='n.zip'>no</a>"
            "<A HREF=\"b.zip?a=1&amp;b=2\">\n 2020&nbsp;<b>Q2</b></A>")
    got = index_pages.anchors(spark.createDataFrame([(1, "u", html), (2, "u", None)], "page_id int, url string, html string")).collect()
    assert [(r.href, r.link_text) for r in got] == [("x.zip", "2020\n Q1"), ("b.zip?a=1&b=2", "2020\xa0Q2")]


def test_repeated_json_keys_parse(spark):
    json_text.accept_repeated_keys(spark)
    row = spark.sql("select '{\"a\": 1, \"a\": 2}' as body").select(json_text.parse_lenient(F.col("body")).isNotNull()).first()
    assert row[0]
