"""Header-bound records of lines with quoted fields, against a character-by-character reading."""

from __future__ import annotations

import json

from ledgerlake.plans.ingest import lines as archive_lines
from ledgerlake.plans.ingest import quoted_tsv_scan
from ledgerlake.sources.raw_lines import quoted_records

# Made-up lines with well-formed, stray and unclosed quotes.
ODD_LINES = ['a\tb\tc', '"a\tb"\tc', '"a""b"\t"\tc', '"a\tb\tc', 'a"b"\t""\t"""', '\t\tx\textra', '"a"b\t"c"\r', '""""\t"x""\t"', 'only', '"', '""']


def split_slowly(line: str) -> list[str]:
    fields, at = [], 0
    while True:
        end = None
        if line[at:at + 1] == '"':
            i = at + 1
            while i < len(line):
                if line[i] != '"':
                    i += 1
                elif line[i + 1:i + 2] == '"':
                    i += 2
                else:
                    end = i + 1 if line[i + 1:i + 2] in ("", "\t") else None
                    break
        if end is not None:
            fields.append(line[at + 1:end - 1].replace('""', '"'))
        else:
            end = line.find("\t", at) if "\t" in line[at:] else len(line)
            fields.append(line[at:end])
        if end >= len(line):
            return fields
        at = end + 1


def expected(header: str, line: str) -> dict:
    names, fields = split_slowly(header.removesuffix("\r")), split_slowly(line.removesuffix("\r"))
    record = {}
    for i, name in enumerate(names):
        record.setdefault(name, (fields[i] or None) if i < len(fields) else None)
    return record


def test_odd_quotes(spark):
    texts = ["x\ty\tx\tz"] + ODD_LINES
    rows = [("b/archives/2020_Q1.zip", "num.txt", i, text) for i, text in enumerate(texts)]
    got = {r.line_no: json.loads(r.record) for r in quoted_records(spark.createDataFrame(rows, "archive string, member string, line_no long, line string")).collect()}
    assert got == {i: expected(texts[0], text) for i, text in enumerate(texts) if i}


def test_every_line_of_the_tables(spark, sf0001):
    rows = [r for r in archive_lines(spark, sf0001).collect() if r.member in ("num.txt", "pre.txt", "sub.txt", "tag.txt")]
    headers = {(r.archive, r.member): r.line for r in rows if r.line_no == 0}
    want = {(r.archive, r.member, r.line_no): expected(headers[r.archive, r.member], r.line) for r in rows if r.line_no and r.line.removesuffix("\r")}
    got = {(r.archive, r.member, r.line_no): json.loads(r.record) for r in quoted_tsv_scan(spark, sf0001).collect()}
    assert got == want
