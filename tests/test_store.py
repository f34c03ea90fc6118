"""The consolidated store: rows of three kinds of input in one table per kind."""

from __future__ import annotations

import pytest

from ledgerlake.operators.consolidation import consolidate
from ledgerlake.plans.store import consolidated_store
from ledgerlake.sources.json_files import objects_by_kind
from ledgerlake.sources.raw_lines import headers
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_numbers_match_expected_sql_and_all_tables_are_kept(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    assert_same(consolidated_store(spark, data_dir, out_dir), data_dir, "consolidated_store")
    for kind in ("num", "sub", "pre", "tag"):
        stored = spark.read.parquet(f"{out_dir}/{kind}").groupBy("origin").count().collect()
        _, want = duckdb_rows(data_dir, f"SELECT COUNT(*) FROM fs_{kind}")
        assert {r.origin: r["count"] for r in stored}["table"] == want[0][0]


def test_every_column_of_every_input_is_kept(spark):
    # made-up inputs, each with a column that the others lack, one of them named like a column of the store
    table = spark.createDataFrame([("T", "v", 1, 0, None, None, None, None, None, "2020q1", 5)],
                                  "tag string, version string, custom int, abstract int, datatype string, iord string, crdr string, tlabel string, doc string,"
                                  " source_file string, weight int")
    lines = spark.createDataFrame([("b/archives/2020_Q2.zip", "tag.txt", i, x) for i, x in enumerate(["version\tTag\ttag\tcustom\tno.te\t", "v\tx\tU\t1.0\tn\tz"])],
                                  "archive string, member string, line_no long, line string")
    files = spark.createDataFrame([("b/json/2020q3/run0/tag_0.json.gz", '[{"tag": "", "custom": 4.0, "path": "p", "weight": NaN}, 7, {"custom": "x"}]'),
                                   ("b/bundles/2020q4/bundle_0.json", '{"tag": [{"tag": "B"}, null], "num": 3}'), ("b/json/2020q3/run0/tag_1.json.gz", '[{"tag"')],
                                  "path string, body string")
    records = objects_by_kind(files).where("kind = 'tag'").drop("kind")
    found = {(r.origin, r.tag, r.custom): r.asDict() for r in consolidate(table, lines, headers(lines), records, "tag").collect()}
    assert set(found) == {("table", "T", 1), ("archive", "U", 1), ("json", "", 4), ("json", None, None), ("json", "B", None)}
    assert found["table", "T", 1]["weight"] == "5" and found["json", "", 4]["path_2"] == "p" and found["json", "", 4]["weight"] is None
    line = found["archive", "U", 1]
    assert (line["Tag_2"], line["no.te"], line["source_file"], line["line_no"]) == ("x", "n", "2020q2", 1)
    assert [found["json", x, None]["source_file"] for x in (None, "B")] == ["2020q3", "2020q4"]
