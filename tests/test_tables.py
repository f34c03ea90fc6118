"""Writing tables again: no row stays that the new input does not yield."""

from ledgerlake.tables import write_partitioned

SCHEMA = "k int, year int, quarter int"


def stored(spark, path):
    return sorted(((r.k, r.year, r.quarter) for r in spark.read.schema(SCHEMA).parquet(path).collect()), key=str)


def test_a_whole_build_leaves_no_old_partition(spark, out_dir):
    path = f"{out_dir}/t"
    write_partitioned(spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (3, None, None)], SCHEMA), path, ["year", "quarter"])
    write_partitioned(spark.createDataFrame([(4, 2020, 2)], SCHEMA), path, ["year", "quarter"])
    assert stored(spark, path) == [(4, 2020, 2)]
    write_partitioned(spark.createDataFrame([], SCHEMA), path, ["year", "quarter"])
    assert stored(spark, path) == []


def test_a_load_of_some_periods_replaces_or_empties_them(spark, out_dir):
    path = f"{out_dir}/t"
    first = [(1, 2020, 1), (2, 2020, 2), (3, None, None), (4, 2021, 1)]
    periods = lambda *p: spark.createDataFrame(p, "year int, quarter int")
    write_partitioned(spark.createDataFrame(first, SCHEMA), path, ["year", "quarter"], periods((2020, 1)))
    assert stored(spark, path) == sorted(first, key=str)
    for _ in range(2):
        write_partitioned(spark.createDataFrame([(5, 2020, 1)], SCHEMA), path, ["year", "quarter"], periods((2020, 1), (2020, 2), (None, None), (2030, 1)))
        assert stored(spark, path) == [(4, 2021, 1), (5, 2020, 1)]
    write_partitioned(spark.createDataFrame([], SCHEMA), path, ["year", "quarter"], spark.createDataFrame([(2020,)], "year int"))
    assert stored(spark, path) == [(4, 2021, 1)]


def test_large_partitions_are_written_by_several_tasks(spark, out_dir):
    before = spark.conf.getAll
    rows = spark.range(0, 3_000_000, 1, 8).selectExpr("rand(1) AS x", "2020 AS year")
    write_partitioned(rows, f"{out_dir}/t", ["year"])
    assert len(spark.read.parquet(f"{out_dir}/t").inputFiles()) > 1
    assert spark.conf.getAll == before
