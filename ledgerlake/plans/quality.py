"""Data-quality jobs: per-table violations, key checks, quarantine and the full suite run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import quality as q
from ledgerlake.operators import statements as st
from ledgerlake.plans.concepts import load_quarter
from ledgerlake.plans.statements import MART_TABLES, write_fact
from ledgerlake.schemas import MART_SCHEMA, NUM_SCHEMA
from ledgerlake.tables import read_back, read_table, run_folder, write_partitioned


def _read(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def dq_num_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number row that breaks a declared number check, once per broken rule."""
    num, sub = _read(spark, data_dir, "fs_num", "fs_sub")
    return q.num_violations(num, sub)


def dq_sub_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission row that breaks one of the 29 submission checks, once per rule."""
    (sub,) = _read(spark, data_dir, "fs_sub")
    return q.sub_violations(sub)


def dq_pre_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every presentation row that breaks a presentation check, once per rule."""
    (pre,) = _read(spark, data_dir, "fs_pre")
    return q.pre_violations(pre)


def dq_tag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxonomy row that breaks a tag check, once per rule."""
    (tag,) = _read(spark, data_dir, "fs_tag")
    return q.tag_violations(tag)


def dq_fact_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row-level fact row (all three statements) that breaks a fact check."""
    num, pre = _read(spark, data_dir, "fs_num", "fs_pre")
    return q.fact_violations(st.statement_facts(num, pre, stmts=st.STATEMENTS))


def num_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows whose filing is in no submission row (null adsh included)."""
    num, sub = _read(spark, data_dir, "fs_num", "fs_sub")
    return q.orphan_numbers(num, sub)


def num_date_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows whose ddate does not print as eight characters."""
    (num,) = _read(spark, data_dir, "fs_num")
    return q.bad_date_width(num)


def pre_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presentation positions (adsh, report, line) held by more than one row."""
    (pre,) = _read(spark, data_dir, "fs_pre")
    return q.duplicate_keys(pre, ["adsh", "report", "line"])


def sub_duplicate_adsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accession numbers occurring on more than one submission row, over all periods."""
    (sub,) = _read(spark, data_dir, "fs_sub")
    return q.duplicate_keys(sub, ["adsh"])


QUARANTINE_SCHEMA = T.StructType(NUM_SCHEMA.fields + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])


def quarantine_num(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the numbers into a clean table and a quarantine table labelled with failed rules.

    Both tables are written from one evaluation of the rules: the rows are
    tagged once, written partitioned by whether they passed, and the clean
    and quarantined parts are the two partitions. Returns every row with its
    sorted failed rules (empty when clean).
    """
    num, sub = _read(spark, data_dir, "fs_num", "fs_sub")
    tagged = q.num_failed_rules(num, sub).withColumn(
        "status", F.when(F.size("failed_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantined")))
    folder = run_folder(spark, "quarantine_num", output_dir)
    write_partitioned(tagged, f"{folder}/num_checked", ["status"])
    schema = T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("status", T.StringType())])
    return read_back(spark, f"{folder}/num_checked", schema).select(*QUARANTINE_SCHEMA.fieldNames())


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
])


def run_quality_suite(spark: SparkSession, num: DataFrame, sub: DataFrame, pre: DataFrame,
                      tag: DataFrame, facts: DataFrame, folder: str) -> DataFrame:
    """Evaluate all declared checks, store every check's failing rows, write the report.

    Each table's violations are computed in one pass, and all of them are
    written in a single job partitioned by table and rule, so each check's
    failing rows form their own table
    (``<folder>/failures/table_name=<table>/rule=<rule>``, read with the
    table's schema). Composite-key groups are stored the same way with their
    row counts. The facts are stored as ``<folder>/facts`` first, so that their
    join runs once. All of it replaces what an earlier run left in the folder.
    The report has one row per declared check, hand-written
    repeats included, with the number of rows (groups, for the composite key)
    it returns; a failing check never stops the others.
    """
    facts = write_fact(spark, facts, f"{folder}/facts", by_statement=True)
    parts = [
        q.num_violations(num, sub).withColumn("table_name", F.lit("num")),
        q.sub_violations(sub).withColumn("table_name", F.lit("sub")),
        q.pre_violations(pre).withColumn("table_name", F.lit("pre")),
        q.tag_violations(tag).withColumn("table_name", F.lit("tag")),
        q.fact_violations(facts).withColumnRenamed("fact_table", "table_name"),
        q.duplicate_keys(pre, list(q.PRE_KEY_CHECK.columns))
         .withColumn("rule", F.lit(q.PRE_KEY_CHECK.rule)).withColumn("table_name", F.lit("pre")),
    ]
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p, allowMissingColumns=True)
    path = f"{folder}/failures"
    write_partitioned(failures, path, ["table_name", "rule"])
    # read with the union's schema: a run in which no check fails writes no files
    found = (spark.read.schema(failures.schema).parquet(path).groupBy("table_name", "rule")
                  .agg(F.count(F.lit(1)).alias("failures")))
    catalogue = spark.createDataFrame(
        [(i, c.table, c.check_name, c.rule) for i, c in enumerate(q.ALL_CHECKS)],
        "ord int, table_name string, check_name string, rule string")
    report = (catalogue.join(found, ["table_name", "rule"], "left")
                       .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long"))
                       .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
                       .orderBy("ord")
                       .select("table_name", "check_name", "failures", "status"))
    report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/report")
    return read_back(spark, f"{folder}/report", REPORT_SCHEMA)


def quality_suite_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all 71 declared checks over the typed tables and the three facts; return the report."""
    num, sub, pre, tag = _read(spark, data_dir, "fs_num", "fs_sub", "fs_pre", "fs_tag")
    facts = st.statement_facts(num, pre, stmts=st.STATEMENTS)
    return run_quality_suite(spark, num, sub, pre, tag, facts, run_folder(spark, "quality_suite", output_dir))


def statement_marts_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the three statement marts for every period, then run the quality suite.

    The marts come from one join over all three statements and are written
    partitioned by statement, year and quarter with dynamic overwrite: the
    folder of each statement is its own mart table partitioned by period, and
    rebuilding a period replaces only that period. The quality suite then runs
    over the typed tables and facts and stores its failing rows. Returns the
    union of the three marts.
    """
    num, sub, pre, tag = _read(spark, data_dir, "fs_num", "fs_sub", "fs_pre", "fs_tag")
    folder = run_folder(spark, "statement_marts", output_dir)
    marts = st.statement_mart(num, sub, pre, stmts=st.STATEMENTS)
    path = f"{folder}/marts"
    write_partitioned(marts, path, ["statement_type", "year", "quarter"])
    facts = st.statement_facts(num, pre, stmts=st.STATEMENTS)
    run_quality_suite(spark, num, sub, pre, tag, facts, f"{folder}/quality")
    return read_back(spark, path, MART_SCHEMA)


def single_quarter_build(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4,
                         output_dir: str | None = None) -> DataFrame:
    """Load one quarter into the typed tables, build its three marts and check it; returns the quarter's mart rows.

    Every table's partition of that quarter is overwritten, also when the new
    one has no rows; other quarters stay as they are. Failing rows of each check
    are stored below the quarter's own quality folder.
    """
    folder = run_folder(spark, "single_quarter_build", output_dir)
    period = f"year={year}/quarter={quarter}"
    num, sub, pre, tag = (load_quarter(spark, data_dir, folder, kind, year, quarter) for kind in ("num", "sub", "pre", "tag"))
    marts = []
    for stmt, name in MART_TABLES.items():
        st.statement_mart(num, sub, pre, stmts=(stmt,)).drop("year", "quarter").write.mode("overwrite").parquet(f"{folder}/{name}/{period}")
        marts.append(spark.read.schema(MART_SCHEMA).option("basePath", f"{folder}/{name}").parquet(f"{folder}/{name}/{period}")
                     .select(*MART_SCHEMA.fieldNames()))
    run_quality_suite(spark, num, sub, pre, tag, st.statement_facts(num, pre, stmts=st.STATEMENTS), f"{folder}/quality/{period}")
    return reduce(DataFrame.union, marts)


def mart_table_paths(folder: str) -> dict[str, str]:
    """Where statement_marts_build leaves each statement's mart table."""
    return {name: f"{folder}/marts/statement_type={stmt}" for stmt, name in MART_TABLES.items()}
