"""Exploration jobs: preview, search, period lookup, statistics, load counts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import deliveries
from ledgerlake.operators import explore as ex
from ledgerlake.operators import statements as st
from ledgerlake.operators.statistics import describe_approx, describe_exact
from ledgerlake.schemas import TABLE_OF_KIND
from ledgerlake.sources.csv_export import read_csv_text, write_csv
from ledgerlake.sources.json_files import combined_view, section_views
from ledgerlake.sources.json_files import records as json_records
from ledgerlake.sources.raw_lines import raw_records
from ledgerlake.tables import read_table, run_folder

NUMBER_COLUMNS = ["ddate", "qtrs", "value"]
DEFAULT_TERM = "inc"
SEARCH_LIMIT = 100


def table_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """A quick look at n rows of the number table."""
    return ex.preview(read_table(spark, data_dir, "fs_num"), n)


def search_matches(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """All balance-sheet facts of companies whose name contains the term (no row cap).

    The name test runs on the submissions first; numbers and lines are then
    semi-joined to the matching filings, so the fact join only touches the
    filings a search hits.
    """
    num, pre, sub = (read_table(spark, data_dir, t) for t in ("fs_num", "fs_pre", "fs_sub"))
    matching = sub.where(ex.name_matches(F.col("name"), term))
    keys = matching.select(F.col("adsh").alias("_m_adsh"))
    num = num.join(keys, F.col("adsh") == F.col("_m_adsh"), "left_semi")
    pre = pre.join(keys, F.col("adsh") == F.col("_m_adsh"), "left_semi")
    return st.facts_with_company(st.statement_facts(num, pre, stmts=("BS",)), matching)


def company_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """At most 100 balance-sheet facts of companies whose name contains the term."""
    return search_matches(spark, data_dir, term).limit(SEARCH_LIMIT)


def period_lookup(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4) -> DataFrame:
    """At most 100 balance-sheet fact rows of one year and quarter (inputs filtered at the scan)."""
    num, pre = (read_table(spark, data_dir, t) for t in ("fs_num", "fs_pre"))
    return st.statement_facts(num, pre, stmts=("BS",), period=(year, quarter)).limit(SEARCH_LIMIT)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of the number table's numeric columns."""
    num = read_table(spark, data_dir, "fs_num", NUMBER_COLUMNS)
    return describe_exact(num, NUMBER_COLUMNS)


def approx_numeric_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """The same summary with sketch quartiles, for inputs too large to sort."""
    return describe_approx(read_table(spark, data_dir, "fs_num", NUMBER_COLUMNS), NUMBER_COLUMNS, accuracy)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per table and period."""
    tables = {name: read_table(spark, data_dir, name, ["source_file"]) for name in TABLE_OF_KIND.values()}
    return ex.row_counts({n: tables[n] for n in ("fs_sub", "fs_num", "fs_pre", "fs_tag")})


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery label used in the four filing tables, with its period and row count."""
    return ex.period_labels([read_table(spark, data_dir, n, ["source_file"]) for n in TABLE_OF_KIND.values()])


# A default ad-hoc query: balance-sheet facts and totals per period since a given year.
DEFAULT_SQL = """
SELECT f.year, f.quarter, COUNT(*) AS n_facts, COUNT(DISTINCT f.adsh) AS n_filings, SUM(f.value) AS total_value
FROM FACT_BALANCE_SHEET f
WHERE f.year >= :since
GROUP BY f.year, f.quarter
"""


NAMESPACES = ("typed", "fact", "raw", "json")


def register_views(spark: SparkSession, data_dir: str, namespaces=("typed", "fact")) -> list[str]:
    """Register the tables of the chosen namespaces as temporary views; returns their names.

    typed: NUM, SUB, PRE, TAG. fact: FACT_BALANCE_SHEET, FACT_INCOME_STATEMENT,
    FACT_CASHFLOW (computed lazily when a query uses them). raw: RAW_NUM,
    RAW_PRE, RAW_SUB, RAW_TAG (all-string records of the archive lines). json:
    JSON_BS, JSON_CF, JSON_IS and their union JSON_FV.
    """
    names = []
    tables = {k.upper(): read_table(spark, data_dir, t) for k, t in TABLE_OF_KIND.items()}
    if "typed" in namespaces:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
            names.append(name)
    if "fact" in namespaces:
        for name, stmt in {"FACT_BALANCE_SHEET": "BS", "FACT_INCOME_STATEMENT": "IS", "FACT_CASHFLOW": "CF"}.items():
            st.statement_facts(tables["NUM"], tables["PRE"], stmts=(stmt,)).createOrReplaceTempView(name)
            names.append(name)
    if "raw" in namespaces:
        raw = raw_records(read_table(spark, data_dir, "tsv_lines"))
        for kind in TABLE_OF_KIND:
            raw.where(F.col("kind") == kind).createOrReplaceTempView(f"RAW_{kind.upper()}")
            names.append(f"RAW_{kind.upper()}")
    if "json" in namespaces:
        recs = json_records(read_table(spark, data_dir, "json_files"))
        for view, df in zip(("JSON_BS", "JSON_CF", "JSON_IS"), section_views(recs).values()):
            df.createOrReplaceTempView(view)
            names.append(view)
        combined_view(recs).createOrReplaceTempView("JSON_FV")
        names.append("JSON_FV")
    return names


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_SQL, args: dict | None = None,
              namespaces=("typed", "fact")) -> DataFrame:
    """Run a Spark SQL query over the loaded tables; values are bound as parameters, never spliced."""
    register_views(spark, data_dir, namespaces)
    return spark.sql(query, args=args if args is not None else {"since": 2009})


def csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the submission table as CSV and return the export read back as text."""
    sub = read_table(spark, data_dir, "fs_sub")
    path = write_csv(sub, run_folder(spark, "csv_export", output_dir), "fs_sub")
    return read_csv_text(spark, path, sub.columns)


def search_export(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                  output_dir: str | None = None) -> DataFrame:
    """Export every company-search match as CSV and return the export read back as text."""
    matches = search_matches(spark, data_dir, term)
    path = write_csv(matches, run_folder(spark, "search_export", output_dir), "company_search")
    return read_csv_text(spark, path, matches.columns)


def search_summary(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                   output_dir: str | None = None) -> DataFrame:
    """Count the company-search matches and describe their values exactly; their values are stored first, so that the search runs once."""
    path = f"{run_folder(spark, 'search_summary', output_dir)}/values"
    search_matches(spark, data_dir, term).select("value").write.mode("overwrite").parquet(path)
    matches = spark.read.parquet(path)
    stats = describe_exact(matches, ["value"])
    total = matches.agg(F.count(F.lit(1)).alias("matching_rows")).withColumn("column_name", F.lit("value"))
    return total.join(stats, "column_name").select(
        "matching_rows", F.col("count").alias("value_count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def redelivered_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings delivered in more than one quarterly set, with their first and last delivery period."""
    return deliveries.redelivered_filings(read_table(spark, data_dir, "fs_sub"))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings delivered in a later quarter than they were filed, with the lag in quarters."""
    return deliveries.late_filings(read_table(spark, data_dir, "fs_sub"))
