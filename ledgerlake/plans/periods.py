"""Period jobs: archive links, landed-file completeness and the incremental quarter refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import archive_quarter, archive_year
from ledgerlake.operators import statements as st
from ledgerlake.plans.ingest import lines as ingest_lines
from ledgerlake.plans.ingest import read_typed_table, write_raw_tables, write_typed_tables
from ledgerlake.plans.quality import run_quality_suite
from ledgerlake.schemas import MART_SCHEMA
from ledgerlake.sources import index_pages, listing
from ledgerlake.sources import raw_lines as rl
from ledgerlake.tables import path_exists, read_back, read_table, run_folder, shared_root, write_partitioned

DEFAULT_YEAR = 2023


def archive_links(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  quarter: int | None = None) -> DataFrame:
    """Quarterly archive links of a year on the fetched index pages, with absolute URLs."""
    return index_pages.archive_links(read_table(spark, data_dir, "index_pages"), year, quarter)


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and period with raw files: which of the four data files have landed."""
    return listing.period_completeness(read_table(spark, data_dir, "store_listing"))


def period_any_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and period: JSON output files present (one marks the period converted)."""
    return listing.period_any_file(read_table(spark, data_dir, "store_listing"))


def periods_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete landed periods not yet converted to typed output."""
    return listing.periods_to_load(read_table(spark, data_dir, "store_listing"))


LOADED_COLUMNS = ["bucket", "archive", "member", "n_lines", "year", "quarter"]
LOADED_SCHEMA = "bucket string, archive string, member string, n_lines long, year int, quarter int"


def refresh_periods(spark: SparkSession, actions: DataFrame, archive_lines: DataFrame, folder: str) -> DataFrame:
    """Load every 'load' period that has news, then rebuild the marts of those periods; returns (bucket, year, quarter) of what was loaded.

    Archive lines belong to a period by bucket (the archive path's first
    segment) and by the period in the archive name. ``<folder>/loaded`` records
    the members of each loaded archive with their numbers of lines. An archive is
    loaded once all four of its data files are there, and again when a member
    has another number of lines than recorded; until then its period stays to be
    loaded. The record is written last, so a load that was stopped is done again,
    and one that was finished is not repeated.
    """
    keys = ["bucket", "year", "quarter"]
    keyed = rl.complete_archive_lines(archive_lines).withColumns({
        "bucket": F.regexp_extract("archive", r"^([^/]+)/", 1), "year": archive_year("archive"), "quarter": archive_quarter("archive")})
    there = keyed.groupBy("bucket", "archive", "member", "year", "quarter").agg(F.count("*").alias("n_lines")).select(*LOADED_COLUMNS)
    record = f"{folder}/loaded"
    earlier = spark.read.schema(LOADED_SCHEMA).parquet(record) if path_exists(spark, record) else spark.createDataFrame([], LOADED_SCHEMA)
    news = there.join(actions.where("action = 'load'"), keys, "left_semi").join(earlier, LOADED_COLUMNS, "left_anti")
    # Tables have one partition per period for all buckets, so archives loaded earlier are written again with the new ones.
    chosen = news.select("archive").union(earlier.select("archive")).distinct()
    pending = there.join(news.select("year", "quarter").distinct(), ["year", "quarter"], "left_semi").join(chosen, "archive", "left_semi")
    pending = pending.join(news.select(*keys, F.lit(True).alias("new")).distinct(), keys, "left")
    pending.write.mode("overwrite").parquet(f"{folder}/pending")
    pending = spark.read.schema(f"{LOADED_SCHEMA}, new boolean").parquet(f"{folder}/pending")
    loaded = pending.where("new").select(*keys).distinct()
    if pending.isEmpty():
        return loaded
    periods = pending.select("year", "quarter").distinct()
    lines = archive_lines.join(pending, "archive", "left_semi")
    write_raw_tables(spark, lines, f"{folder}/raw", periods)
    paths = write_typed_tables(spark, lines, f"{folder}/typed", periods=periods)
    typed = {k: read_typed_table(spark, p, k).join(periods, ["year", "quarter"], "left_semi") for k, p in paths.items()}
    marts = st.statement_mart(typed["num"], typed["sub"], typed["pre"], stmts=st.STATEMENTS)
    write_partitioned(marts, f"{folder}/marts", ["statement_type", "year", "quarter"], periods)
    write_partitioned(pending.select(*LOADED_COLUMNS), record, ["year", "quarter"], periods)
    return loaded


def conditional_quarter_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decide per landed period whether to skip, load or wait, and load the periods to load.

    Returns one row per landed (bucket, year, quarter) with its action. Without
    output_dir, each data folder has one lasting output folder, so that a later
    run goes on where this one ended.
    """
    actions = listing.refresh_actions(read_table(spark, data_dir, "store_listing"))
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    folder = output_dir or f"{shared_root(spark)}/ledgerlake/quarter_refresh/{source}"
    refresh_periods(spark, actions, read_table(spark, data_dir, "tsv_lines"), folder)
    return actions


def archive_to_marts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From archive lines to statement marts and quality results, in one run folder.

    Archives holding all four data files are typed into partitioned tables
    (with lineage), the three statement marts are built from those typed
    tables for every period, and the quality suite runs over the typed tables
    and their row-level facts, storing its failing rows. Returns the marts.
    """
    folder = run_folder(spark, "archive_to_marts", output_dir)
    archive_lines = ingest_lines(spark, data_dir)
    paths = write_typed_tables(spark, archive_lines, f"{folder}/typed")
    typed = {k: read_typed_table(spark, p, k).drop("year", "quarter") for k, p in paths.items()}
    marts = st.statement_mart(typed["num"], typed["sub"], typed["pre"], stmts=st.STATEMENTS)
    write_partitioned(marts, f"{folder}/marts", ["statement_type", "year", "quarter"])
    facts = st.statement_facts(typed["num"], typed["pre"], stmts=st.STATEMENTS)
    run_quality_suite(spark, typed["num"], typed["sub"], typed["pre"], typed["tag"], facts, f"{folder}/quality")
    return read_back(spark, f"{folder}/marts", MART_SCHEMA)
