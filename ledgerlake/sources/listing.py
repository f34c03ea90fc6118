"""Object-store listings: which periods have landed, are complete, or are already converted.

A listing has one row per object: ``bucket``, ``key``, ``size_bytes`` and
``last_modified``. Keys follow the store layout:

  raw/YYYY/qN/<kind>.txt                                  raw data files
  json/YYYYqN/<name>                                      JSON outputs
  parquet/<kind>/year=YYYY/quarter=N/<file>               typed outputs

Keys compare exactly; sizes and times do not matter (an empty file counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["num", "pre", "sub", "tag"]

RAW_KEY = r"^raw/([0-9]{4})/q([1-4])/(.*)$"
JSON_KEY = r"^json/([0-9]{4})q([1-4])/(.*)$"
PARQUET_KEY = r"^parquet/(num|pre|sub|tag)/year=([0-9]{4})/quarter=([1-4])/(.*)$"


def _kinds_literal():
    return F.array(*[F.lit(k) for k in KINDS])


def raw_files(listing: DataFrame) -> DataFrame:
    """Keys under raw/YYYY/qN/ with their period and file name."""
    return (listing.where(F.col("key").rlike(RAW_KEY))
                   .select("bucket",
                           F.regexp_extract("key", RAW_KEY, 1).cast("int").alias("year"),
                           F.regexp_extract("key", RAW_KEY, 2).cast("int").alias("quarter"),
                           F.regexp_extract("key", RAW_KEY, 3).alias("file")))


def period_completeness(listing: DataFrame) -> DataFrame:
    """Per bucket and period with raw files: which of the four data files are present."""
    files = raw_files(listing).select(
        "bucket", "year", "quarter",
        F.when(F.col("file").isin([f"{k}.txt" for k in KINDS]),
               F.regexp_extract("file", r"^(.*)\.txt$", 1)).alias("kind"))
    grouped = files.groupBy("bucket", "year", "quarter").agg(F.array_sort(F.collect_set("kind")).alias("present"))
    return (grouped.withColumn("missing", F.array_sort(F.array_except(_kinds_literal(), "present")))
                   .withColumn("complete", F.size("missing") == 0))


def period_any_file(listing: DataFrame) -> DataFrame:
    """Per bucket and period: the number of JSON output files (one is enough to call it converted)."""
    return (listing.where(F.col("key").rlike(JSON_KEY))
                   .groupBy("bucket",
                            F.regexp_extract("key", JSON_KEY, 1).cast("int").alias("year"),
                            F.regexp_extract("key", JSON_KEY, 2).cast("int").alias("quarter"))
                   .agg(F.count(F.lit(1)).alias("n_files")))


def output_kinds(listing: DataFrame) -> DataFrame:
    """Per bucket and period: the kinds that have typed (Parquet) output."""
    return (listing.where(F.col("key").rlike(PARQUET_KEY))
                   .groupBy("bucket",
                            F.regexp_extract("key", PARQUET_KEY, 2).cast("int").alias("year"),
                            F.regexp_extract("key", PARQUET_KEY, 3).cast("int").alias("quarter"))
                   .agg(F.array_sort(F.collect_set(F.regexp_extract("key", PARQUET_KEY, 1))).alias("outputs")))


def refresh_actions(listing: DataFrame) -> DataFrame:
    """Per landed bucket and period: 'skip' (all four outputs exist), 'load' (all four raw files) or 'incomplete'.

    A period with only some outputs is reloaded whole.
    """
    raw = period_completeness(listing)
    out = output_kinds(listing)
    joined = raw.join(out, ["bucket", "year", "quarter"], "left")
    all_out = F.coalesce(F.size(F.array_except(_kinds_literal(), F.col("outputs"))) == 0, F.lit(False))
    return joined.select(
        "bucket", "year", "quarter",
        F.when(all_out, F.lit("skip")).when(F.col("complete"), F.lit("load")).otherwise(F.lit("incomplete"))
         .alias("action"))


def periods_to_load(listing: DataFrame) -> DataFrame:
    """Complete raw periods that lack typed output for at least one kind."""
    return refresh_actions(listing).where(F.col("action") == "load").select("bucket", "year", "quarter")
