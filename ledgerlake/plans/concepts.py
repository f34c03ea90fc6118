"""Jobs on reported concepts, and stores that hold each filing's latest delivery or one chosen quarter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.periods import period_filter
from ledgerlake.operators import concepts
from ledgerlake.schemas import KINDS
from ledgerlake.tables import read_table, run_folder, write_partitioned

DELIVERY_KEYS = {"num": ["adsh"], "sub": ["adsh"], "pre": ["adsh"], "tag": ["tag", "version"]}
PERIOD = [T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType())]


def filing_concept_history(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Each company's values of one concept, or of all, across report dates; a filing's latest delivery wins."""
    return concepts.concept_history(read_table(spark, data_dir, "fs_num"), read_table(spark, data_dir, "fs_sub"), tag)


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that a company's latest filing reports differently from its first."""
    return concepts.restated_values(filing_concept_history(spark, data_dir))


def concept_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported concept with its label, its users, and its numbers that the taxonomy does not define."""
    return concepts.concept_usage(*(read_table(spark, data_dir, name) for name in ("fs_num", "fs_sub", "fs_tag")))


def printed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filing's balance sheet, income statement and cash flow, line by line as printed."""
    return concepts.printed_statements(*(read_table(spark, data_dir, name) for name in ("fs_num", "fs_sub", "fs_pre")))


def latest_delivery_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four tables without superseded deliveries and repeated rows; returns what was removed per table and period."""
    folder = run_folder(spark, "latest_delivery_store", output_dir)
    reports = []
    for kind in KINDS:
        rows = read_table(spark, data_dir, f"fs_{kind}")
        keys = DELIVERY_KEYS[kind]
        deliveries = concepts.mark_superseded(rows.groupBy(*keys, "source_file").agg(F.count("*").alias("n")), keys)
        kept = concepts.latest_rows(rows, keys, deliveries)
        write_partitioned(kept, f"{folder}/{kind}", ["year", "quarter"])
        stored = spark.read.schema(T.StructType(rows.schema.fields + PERIOD)).parquet(f"{folder}/{kind}")
        both = deliveries.select("year", "quarter", "n", F.when(F.col("superseded"), F.col("n")).otherwise(0).alias("old"), F.lit(0).alias("kept")).union(
            stored.select("year", "quarter", F.lit(0), F.lit(0), F.lit(1)))
        reports.append(both.groupBy("year", "quarter").agg(
            F.sum("n").alias("n_rows"), F.sum("old").alias("n_superseded"), F.sum("kept").alias("n_kept")).select(
            F.lit(kind).alias("table_name"), "year", "quarter", "n_rows", "n_superseded",
            (F.col("n_rows") - F.col("n_superseded") - F.col("n_kept")).alias("n_copies"), "n_kept"))
    return reduce(DataFrame.union, reports)


def load_quarter(spark: SparkSession, data_dir: str, folder: str, kind: str, year: int, quarter: int) -> DataFrame:
    """Replace one quarter of the typed table folder/kind by the delivered rows, or by none; returns it as stored."""
    rows = read_table(spark, data_dir, f"fs_{kind}")
    path = f"{folder}/{kind}/year={year}/quarter={quarter}"
    rows.where(period_filter("source_file", year, quarter)).write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def typed_quarter_load(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4,
                       output_dir: str | None = None) -> DataFrame:
    """Load one quarter into the four typed tables and describe every column as stored.

    The quarter's own partition is overwritten, also by a load without rows;
    other quarters stay as they are.
    """
    folder = run_folder(spark, "typed_quarter_load", output_dir)
    reports = []
    for kind in KINDS:
        stored = load_quarter(spark, data_dir, folder, kind, year, quarter)
        cells = stored.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(stored.columns, 1)])).alias("cell"))
        values = cells.groupBy("cell.position", "cell.value").agg(F.count("*").alias("n"))
        counts = values.groupBy("position").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"), F.count("value").alias("n_distinct"))
        columns = spark.createDataFrame([(kind, i, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.schema, 1)],
                                        "table_name string, position int, column_name string, column_type string")
        reports.append(columns.join(counts, "position", "left").select(
            *columns.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_filled", "n_distinct")]))
    return reduce(DataFrame.union, reports)
