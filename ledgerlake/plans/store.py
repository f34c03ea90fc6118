"""The consolidated store: everything that was delivered, in whatever form, in one table per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.json_text import accept_repeated_keys
from ledgerlake.functions.periods import with_period
from ledgerlake.operators.consolidation import consolidate
from ledgerlake.plans.ingest import lines_and_headers
from ledgerlake.schemas import KINDS, NUM_SCHEMA, TABLE_OF_KIND
from ledgerlake.sources import json_files
from ledgerlake.tables import read_table, run_folder, write_partitioned


def consolidated_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed tables, archive lines and JSON records into one table per kind; returns the number table.

    ``<folder>/<kind>`` holds the kind's rows partitioned by period, with every
    column that any of the inputs has; origin tells the input. The number of
    rows is the sum of the inputs'.
    """
    accept_repeated_keys(spark)
    folder = run_folder(spark, "consolidated_store", output_dir)
    archive_lines, headers = lines_and_headers(spark, data_dir, folder)
    json_files.objects_by_kind(read_table(spark, data_dir, "json_files")).write.mode("overwrite").partitionBy("kind").parquet(f"{folder}/json_objects")
    records = spark.read.schema("path string, record string, kind string").parquet(f"{folder}/json_objects")
    for kind in KINDS:
        rows = consolidate(read_table(spark, data_dir, TABLE_OF_KIND[kind]), archive_lines, headers, records.where(F.col("kind") == kind).drop("kind"), kind)
        write_partitioned(with_period(rows), f"{folder}/{kind}", ["year", "quarter"])
    return spark.read.parquet(f"{folder}/num").select("origin", *NUM_SCHEMA.fieldNames())
