"""Continuous ingestion of raw archive lines into the all-string raw tables.

The transformation is the batch one (``sources.raw_lines.raw_records``): it
is stateless per line, because a line's kind, period and fields depend only
on the line itself and header lines are recognised by ``line_no`` 0, so a
header never becomes a row whichever batch it arrives in. The file source
records which input files it has processed and the file sink commits each
batch once in its metadata log, both under the checkpoint folder, so a
restart resumes where it stopped and input seen again adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.ingest import RAW_SCHEMA
from ledgerlake.sources.raw_lines import raw_records
from ledgerlake.tables import path_exists, run_folder

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"


def start_raw_ingest(spark: SparkSession, lines_path: str, table_path: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream from Parquet files of archive lines into the raw table at table_path."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = raw_records(reader.parquet(lines_path))
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                    .partitionBy("kind", "year", "quarter").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw table; empty while no batch has written rows."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(table_path).select(*RAW_SCHEMA.fieldNames())


def streaming_raw_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Ingest the archive-line table as a stream until all input is processed; return the raw table."""
    folder = output_dir or run_folder(spark, "raw_stream")
    # Braces make the path a pattern, which the file source accepts for a single file as well as for a folder.
    query = start_raw_ingest(spark, f"{data_dir.rstrip('/')}/{{tsv_lines}}.parquet", f"{folder}/raw", f"{folder}/_checkpoint",
                             files_per_batch)
    query.awaitTermination()
    return read_raw_table(spark, f"{folder}/raw")
