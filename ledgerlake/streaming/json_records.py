"""Continuous loading of JSON chunk files into one row per record.

Each micro-batch of files is parsed once with the batch operators
(``sources.json_files``): records of files that parse go to the record table,
files that do not parse go to the quarantine table. Both are written by
``foreachBatch`` into a folder named after the batch id with overwrite, so a
batch that is run again after a failure replaces its own output instead of
adding to it; the file source's checkpoint makes a restart resume after the
last committed batch, so no record is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions.json_text import accept_repeated_keys
from ledgerlake.sources.json_files import malformed_files, records
from ledgerlake.tables import path_exists, run_folder

FILES_SCHEMA = "path string, body string"
RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("element_index", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("record", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("body_chars", T.IntegerType())])


def _writer(records_path: str, quarantine_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records(batch).write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
        malformed_files(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()
    return write_batch


def start_json_record_load(spark: SparkSession, files_path: str, folder: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(files_path).writeStream
                    .option("checkpointLocation", f"{folder}/_checkpoint")
                    .foreachBatch(_writer(f"{folder}/records", f"{folder}/quarantine")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded records; none while no batch has run."""
    if not path_exists(spark, f"{folder}/records"):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records").select(*RECORD_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine").select(*QUARANTINE_SCHEMA.fieldNames())


def streaming_json_record_load(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Load the JSON file table as a stream until all input is processed; return the records."""
    folder = output_dir or run_folder(spark, "json_stream")
    # Braces make the path a pattern, which the file source accepts for a single file as well as for a folder.
    query = start_json_record_load(spark, f"{data_dir.rstrip('/')}/{{json_files}}.parquet", folder, files_per_batch)
    query.awaitTermination()
    return read_records(spark, folder)
