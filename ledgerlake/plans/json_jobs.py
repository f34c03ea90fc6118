"""JSON jobs: record chunks from raw lines, chunk ingest with section views, period
bundles, and loads of converted JSON files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.json_text import accept_repeated_keys, as_array, array_at
from ledgerlake.functions.periods import label_quarter, label_year
from ledgerlake.operators.ordering import number_within_groups
from ledgerlake.schemas import KINDS, TABLE_OF_KIND
from ledgerlake.sources import json_files as jf
from ledgerlake.sources import raw_lines as rl
from ledgerlake.tables import path_exists, read_table, run_folder, small_tasks, write_partitioned

CHUNK_RECORDS = 200
BUNDLE_RECORDS = 1000
#: Documents in a staged file. Spark's Parquet reader holds those of one file in memory together.
STAGED_DOCUMENTS = 20


def _files(spark, data_dir):
    accept_repeated_keys(spark)
    return read_table(spark, data_dir, "json_files")


def json_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every JSON chunk file that parses as an array."""
    return jf.records(_files(spark, data_dir))


def json_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON period bundle that parses as an object, with its array lengths."""
    return jf.documents(_files(spark, data_dir))


def malformed_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON files whose body does not parse; record and document loads skip them."""
    return jf.malformed_files(_files(spark, data_dir))


def json_combined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance-sheet, cash-flow and income section views of loaded records, unioned."""
    recs = jf.records(_files(spark, data_dir))
    for name, view in zip(("JSON_BS", "JSON_CF", "JSON_IS"), jf.section_views(recs).values()):
        view.createOrReplaceTempView(name)
    combined = jf.combined_view(recs).select("section_type", "path", "element_index", "record")
    combined.createOrReplaceTempView("JSON_FV")
    return combined


def numbered_records(lines: DataFrame, scratch_path: str) -> DataFrame:
    """Raw records as JSON objects, numbered from 0 per (year, quarter, kind) by (archive, line_no)."""
    h = rl.materialize_headers(lines, f"{scratch_path}_headers")
    return number_within_groups(rl.json_records(lines, h), ["year", "quarter", "kind"], ["archive", "line_no"],
                                "record_no", scratch_path)


def chunk_records(numbered: DataFrame, n: int = CHUNK_RECORDS) -> DataFrame:
    """Group numbered records into JSON array chunks of n records in record order, with each record's archive and line."""
    keyed = numbered.withColumn("chunk_no", F.floor(F.col("record_no") / n).cast("int"))
    grouped = keyed.groupBy("year", "quarter", "kind", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("record_no", "archive", "line_no", "record"))).alias("_recs"))
    body = F.concat(F.lit("["), F.array_join(F.transform("_recs", lambda r: r["record"]), ","), F.lit("]"))
    return grouped.select(
        "year", "quarter", "kind", "chunk_no",
        F.concat("kind", F.lit("_"), F.col("chunk_no").cast("string"), F.lit(".json.gz")).alias("name"),
        F.size("_recs").cast("int").alias("n_records"),
        F.transform("_recs", lambda r: F.struct(r["archive"].alias("archive"), r["line_no"].alias("line_no"))).alias("origins"), body.alias("body"))


def write_documents(documents: DataFrame, folder: str, content: Callable[[DataFrame], DataFrame] = lambda bodies: bodies) -> DataFrame:
    """Write each body as a gzip text file of its own, and an index that names them; returns what is stored.

    documents has year, quarter, body and columns that describe it. Files lie
    side by side in one folder per period below ``<folder>/json``. Spark names
    them itself, so the table ``<folder>/index`` holds all other columns of
    documents, with the SHA-256 of the body to find the file by. Periods that
    are in the index already are skipped. The index is written last, so a
    period whose writing was stopped is written again. content is as for
    read_documents.
    """
    spark = documents.sparkSession
    index = f"{folder}/index"
    index_schema = T.StructType([f for f in documents.schema if f.name != "body"] + [T.StructField("sha256", T.StringType())])
    if path_exists(spark, index):
        done = spark.read.schema(index_schema).parquet(index).select("year", "quarter").distinct()
        documents = documents.join(done, ["year", "quarter"], "left_anti").select(*documents.columns)
    # Written once, so that files and index come from the same rows even if a task is repeated.
    with small_tasks(spark):
        documents.write.mode("overwrite").option("maxRecordsPerFile", STAGED_DOCUMENTS).parquet(f"{folder}/staged")
    staged = spark.read.schema(documents.schema).parquet(f"{folder}/staged")
    periods = staged.select("year", "quarter").distinct()
    with small_tasks(spark):
        (staged.select("year", "quarter", "body").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .option("compression", "gzip").option("maxRecordsPerFile", 1).partitionBy("year", "quarter").text(f"{folder}/json"))
    write_partitioned(staged.withColumn("sha256", F.sha2("body", 256)).select(*index_schema.fieldNames()), index, ["year", "quarter"], periods)
    return read_documents(spark, folder, index_schema, content)


def read_documents(spark: SparkSession, folder: str, index_schema: T.StructType, content: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stored documents with the columns that describe them and their content; a file that was damaged since is left out.

    content takes sha256 and body of every file and returns sha256 with what is
    wanted of the body. Only that is shuffled.
    """
    index = spark.read.schema(index_schema).parquet(f"{folder}/index")
    # The text reader takes no folder without files for one with periods.
    files = spark.createDataFrame([], "value string") if index.isEmpty() else spark.read.text(f"{folder}/json").select("value")
    # Files with equal bodies are interchangeable.
    found = content(files.select(F.sha2("value", 256).alias("sha256"), F.col("value").alias("body"))).dropDuplicates(["sha256"])
    return index.join(found, "sha256").select(*[c for c in index_schema.fieldNames() + found.columns if c != "sha256"])


def json_record_chunks(spark: SparkSession, data_dir: str, n: int = CHUNK_RECORDS,
                       output_dir: str | None = None) -> DataFrame:
    """Split each period's raw records of each kind into JSON array chunks of n records; returns the stored chunks."""
    folder = run_folder(spark, "json_chunks", output_dir)
    chunks = chunk_records(numbered_records(read_table(spark, data_dir, "tsv_lines"), f"{folder}/numbered"), n)
    return write_documents(chunks, folder).drop("origins")


def json_chunk_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      n: int = CHUNK_RECORDS) -> DataFrame:
    """Convert raw members to gzip JSON chunks, load one record per row, expose section views.

    Periods whose JSON output already exists below the output folder are
    skipped. Each record's archive and line are stored beside its chunk, so
    archives that arrive later never change them. Loaded records are registered
    as the views JSON_BS, JSON_CF and JSON_IS (identical and unfiltered) and
    their union JSON_FV, which is returned.
    """
    folder = run_folder(spark, "json_ingest", output_dir)
    stored = write_documents(chunk_records(numbered_records(read_table(spark, data_dir, "tsv_lines"), f"{folder}/numbered"), n), folder)
    records = stored.select("kind", "year", "quarter", "origins", F.posexplode(as_array(F.try_parse_json("body"))).alias("_at", "_record"))
    origin = F.col("origins")[F.col("_at")]
    recs = records.select("kind", "year", "quarter", origin["archive"].alias("archive"), origin["line_no"].alias("line_no"), F.to_json("_record").alias("record"))
    for name in ("JSON_BS", "JSON_CF", "JSON_IS"):
        recs.createOrReplaceTempView(name)
    combined = jf.combined_view(recs).select("section_type", "kind", "year", "quarter", "archive", "line_no", "record")
    combined.createOrReplaceTempView("JSON_FV")
    return combined


def bundle_documents(tables: dict[str, DataFrame], scratch_path: str, n: int = BUNDLE_RECORDS) -> DataFrame:
    """Spread each period's rows of each table over documents {num: [...], pre: [...], ...}.

    Records are JSON objects of all the row's columns (null kept as JSON
    null); repeated rows stay repeated. The records of each (period, kind) are
    numbered without gathering the group (any order), and record i goes to
    document i div n, so no document holds more than n records of a kind and
    a period has ceiling(largest kind count / n) documents.
    """
    parts = []
    for kind, df in tables.items():
        rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(df.select(label_year("source_file").alias("year"), label_quarter("source_file").alias("quarter"),
                               F.lit(kind).alias("kind"), rec.alias("record"))
                       .where(F.col("year").isNotNull()))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    numbered = number_within_groups(union, ["year", "quarter", "kind"], [], "record_no", scratch_path)
    keyed = numbered.withColumn("bundle_no", F.floor(F.col("record_no") / n).cast("int"))
    lists = [F.collect_list(F.when(F.col("kind") == k, F.col("record"))).alias(k) for k in KINDS]
    docs = keyed.groupBy("year", "quarter", "bundle_no").agg(*lists)
    pieces = []
    for i, k in enumerate(KINDS):
        pieces += [F.lit(("{" if i == 0 else "],") + f'"{k}":['), F.array_join(F.col(k), ",")]
    return docs.select("year", "quarter", "bundle_no", F.concat(*pieces, F.lit("]}")).alias("body"))


def json_bundle_ingest(spark: SparkSession, data_dir: str, n: int = BUNDLE_RECORDS,
                       output_dir: str | None = None) -> DataFrame:
    """Bundle each period's four datasets into bounded JSON documents, write and load them.

    Each document is written as its own file under its period; loading reads
    every file as one semi-structured row and skips documents that do not
    parse. Periods already stored below output_dir are skipped. Returns the
    per-document record counts.
    """
    folder = run_folder(spark, "json_bundles", output_dir)
    tables = {k: read_table(spark, data_dir, TABLE_OF_KIND[k]) for k in KINDS}
    counts = [F.size(array_at(F.col("_doc"), f"$.{k}")).cast("long").alias(f"n_{k}") for k in KINDS]

    def load(bodies: DataFrame) -> DataFrame:
        return bodies.withColumn("_doc", F.try_parse_json("body")).where(F.col("_doc").isNotNull()).select("sha256", *counts)

    with small_tasks(spark):
        documents = bundle_documents(tables, f"{folder}/numbered", n)
    return write_documents(documents, folder, load).select("year", "quarter", "bundle_no", *[f"n_{k}" for k in KINDS])
