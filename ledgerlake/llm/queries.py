"""The operators applied to the corpus tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination, hard_negatives, language_id, line_dedup, near_duplicates, passage_dedup, periodic_runs, quality_rules,
    samples, sharding, token_lexicon, vector_duplicates,
)
from ledgerlake.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(128)]
TOKENIZER = "word_bpe_49k.json"


def _digest(parts: Column) -> Column:
    """Lower-case SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the others."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and their digest."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontamination.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _digest(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the tokenizer file in the folder TOKENIZER_DIR names: count and digests."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = token_lexicon.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 128."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "n_chars"])
    return sharding.assign_shards(docs, ["doc_id"], SHARDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule results and verdict for every document."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat a line kept elsewhere."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    repeated = line_dedup.find_repeated_lines(docs)
    counted = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    return counted.join(repeated, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("repeated_lines"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document; the smallest doc_id of each group is kept."""
    grouped = near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that an earlier document has too, and a digest of the rest."""
    cut = passage_dedup.cut_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Repetitions in every row of docs (doc_id, text): number, the longest one, and digests of all and of the text without them."""
    by_length = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    run_lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs).withColumn("longest", by_length)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"), F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label; the smallest vec_id of each group is kept."""
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return vector_duplicates.link_near_vectors(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def hundredth_anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the rows of vectors (vec_id, label, vector) whose vec_id is divisible by 100."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
