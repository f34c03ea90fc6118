"""Ingest jobs over raw archive lines: raw tables, typed tables and load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import KIND_COLUMNS, KINDS, struct_of
from ledgerlake.sources import raw_lines as rl
from ledgerlake.tables import path_exists, read_back, read_table, run_folder, write_partitioned

RAW_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("line_no", T.LongType()), T.StructField("n_fields", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def typed_table_schema(kind: str) -> T.StructType:
    """Schema of a written typed table: the kind's columns, source_file, then year and quarter."""
    return struct_of(KIND_COLUMNS[kind] + [("source_file", T.StringType()), ("year", T.IntegerType()),
                                           ("quarter", T.IntegerType())])


def read_typed_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A written typed table with its declared schema; empty when nothing was written for the kind."""
    schema = typed_table_schema(kind)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive-line table."""
    return read_table(spark, data_dir, "tsv_lines")


def lines_and_headers(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Archive lines plus their header table, written once below folder (see raw_lines)."""
    archive_lines = lines(spark, data_dir)
    return archive_lines, rl.materialize_headers(archive_lines, f"{folder}/headers")


def _scratch(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


def write_raw_tables(spark: SparkSession, archive_lines: DataFrame, path: str, periods: DataFrame | None = None) -> DataFrame:
    """Write one all-string raw table per kind and period (partitions kind/year/quarter).

    The lines make up the whole tables, or with periods (year, quarter) only
    these; others stay. A rerun after a failure rewrites the same partitions.
    """
    write_partitioned(rl.raw_records(archive_lines), path, ["kind", "year", "quarter"], periods)
    return read_back(spark, path, RAW_SCHEMA)


def quarter_raw_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unpack archive lines into all-string raw tables per kind and period; return them."""
    path = f"{run_folder(spark, 'raw_tables', output_dir)}/raw"
    return write_raw_tables(spark, lines(spark, data_dir), path)


def typed_num_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number files of all archives typed into the number schema by header name."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "typed_num"))
    return rl.typed_load(archive_lines, "num", h)


def typed_sub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission files typed by header name; codes and zip texts stay intact."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "typed_sub"))
    return rl.typed_load(archive_lines, "sub", h)


def typed_pre_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presentation files typed by header name; repeated and unknown names resolved."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "typed_pre"))
    return rl.typed_load(archive_lines, "pre", h)


def typed_tag_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy files typed by header name."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "typed_tag"))
    return rl.typed_load(archive_lines, "tag", h)


def header_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data file's header against the expected columns of its kind."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "header_conformance"))
    return rl.header_conformance(archive_lines, h)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty numeric fields that typing turned into null, across all four kinds."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "cast_failures"))
    return rl.cast_failures(archive_lines, h)


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    archive_lines, h = lines_and_headers(spark, data_dir, _scratch(spark, "ragged_rows"))
    return rl.ragged_rows(archive_lines, h)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each archive and the required data files it lacks."""
    return rl.archive_members(lines(spark, data_dir))


REPORT_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("data_lines", T.LongType()), T.StructField("ragged_lines", T.LongType()),
    T.StructField("cast_nulls", T.LongType()), T.StructField("unknown_columns", T.ArrayType(T.StringType())),
])


def write_typed_tables(spark: SparkSession, archive_lines: DataFrame, folder: str, header_table: DataFrame | None = None,
                       periods: DataFrame | None = None) -> dict[str, str]:
    """Write typed num, sub, pre and tag tables (partitioned by period) from complete archives.

    All four kinds are bound and typed in one pass and written once,
    partitioned by kind, year and quarter; the folder ``kind=<k>`` is the
    typed table of kind k (read it with ``typed_table_schema(k)``). Rows also
    keep their archive and line, and what typing lost. An archive lacking one of
    the four data files is treated as failed and contributes no rows. The
    lines make up the whole tables, or with periods (year, quarter) only these.
    """
    complete = rl.complete_archive_lines(archive_lines)
    if header_table is None:
        header_table = rl.materialize_headers(complete, f"{folder}/_headers")
    typed = rl.typed_all(rl.bound_all(complete, header_table))
    write_partitioned(typed, f"{folder}/typed", ["kind", "year", "quarter"], periods)
    return {k: f"{folder}/typed/kind={k}" for k in KINDS}


def archive_to_typed_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert archives into typed tables per kind and period; return the per-member load report.

    The report counts what the tables store; only lines of incomplete archives,
    which are in no table, are typed for it.
    """
    folder = run_folder(spark, "typed_tables", output_dir)
    archive_lines, h = lines_and_headers(spark, data_dir, folder)
    write_typed_tables(spark, archive_lines, folder, h)
    checked = ["archive", "kind", "ragged", "cast_nulls"]
    stored = spark.read.schema("archive string, kind string, ragged boolean, cast_nulls long").parquet(f"{folder}/typed").select(*checked)
    failed = archive_lines.join(rl.archive_members(archive_lines).where("not complete").select("archive"), "archive", "left_semi")
    report = rl.member_report(h, stored.union(rl.typed_all(rl.bound_all(failed, h)).select(*checked)))
    report.write.mode("overwrite").parquet(f"{folder}/load_report")
    return read_back(spark, f"{folder}/load_report", REPORT_SCHEMA)


def load_archive(spark: SparkSession, data_dir: str, archive: str, output_dir: str | None = None) -> dict[str, str]:
    """Load one archive into typed tables, refusing it when a required data file is missing.

    Raises ``IncompleteArchiveError`` naming the missing members; otherwise
    writes the archive's typed tables (partitioned by period, replacing a
    previous load of the same period) and returns their paths.
    """
    one = lines(spark, data_dir).where(F.col("archive") == archive)
    members = rl.archive_members(one)
    rl.require_complete(members)
    return write_typed_tables(spark, one, run_folder(spark, "archive_load", output_dir), periods=members.select("year", "quarter"))


def quoted_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line bound to its member's header as a JSON record, with quoted fields honoured."""
    return rl.quoted_records(lines(spark, data_dir))
