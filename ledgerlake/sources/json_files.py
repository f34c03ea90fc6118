"""Loading converted JSON files: record chunks, period bundles, malformed files, section views.

Input is a table of files as text: ``path`` and ``body``. Chunk files
(paths containing '/json/') hold a JSON array of records of one kind, the
kind being the file name's text before its last '_'; bundle files (paths
containing '/bundles/') hold one object {num: [...], pre: [...], sub: [...],
tag: [...]}. A file is parsed once into a variant; files that do not parse
are quarantined and give no records or documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json_text import array_at, as_array, is_object_text, nan_as_null, parse_whole

SECTIONS = ("Balance Sheet", "Cash Flow", "Income Statement")
BUNDLE_KINDS = ("num", "pre", "sub", "tag")


def parsed_files(files: DataFrame) -> DataFrame:
    """Files with their normalised text and parsed variant (null when the body is not JSON)."""
    clean = nan_as_null(F.col("body"))
    return files.select("path", "body", clean.alias("_text")).withColumn("_doc", parse_whole(F.col("_text")))


def malformed_files(files: DataFrame) -> DataFrame:
    """Files whose body does not parse as JSON (bare NaN counts as valid)."""
    return (parsed_files(files).where(F.col("_doc").isNull())
                               .select("path", F.length("body").cast("int").alias("body_chars")))


def file_kind(path) -> "F.Column":
    """Kind of a chunk file: its file name's text before the last '_'."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"^(.*)_[^_]*$", 1)


def records(files: DataFrame) -> DataFrame:
    """One row per element of every chunk file that parses as a JSON array."""
    chunks = parsed_files(files.where(F.col("path").contains("/json/")))
    return (chunks.select("path", F.posexplode(as_array(F.col("_doc"))).alias("element_index", "_el"))
                  .select("path", F.col("element_index").cast("int"), file_kind(F.col("path")).alias("kind"),
                          F.to_json("_el").alias("record")))


def documents(files: DataFrame) -> DataFrame:
    """One row per bundle file that parses as a JSON object, with its array lengths per kind."""
    bundles = parsed_files(files.where(F.col("path").contains("/bundles/")))
    docs = bundles.where(F.col("_doc").isNotNull() & is_object_text(F.col("_text")))
    counts = []
    for k in BUNDLE_KINDS:
        arr = array_at(F.col("_doc"), f"$.{k}")
        counts.append(F.when(arr.isNotNull(), F.size(arr)).cast("int").alias(f"n_{k}"))
    return docs.select("path", *counts, F.to_json("_doc").alias("doc"))


def objects_by_kind(files: DataFrame) -> DataFrame:
    """Every JSON object of chunk files and of the arrays in bundles, with its kind: path, kind, record."""
    parsed = parsed_files(files)
    chunks = parsed.where(F.col("path").contains("/json/")).select("path", file_kind(F.col("path")).alias("kind"), F.explode(as_array(F.col("_doc"))).alias("_el"))
    bundles = parsed.where(F.col("path").contains("/bundles/") & is_object_text(F.col("_text")))
    arrays = F.map_from_arrays(F.array(*map(F.lit, BUNDLE_KINDS)), F.array(*[array_at(F.col("_doc"), f"$.{k}") for k in BUNDLE_KINDS]))
    bundled = bundles.select("path", F.explode(arrays).alias("kind", "_array")).select("path", "kind", F.explode("_array").alias("_el"))
    return chunks.union(bundled).select("path", "kind", F.to_json("_el").alias("record")).where(F.col("record").startswith("{"))


SECTION_STATEMENTS = {"Balance Sheet": "BS", "Cash Flow": "CF", "Income Statement": "IS"}


def section_views(recs: DataFrame, route_by_stmt: bool = False) -> dict[str, DataFrame]:
    """The balance-sheet, cash-flow and income views.

    By default each view is every record, unfiltered. With ``route_by_stmt``
    a view keeps only records whose ``stmt`` field is its statement code.
    """
    if not route_by_stmt:
        return {s: recs for s in SECTIONS}
    stmt = F.get_json_object(F.col("record"), "$.stmt")
    return {s: recs.where(stmt == F.lit(code)) for s, code in SECTION_STATEMENTS.items()}


def combined_view(recs: DataFrame, route_by_stmt: bool = False) -> DataFrame:
    """Union of the three section views, each copy tagged with its section_type."""
    if route_by_stmt:
        stmt = F.get_json_object(F.col("record"), "$.stmt")
        section = F.create_map(*[x for s, c in SECTION_STATEMENTS.items() for x in (F.lit(c), F.lit(s))])[stmt]
        return recs.select(section.alias("section_type"), *recs.columns).where(F.col("section_type").isNotNull())
    tags = F.array(*[F.lit(s) for s in SECTIONS])
    return recs.select(F.explode(tags).alias("section_type"), *recs.columns)
