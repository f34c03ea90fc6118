"""One table per kind from inputs whose columns differ: typed tables, archive lines and JSON records.

Columns align by name, never by position. The kind's own columns have their
declared types in every input; any further column that some input has is kept as
text, and a column that an input lacks is null there. Every input row stays a
row of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casting import empty_to_null, typed_field
from ledgerlake.functions.periods import archive_label
from ledgerlake.schemas import KIND_COLUMNS, names
from ledgerlake.sources.raw_lines import bound_lines

#: Columns that tell where a row comes from; a further column of the same name gets another one.
ORIGIN_COLUMNS = ["origin", "source_file", "archive", "line_no", "path", "year", "quarter"]


def further_columns(found: DataFrame, kind: str) -> dict[str, str]:
    """Names outside the kind's columns in the one column of found, each with the column that will hold it.

    Spark tells columns apart without regard to case, so a name that differs
    only in case from an earlier one gets a number. Blank names are no columns.
    """
    known = names(KIND_COLUMNS[kind])
    taken, columns = {c.lower() for c in known + ORIGIN_COLUMNS}, {}
    # As many names as file layouts have, however many files there are.
    for (name,) in found.toDF("name").where((F.trim("name") != "") & ~F.col("name").isin(known)).distinct().orderBy("name").collect():
        column, k = name, 2
        while column.lower() in taken:
            column, k = f"{name}_{k}", k + 1
        taken.add(column.lower())
        columns[name] = column
    return columns


def _columns(kind: str, text: dict[str, Column], further: dict[str, Column]) -> list[Column]:
    typed = [typed_field(text[c], t).alias(c) for c, t in KIND_COLUMNS[kind]]
    return typed + [value.alias(column) for column, value in further.items()]


def from_table(table: DataFrame, kind: str, further: dict[str, str]) -> DataFrame:
    """Rows of a typed table; its own further columns become text."""
    extra = [F.col(f"`{name}`").cast("string").alias(column) for name, column in further.items() if name in table.columns]
    return table.select(F.lit("table").alias("origin"), *[F.col(c).cast(t).alias(c) for c, t in KIND_COLUMNS[kind]], "source_file", *extra)


def from_archives(lines: DataFrame, kind: str, header_table: DataFrame, further: dict[str, str]) -> DataFrame:
    """Data lines of archives, bound to columns by their member's header."""
    field = lambda name: empty_to_null(F.get("fields", (F.array_position("header", name) - 1).cast("int")))
    text = {c: F.col(f"_raw_{c}") for c in names(KIND_COLUMNS[kind])}
    return bound_lines(lines, kind, header_table).select(
        F.lit("archive").alias("origin"), *_columns(kind, text, {column: field(name) for name, column in further.items()}),
        archive_label("archive").alias("source_file"), "archive", "line_no")


def from_json_records(records: DataFrame, kind: str, further: dict[str, str]) -> DataFrame:
    """JSON objects (path, record) of one kind; numbers in them are typed by the rules for archive fields."""
    value = lambda name: F.col("_values")[F.lit(name)]
    return records.withColumn("_values", F.from_json("record", "map<string,string>")).select(
        F.lit("json").alias("origin"), *_columns(kind, {c: value(c) for c in names(KIND_COLUMNS[kind])}, {column: value(name) for name, column in further.items()}),
        F.nullif(F.regexp_extract("path", r"/([0-9]{4}q[1-4])/", 1), F.lit("")).alias("source_file"), "path")


def consolidate(table: DataFrame, lines: DataFrame, header_table: DataFrame, records: DataFrame, kind: str) -> DataFrame:
    """All rows of the three inputs of one kind with the columns of all of them."""
    found = header_table.where(F.col("kind") == kind).select(F.explode("header")).union(records.select(F.explode(F.json_object_keys("record"))))
    further = further_columns(found.union(table.sparkSession.createDataFrame([(c,) for c in table.columns if c != "source_file"], "name string")), kind)
    parts = from_table(table, kind, further), from_archives(lines, kind, header_table, further), from_json_records(records, kind, further)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
