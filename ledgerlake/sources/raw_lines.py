"""Raw lines of quarterly archives: raw tables, header binding, typing and load reports.

Input is a table of archive lines: ``archive`` (a name ending in YYYY_Qn.zip),
``member`` (sub.txt, num.txt, pre.txt, tag.txt, sometimes others), ``line_no``
(0 is the header) and ``line`` (tab-separated text without the newline).
Archives unpacked with ``sources.archives`` have this shape.

Lines split at every tab with no quoting (a double quote is an ordinary
character) after one trailing carriage return is removed; empty fields are
null. Typed loads bind fields to the member's header by name, so the three
historical column layouts of num.txt all land in one schema. Headers are one
row per (archive, member), joined to the data lines: Spark broadcasts that
small side when its measured size allows, otherwise joins by key with skewed
members split. Jobs write the header table to a scratch table first
(``materialize_headers``) so that Spark sees its real, measured size: without
that, the planner estimates both sides from the same input file and may pick
the data lines as the side to broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casting import empty_to_null, is_numeric_type, typed_field
from ledgerlake.functions.periods import archive_label, archive_quarter, archive_year
from ledgerlake.schemas import KIND_COLUMNS, KINDS, OPTIONAL_COLUMNS, names

MEMBERS = {f"{k}.txt": k for k in KINDS}
REQUIRED_MEMBERS = sorted(MEMBERS)


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def split_fields(c: Column) -> Column:
    """Split at every tab, keeping empty trailing fields."""
    return F.split(c, "\t", -1)


def kind_lines(lines: DataFrame) -> DataFrame:
    """Lines of the four data members with their kind, period and CR-stripped text."""
    return (lines.where(F.col("member").isin(list(MEMBERS)))
                 .withColumn("kind", F.regexp_extract("member", r"^(num|pre|sub|tag)\.txt$", 1))
                 .withColumn("year", archive_year("archive"))
                 .withColumn("quarter", archive_quarter("archive"))
                 .withColumn("text", strip_cr(F.col("line"))))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines: line_no above 0 and not empty once one trailing CR is removed."""
    return kind_lines(lines).where((F.col("line_no") > 0) & (F.col("text") != ""))


def raw_records(lines: DataFrame) -> DataFrame:
    """One all-string raw record per data line: fields split positionally, empty as null."""
    d = data_lines(lines)
    fields = F.transform(split_fields(F.col("text")), lambda x: F.when(x != "", x))
    return d.select("archive", "kind", "year", "quarter", "line_no",
                    F.size(fields).alias("n_fields"), fields.alias("fields"))


def headers(lines: DataFrame) -> DataFrame:
    """Header names of each (archive, member) of the four kinds: line 0 split at tabs."""
    return (kind_lines(lines).where(F.col("line_no") == 0)
                             .select("archive", "member", "kind", "year", "quarter",
                                     split_fields(F.col("text")).alias("header")))


def materialize_headers(lines: DataFrame, path: str) -> DataFrame:
    """Write the header table (one row per archive member) and read it back with its real size."""
    headers(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def bound_lines(lines: DataFrame, kind: str, header_table: DataFrame | None = None) -> DataFrame:
    """Data lines of one kind with the raw text field bound to each of the kind's columns.

    A field binds to the header name at its position; the first of repeated
    names wins. Columns the header lacks and fields past the end of the line
    are null; extra fields and unknown names are dropped. Empty fields are null.
    Returns archive, member, line_no, the header and one ``_raw_<column>`` per column.
    """
    cols = names(KIND_COLUMNS[kind])
    h = (header_table if header_table is not None else headers(lines)).where(F.col("kind") == kind).select(
        F.col("archive").alias("_h_archive"), F.col("member").alias("_h_member"), "header",
        *[F.array_position("header", c).alias(f"_pos_{c}") for c in cols])
    d = data_lines(lines).where(F.col("kind") == kind).select(
        "archive", "member", "line_no", split_fields(F.col("text")).alias("fields"))
    joined = d.join(h, (F.col("archive") == F.col("_h_archive")) & (F.col("member") == F.col("_h_member")))
    raw = [empty_to_null(F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("fields", F.col(f"_pos_{c}").cast("int"))))
           .alias(f"_raw_{c}") for c in cols]
    return joined.select("archive", "member", "line_no", "header", "fields", *raw)


def _all_columns() -> list[tuple[str, object]]:
    """Every column of the four kinds once, in first-seen order (no name has two types)."""
    seen: dict[str, object] = {}
    for k in KINDS:
        for c, t in KIND_COLUMNS[k]:
            seen.setdefault(c, t)
    return list(seen.items())


ALL_COLUMNS = _all_columns()


def bound_all(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Data lines of all four kinds bound by header name to the union of the kinds' columns.

    One join and one projection serve every kind: a column a kind does not
    have is simply absent from its headers and therefore null. Returns
    archive, member, kind, year, quarter, line_no, the header and field
    counts, and one ``_raw_<column>`` per column.
    """
    cols = [c for c, _ in ALL_COLUMNS]
    h = (header_table if header_table is not None else headers(lines)).select(
        F.col("archive").alias("_h_archive"), F.col("member").alias("_h_member"),
        F.size("header").alias("header_fields"), "header",
        *[F.array_position("header", c).alias(f"_pos_{c}") for c in cols])
    d = data_lines(lines).select("archive", "member", "kind", "year", "quarter", "line_no",
                                 split_fields(F.col("text")).alias("fields"))
    joined = d.join(h, (F.col("archive") == F.col("_h_archive")) & (F.col("member") == F.col("_h_member")))
    raw = [empty_to_null(F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("fields", F.col(f"_pos_{c}").cast("int"))))
           .alias(f"_raw_{c}") for c in cols]
    return joined.select("archive", "member", "kind", "year", "quarter", "line_no", "header", "header_fields",
                         F.size("fields").alias("line_fields"), *raw)


def typed_all(bound: DataFrame) -> DataFrame:
    """Typed columns of every kind from ``bound_all`` output, with each row's period, line and what its load lost.

    ``ragged`` tells lines whose field count differs from their header's;
    ``cast_nulls`` counts non-empty fields of the kind's numeric columns that
    typing made null.
    """
    typed = bound.select("kind", "year", "quarter", "archive", "line_no", *[f"_raw_{c}" for c, t in ALL_COLUMNS if is_numeric_type(t)],
                         *[typed_field(F.col(f"_raw_{c}"), t).alias(c) for c, t in ALL_COLUMNS],
                         archive_label("archive").alias("source_file"), (F.col("line_fields") != F.col("header_fields")).alias("ragged"))
    lost = [_of_kind(c) & F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c, t in ALL_COLUMNS if is_numeric_type(t)]
    return typed.select("kind", "year", "quarter", "archive", "line_no", *[c for c, _ in ALL_COLUMNS], "source_file", "ragged",
                        reduce(add, (x.cast("long") for x in lost)).alias("cast_nulls"))


def _of_kind(column: str) -> Column:
    """Whether a row's kind has the column."""
    return F.col("kind").isin([k for k in KINDS if column in names(KIND_COLUMNS[k])])


def typed_load(lines: DataFrame, kind: str, header_table: DataFrame | None = None) -> DataFrame:
    """Data lines of one kind typed into the kind's schema by header name, with lineage.

    Whole-number columns take the trimmed field when it denotes a whole number
    in range; amounts take the trimmed field as a decimal; text is kept exactly.
    ``source_file`` is the archive's period label 'YYYYqN'.
    """
    b = bound_lines(lines, kind, header_table)
    typed = [typed_field(F.col(f"_raw_{c}"), t).alias(c) for c, t in KIND_COLUMNS[kind]]
    return b.select("archive", "line_no", *typed, archive_label("archive").alias("source_file"))


def cast_failures(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Every non-empty bound field of a numeric column that typing turned into null."""
    cells = F.array(*[F.when(_of_kind(c) & typed_field(F.col(f"_raw_{c}"), t).isNull(),
                             F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value")))
                      for c, t in ALL_COLUMNS if is_numeric_type(t)])
    return (bound_all(lines, header_table).select("archive", "member", "line_no", F.explode(cells).alias("cell"))
            .where(F.col("cell.raw_value").isNotNull()).select("archive", "member", "line_no", "cell.column_name", "cell.raw_value"))


def ragged_rows(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Data lines whose tab-separated field count differs from their header's."""
    h = (header_table if header_table is not None else headers(lines)).select(F.col("archive").alias("_h_archive"), F.col("member").alias("_h_member"),
                              F.size("header").alias("header_fields"))
    d = data_lines(lines).select("archive", "member", "line_no", F.size(split_fields(F.col("text"))).alias("line_fields"))
    joined = d.join(h, (F.col("archive") == F.col("_h_archive")) & (F.col("member") == F.col("_h_member")))
    return (joined.where(F.col("line_fields") != F.col("header_fields"))
                  .select("archive", "member", "line_no", F.col("header_fields").cast("int"),
                          F.col("line_fields").cast("int")))


def _kind_literal(mapping: dict[str, list[str]]) -> Column:
    """Map from kind to a list of names, as a literal column."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.array(*[F.lit(n) for n in v]))])


def header_conformance(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Each data file's header against its kind's expected columns (sorted name lists)."""
    expected = {k: names(KIND_COLUMNS[k]) for k in KINDS}
    required = {k: [c for c in expected[k] if c not in OPTIONAL_COLUMNS[k]] for k in KINDS}
    h = header_table if header_table is not None else headers(lines)
    exp_all, exp_req = _kind_literal(expected)[F.col("kind")], _kind_literal(required)[F.col("kind")]
    repeated = F.filter(F.array_distinct("header"),
                        lambda x: F.size(F.filter(F.col("header"), lambda y: y == x)) > 1)
    out = h.select("archive", "member",
                   F.array_sort(F.array_except(exp_req, "header")).alias("missing"),
                   F.array_sort(F.array_except("header", exp_all)).alias("unexpected"),
                   F.array_sort(repeated).alias("repeated"))
    return out.withColumn("conforms", (F.size("missing") == 0) & (F.size("unexpected") == 0)
                          & (F.size("repeated") == 0))


def archive_members(lines: DataFrame) -> DataFrame:
    """Members present in each archive and which of the four data files are missing or extra."""
    present = lines.select("archive", "member").distinct()
    grouped = present.groupBy("archive").agg(F.array_sort(F.collect_set("member")).alias("members"))
    required = F.array(*[F.lit(m) for m in REQUIRED_MEMBERS])
    return grouped.select(
        "archive", archive_year("archive").alias("year"), archive_quarter("archive").alias("quarter"),
        "members", F.array_sort(F.array_except(required, "members")).alias("missing"),
        F.array_sort(F.array_except("members", required)).alias("extra"),
    ).withColumn("complete", F.size("missing") == 0)


class IncompleteArchiveError(ValueError):
    """An archive lacks one or more of the four required data files."""


def require_complete(members: DataFrame) -> None:
    """Raise, naming the missing members, if any listed archive is incomplete.

    ``members`` is the output of ``archive_members`` (one row per archive).
    """
    bad = members.where(~F.col("complete")).select("archive", "missing").collect()
    if bad:
        detail = "; ".join(f"{r.archive}: missing {', '.join(r.missing)}" for r in bad)
        raise IncompleteArchiveError(f"incomplete archives: {detail}")


def complete_archive_lines(lines: DataFrame) -> DataFrame:
    """Lines of the archives that hold all four data files (the others load nothing)."""
    ok = archive_members(lines).where(F.col("complete")).select(F.col("archive").alias("_ok_archive"))
    return lines.join(ok, F.col("archive") == F.col("_ok_archive"), "left_semi")


def member_report(header_table: DataFrame, typed: DataFrame) -> DataFrame:
    """Per (archive, member) of the four kinds: data lines, ragged lines, cast nulls, unknown names.

    typed is ``typed_all`` output, or a stored table with its columns archive,
    kind, ragged and cast_nulls; the three counts come from one aggregation.
    """
    counts = typed.groupBy("archive", F.concat("kind", F.lit(".txt")).alias("member")).agg(
        F.count(F.lit(1)).alias("data_lines"), F.sum(F.col("ragged").cast("long")).alias("ragged_lines"), F.sum("cast_nulls").alias("cast_nulls"))
    expected = _kind_literal({k: names(KIND_COLUMNS[k]) for k in KINDS})[F.col("kind")]
    base = header_table.select("archive", "member", "year", "quarter", F.array_sort(F.array_except("header", expected)).alias("unknown_columns"))
    return base.join(counts, ["archive", "member"], "left").select(
        "archive", "member", "year", "quarter",
        *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ("data_lines", "ragged_lines", "cast_nulls")], "unknown_columns")


def json_records(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """One JSON object per data line, keyed by the member's header names, values as strings.

    The first of repeated header names wins; missing and empty fields are
    JSON null; extra fields are dropped.
    """
    h = (header_table if header_table is not None else headers(lines)).select(
        F.col("archive").alias("_h_archive"), F.col("member").alias("_h_member"),
        "header", F.array_distinct("header").alias("keys"))
    d = data_lines(lines).select("archive", "member", "kind", "year", "quarter", "line_no",
                                 split_fields(F.col("text")).alias("fields"))
    joined = d.join(h, (F.col("archive") == F.col("_h_archive")) & (F.col("member") == F.col("_h_member")))
    values = F.transform("keys", lambda k: empty_to_null(
        F.try_element_at(F.col("fields"), F.array_position(F.col("header"), k).cast("int"))))
    return joined.select("archive", "kind", "year", "quarter", "line_no",
                         F.to_json(F.map_from_arrays("keys", values)).alias("record"))


def split_quoted_fields(c: Column) -> Column:
    """Fields of a tab-separated line, where a whole field in double quotes may hold tabs and doubled quotes.

    A field counts as quoted only if its closing quote stands directly before a
    tab or the line's end; any other double quote is an ordinary character, so a
    stray one never swallows the fields after it.
    """
    quoted = r'"[^"]*+(?:""[^"]*+)*+"(?=\t|\z)'
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), c), F.lit(r"\t(" + quoted + r"|[^\t]*+)"), 1)
    closed = lambda f: F.concat(F.lit("\t"), f).rlike(r"\A\t" + quoted)
    return F.transform(fields, lambda f: F.when(closed(f), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def quoted_records(lines: DataFrame) -> DataFrame:
    """Each data line as a JSON object from header name to field text, quoted fields honoured.

    The first of repeated header names wins, missing and empty fields are null,
    and fields beyond the header are dropped. A member without a header line
    gives empty objects.
    """
    head = kind_lines(lines).where(F.col("line_no") == 0).select(
        F.col("archive").alias("_h_archive"), F.col("member").alias("_h_member"), split_quoted_fields(F.col("text")).alias("header"))
    rows = data_lines(lines).select("archive", "member", "line_no", split_quoted_fields(F.col("text")).alias("fields"))
    joined = rows.join(head, (F.col("archive") == F.col("_h_archive")) & (F.col("member") == F.col("_h_member")), "left")
    field = lambda name: empty_to_null(F.get("fields", (F.array_position("header", name) - 1).cast("int")))
    names_ = F.array_distinct(F.coalesce("header", F.array().cast("array<string>")))
    record = F.map_from_arrays(names_, F.transform(names_, field))
    return joined.select("archive", "member", "line_no", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))
