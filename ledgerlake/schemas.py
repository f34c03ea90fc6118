"""Typed schemas of the four filing datasets and the column lists built on them.

Dates are kept as yyyymmdd numbers (LongType) so that width checks can see
malformed values; one-digit flags stay IntegerType so that accepted-value
checks can see values other than 0 and 1; amounts are DECIMAL(38,10).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
AMOUNT = T.DecimalType(38, 10)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Columns of each delivered file, in declared order, with their Spark types.
NUM_COLUMNS = [
    ("adsh", S), ("tag", S), ("version", S), ("ddate", L), ("qtrs", L), ("uom", S),
    ("segments", S), ("coreg", S), ("value", AMOUNT), ("footnote", S),
]
PRE_COLUMNS = [
    ("adsh", S), ("report", L), ("line", L), ("stmt", S), ("inpth", I), ("rfile", S),
    ("tag", S), ("version", S), ("plabel", S), ("negating", I),
]
SUB_COLUMNS = [
    ("adsh", S), ("cik", L), ("name", S), ("sic", L), ("countryba", S), ("stprba", S),
    ("cityba", S), ("zipba", S), ("bas1", S), ("bas2", S), ("baph", S), ("countryma", S),
    ("stprma", S), ("cityma", S), ("zipma", S), ("mas1", S), ("mas2", S),
    ("countryinc", S), ("stprinc", S), ("ein", L), ("former", S), ("changed", L),
    ("afs", S), ("wksi", I), ("fye", L), ("form", S), ("period", L), ("fy", L), ("fp", S),
    ("filed", L), ("accepted", S), ("prevrpt", I), ("detail", I), ("instance", S),
    ("nciks", L), ("aciks", S),
]
TAG_COLUMNS = [
    ("tag", S), ("version", S), ("custom", I), ("abstract", I), ("datatype", S),
    ("iord", S), ("crdr", S), ("tlabel", S), ("doc", S),
]

KIND_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "num": NUM_COLUMNS, "pre": PRE_COLUMNS, "sub": SUB_COLUMNS, "tag": TAG_COLUMNS,
}
KINDS = ("num", "pre", "sub", "tag")

# Columns a header may lack without being out of line with its kind.
OPTIONAL_COLUMNS = {"num": ("segments",), "pre": (), "sub": (), "tag": ()}

LINEAGE = ("source_file", S)

NUM_SCHEMA = _struct(NUM_COLUMNS + [LINEAGE])
PRE_SCHEMA = _struct(PRE_COLUMNS + [LINEAGE])
SUB_SCHEMA = _struct(SUB_COLUMNS + [LINEAGE])
TAG_SCHEMA = _struct(TAG_COLUMNS + [LINEAGE])
KIND_SCHEMAS = {"num": NUM_SCHEMA, "pre": PRE_SCHEMA, "sub": SUB_SCHEMA, "tag": TAG_SCHEMA}

# Table names of the typed datasets as they are stored.
TABLE_OF_KIND = {"num": "fs_num", "pre": "fs_pre", "sub": "fs_sub", "tag": "fs_tag"}

PERIOD_COLUMNS = [("year", I), ("quarter", I)]

# Row-level statement fact: one number paired with one printed line.
FACT_COLUMNS = [("adsh", S), ("tag", S), ("value", AMOUNT), ("stmt", S), ("plabel", S)] + PERIOD_COLUMNS
FACT_SCHEMA = _struct(FACT_COLUMNS)

# Denormalised statement line: number + filing + presentation attributes.
LINE_COLUMNS = [
    ("adsh", S), ("cik", L), ("company_name", S), ("filing_date", L), ("fiscal_year", L),
    ("fiscal_period", S), ("tag", S), ("unit_of_measure", S), ("report_date", L),
    ("qtrs", L), ("statement_type", S), ("plabel", S), ("value", AMOUNT),
] + PERIOD_COLUMNS

# The twelve descriptive grouping columns of a statement mart.
MART_KEYS = [
    "adsh", "cik", "company_name", "filing_date", "fiscal_year", "fiscal_period", "tag",
    "unit_of_measure", "report_date", "qtrs", "statement_type", "plabel",
]
MART_COLUMNS = [c for c in LINE_COLUMNS if c[0] != "value"] + [("total_value", AMOUNT)]
MART_SCHEMA = _struct(MART_COLUMNS)


def names(cols: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, _ in cols]


def struct_of(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return _struct(cols)
