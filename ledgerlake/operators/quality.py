"""Declarative data-quality checks over the typed tables and the row-level facts.

A check is a predicate that marks failing rows; a table's checks are evaluated
together in one pass: each row gets the array of the rules it fails, which is
exploded into one violation row per (row, rule). Checks that need other rows
(uniqueness, foreign keys) first join a small per-key aggregate to the table,
so no key's rows ever have to be gathered in one place.

Conventions: bounds are inclusive; null passes every rule except not_null;
patterns must match the whole value, numbers being tested as their plain
decimal text; text compares exactly, case and white space included.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted values and patterns declared for the delivered files.
FISCAL_PERIODS = ["FY", "Q1", "Q2", "Q3", "Q4", "H1", "H2", "M9", "T1", "T2", "T3", "M8", "CY"]
STATEMENT_CODES = ["BS", "IS", "CF", "EQ", "CI", "UN", "CP", "SI"]
DATATYPES = ["monetary", "shares", "perShare", "percent", "integer", "decimal", "area", "pure",
             "mass", "monetaryPerVolume"]
SUB_PATTERNS = {
    "countryba": r"^[A-Z]{2}$",
    "stprba": r"^[A-Z]{2}$",
    "stprinc": r"^[A-Z]{2}$",
    "countryinc": r"^[A-Z]{2,3}$",
    "zipba": r"^[0-9A-Za-z -]+$",
    "fye": r"^((0?[1-9]|1[0-2])[0-3][0-9])$",
    "period": r"^[0-9]{8}$",
    "filed": r"^[0-9]{8}$",
    "aciks": r"^[0-9 ]*$",
}


def _whole(regex: str) -> str:
    """Anchor a declared ^...$ pattern to the whole text (Java's $ also matches before a final newline)."""
    body = regex[1:] if regex.startswith("^") else regex
    body = body[:-1] if body.endswith("$") else body
    return r"\A(?:" + body + r")\z"


def fails_not_null(c: str) -> Column:
    return F.col(c).isNull()


def fails_accepted(c: str, values) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(list(values))


def fails_range(c: str, low=None, high=None) -> Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (F.col(c) < low)
    if high is not None:
        cond = cond | (F.col(c) > high)
    return F.col(c).isNotNull() & cond


def fails_pattern(c: str, regex: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).cast("string").rlike(_whole(regex))


def fails_length(c: str, low: int, high: int) -> Column:
    n = F.length(F.col(c))
    return F.col(c).isNotNull() & ((n < low) | (n > high))


def fails_date_width(c: str) -> Column:
    return F.col(c).isNotNull() & (F.length(F.col(c).cast("string")) != 8)


@dataclass(frozen=True)
class Check:
    """One declared check: table, kind, checked columns and the rule it reports under."""

    table: str
    kind: str
    columns: tuple[str, ...]
    rule: str
    fails: Callable[[], Column] | None = None
    hand_written: bool = False

    @property
    def check_name(self) -> str:
        return f"{self.kind}:{','.join(self.columns)}"


def _nn(table, c, hand=False):
    return Check(table, "not_null", (c,), f"{c}_not_null", lambda: fails_not_null(c), hand)


def _acc(table, c, values, hand=False):
    return Check(table, "accepted", (c,), f"{c}_accepted", lambda: fails_accepted(c, values), hand)


def _rng(table, c, low=None, high=None, rule=None):
    return Check(table, "range", (c,), rule or f"{c}_range", lambda: fails_range(c, low, high))


def _pat(table, c, regex):
    return Check(table, "pattern", (c,), f"{c}_pattern", lambda: fails_pattern(c, regex))


NUM_CHECKS = [
    _nn("num", "adsh"), _nn("num", "tag"), _nn("num", "ddate"), _nn("num", "uom"),
    _rng("num", "qtrs", low=0, rule="qtrs_min"),
    _nn("num", "adsh", hand=True),
    Check("num", "date_width", ("ddate",), "ddate_width", lambda: fails_date_width("ddate"), True),
    Check("num", "foreign_key", ("adsh",), "adsh_in_sub", lambda: ~F.col("_in_sub"), True),
]

SUB_CHECKS = (
    [_nn("sub", c) for c in ("adsh", "cik", "name", "wksi", "form", "period", "filed", "accepted",
                             "prevrpt", "detail", "nciks", "source_file")]
    + [Check("sub", "unique", ("adsh",), "adsh_unique",
             lambda: F.col("adsh").isNotNull() & (F.col("_key_rows") > 1))]
    + [_rng("sub", "sic", 100, 9999), _rng("sub", "fy", 1900, 2100), _rng("sub", "nciks", low=1)]
    + [_acc("sub", c, [0, 1]) for c in ("wksi", "prevrpt", "detail")]
    + [_acc("sub", "fp", FISCAL_PERIODS)]
    + [_pat("sub", c, r) for c, r in SUB_PATTERNS.items()]
)

PRE_CHECKS = (
    [_nn("pre", c) for c in ("adsh", "report", "line", "tag", "version")]
    + [_acc("pre", "stmt", STATEMENT_CODES), _acc("pre", "inpth", [0, 1]),
       Check("pre", "length", ("plabel",), "plabel_length", lambda: fails_length("plabel", 1, 512))]
)
# The composite-key check reports groups, not rows; it is evaluated by pre_duplicate_keys.
PRE_KEY_CHECK = Check("pre", "composite_key", ("adsh", "report", "line"), "adsh_report_line_unique",
                      None, True)

TAG_CHECKS = (
    [_nn("tag", c) for c in ("tag", "version", "custom", "abstract", "datatype", "iord", "tlabel")]
    + [_acc("tag", "custom", [0, 1]), _acc("tag", "abstract", [0, 1]), _acc("tag", "iord", ["I", "D"]),
       _acc("tag", "crdr", ["C", "D"]), _acc("tag", "datatype", DATATYPES)]
    + [_nn("tag", "tag", True), _nn("tag", "version", True), _acc("tag", "crdr", ["C", "D"], True),
       _acc("tag", "datatype", DATATYPES, True), _acc("tag", "iord", ["I", "D"], True)]
)

FACT_NAMES = {"BS": "fact_balance_sheet", "IS": "fact_income_statement", "CF": "fact_cash_flow"}
FACT_CHECKS = [
    _nn("fact_balance_sheet", "adsh"), _nn("fact_balance_sheet", "tag"), _nn("fact_balance_sheet", "value"),
    Check("fact_balance_sheet", "unique", ("adsh",), "adsh_unique",
          lambda: F.col("adsh").isNotNull() & (F.col("_key_rows") > 1)),
    _nn("fact_income_statement", "adsh"), _nn("fact_income_statement", "value"),
    _nn("fact_cash_flow", "adsh"), _nn("fact_cash_flow", "value"),
]

ALL_CHECKS = NUM_CHECKS + TAG_CHECKS + SUB_CHECKS + PRE_CHECKS + [PRE_KEY_CHECK] + FACT_CHECKS


def distinct_rules(checks: list[Check]) -> list[Check]:
    """Each reported rule once (hand-written repeats of declared checks are dropped)."""
    seen, out = set(), []
    for c in checks:
        if c.fails is not None and (c.table, c.rule) not in seen:
            seen.add((c.table, c.rule))
            out.append(c)
    return out


def failed_rules(checks: list[Check]) -> Column:
    """Array of the names of the rules a row fails, in catalogue order, without repeats."""
    rules = distinct_rules(checks)
    return F.filter(F.array(*[F.when(c.fails(), F.lit(c.rule)) for c in rules]), lambda x: x.isNotNull())


def explode_violations(df: DataFrame, checks: list[Check], keep: list[str]) -> DataFrame:
    """One row per (row, failed rule), with the row's columns ``keep`` and ``rule``."""
    return df.select(*keep, F.explode(failed_rules(checks)).alias("rule"))


def with_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key_rows``: how many rows share this row's key (null keys counted as their own group).

    The counts are a grouped aggregation with partial counts before the
    shuffle, joined back on the key; the count table has one row per key, so
    a key holding a large share of the rows does not concentrate in one task.
    """
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_key_rows"))
    return df.join(counts, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")


def with_in_sub(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Add ``_in_sub``: whether some submission row in any period has the number's adsh."""
    keys = sub.select(F.col("adsh").alias("_s_adsh")).where(F.col("_s_adsh").isNotNull()).distinct()
    joined = num.join(keys, F.col("adsh") == F.col("_s_adsh"), "left")
    return joined.withColumn("_in_sub", F.col("_s_adsh").isNotNull()).drop("_s_adsh")


def num_violations(num: DataFrame, sub: DataFrame) -> DataFrame:
    return explode_violations(with_in_sub(num, sub), NUM_CHECKS, num.columns)


def num_failed_rules(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every number row with the sorted names of the rules it fails (empty when clean)."""
    return with_in_sub(num, sub).select(*num.columns, F.array_sort(failed_rules(NUM_CHECKS)).alias("failed_rules"))


def sub_violations(sub: DataFrame) -> DataFrame:
    return explode_violations(with_key_rows(sub, "adsh"), SUB_CHECKS, sub.columns)


def pre_violations(pre: DataFrame) -> DataFrame:
    return explode_violations(pre, PRE_CHECKS, pre.columns)


def tag_violations(tag: DataFrame) -> DataFrame:
    return explode_violations(tag, TAG_CHECKS, tag.columns)


def fact_violations(facts: DataFrame) -> DataFrame:
    """Violations of the fact checks over facts of all three statements (column ``stmt``).

    The uniqueness of adsh applies to the balance-sheet fact only; counts are
    taken over that fact's rows.
    """
    name = F.create_map(*[x for k, v in FACT_NAMES.items() for x in (F.lit(k), F.lit(v))])[F.col("stmt")]
    tagged = facts.withColumn("fact_table", name)
    bs = tagged.where(F.col("fact_table") == "fact_balance_sheet")
    counts = bs.groupBy(F.col("adsh").alias("_k")).agg(F.count(F.lit(1)).alias("_key_rows"))
    keyed = tagged.join(counts, (F.col("adsh") == F.col("_k")) & (F.col("fact_table") == "fact_balance_sheet"), "left")
    rules = []
    for table in FACT_NAMES.values():
        for c in distinct_rules([c for c in FACT_CHECKS if c.table == table]):
            rules.append(F.when((F.col("fact_table") == table) & c.fails(), F.lit(c.rule)))
    arr = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return keyed.select("fact_table", *facts.columns, F.explode(arr).alias("rule"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``; null keys group like values."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))


def orphan_numbers(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Number rows whose adsh is in no submission row; null adsh never matches, so it is kept."""
    keys = sub.select(F.col("adsh").alias("_s_adsh")).where(F.col("_s_adsh").isNotNull()).distinct()
    return num.join(keys, F.col("adsh") == F.col("_s_adsh"), "left_anti")


def bad_date_width(num: DataFrame) -> DataFrame:
    return num.where(fails_date_width("ddate"))
