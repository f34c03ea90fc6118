"""Statement facts, filing totals, share-of-total metrics, denormalised lines and marts.

All joins are equi-joins on (adsh[, tag], period); the period comes from each
row's delivery label, and rows whose labels are unreadable share one period.
Spark chooses the join algorithm at run time (AQE): the presentation and
submission sides are broadcast only when their measured size is below the
broadcast threshold, otherwise a sort-merge join is used, with skewed
partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_filter
from ledgerlake.operators.staging import PERIOD_KEY, period_key_of, stage_num, stage_pre, with_period_key
from ledgerlake.schemas import MART_KEYS

STATEMENTS = ("BS", "IS", "CF")
FACT_OUTPUT = ["adsh", "tag", "value", "stmt", "plabel", "year", "quarter"]
MART_OUTPUT = MART_KEYS + ["year", "quarter", "total_value"]


def in_period(df: DataFrame, period: tuple[int, int] | None, label: str = "source_file") -> DataFrame:
    """Keep rows delivered in the period; the label test is pushed into the Parquet scan."""
    return df if period is None else df.where(period_filter(label, *period))


def _lines_of(pre: DataFrame, stmts, period: tuple[int, int] | None = None) -> DataFrame:
    """Presentation lines of the given statements with their period key (case-sensitive stmt)."""
    lines = with_period_key(stage_pre(in_period(pre, period))).where(F.col("stmt").isin(list(stmts)))
    return lines.select(
        F.col("adsh").alias("_l_adsh"), F.col("tag").alias("_l_tag"), F.col("version").alias("_l_version"),
        F.col(PERIOD_KEY).alias("_l_pk"), "stmt", "plabel")


def _line_match(match_version: bool):
    cond = ((F.col("adsh") == F.col("_l_adsh")) & (F.col("tag") == F.col("_l_tag"))
            & (F.col(PERIOD_KEY) == F.col("_l_pk")))
    return cond & (F.col("version") == F.col("_l_version")) if match_version else cond


def statement_facts(num: DataFrame, pre: DataFrame, stmts=("BS",),
                    period: tuple[int, int] | None = None, value_default=-1,
                    match_version: bool = False) -> DataFrame:
    """Row-level fact: every staged number paired with every line printing its concept.

    Pairs share adsh, tag and period; version is ignored unless
    ``match_version``, so a concept printed on k lines gives k rows, and
    repeated rows multiply. Null adsh or tag never match. ``stmts`` selects
    the statements (exact, case-sensitive codes). With ``period`` both inputs
    are filtered before the join.
    """
    staged = with_period_key(stage_num(in_period(num, period), value_default=value_default)).select(
        "adsh", "tag", "version", "value", "year", "quarter", PERIOD_KEY)
    lines = _lines_of(pre, stmts, period)
    joined = staged.join(lines, _line_match(match_version), "inner")
    return joined.select(*FACT_OUTPUT)


def filing_totals(facts: DataFrame) -> DataFrame:
    """Sum and count of fact values per filing and period (null period is its own group)."""
    return (facts.groupBy("adsh", "year", "quarter")
                 .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("n_lines")))


def share_of_total(facts: DataFrame) -> DataFrame:
    """Each fact row with its filing's total and its share of it in percent.

    The total is computed by a grouped aggregation (partial sums before the
    shuffle) and joined back on (adsh, period), instead of a window over the
    filing: a very large filing then never has to sit in one task. A zero
    total gives a null share; shares may be negative or exceed 100.
    """
    keyed = facts.withColumn(PERIOD_KEY, period_key_of())
    totals = (keyed.groupBy(F.col("adsh").alias("_t_adsh"), F.col(PERIOD_KEY).alias("_t_pk"))
                   .agg(F.sum("value").alias("total_value")))
    out = keyed.join(totals, (F.col("adsh") == F.col("_t_adsh")) & (F.col(PERIOD_KEY) == F.col("_t_pk")))
    share = F.try_divide(F.col("value").cast("double"), F.col("total_value").cast("double")) * F.lit(100.0)
    return out.select(*FACT_OUTPUT, "total_value",
                      F.when(F.col("total_value") != 0, share).alias("percentage_of_total"))


def _filings(sub: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    filings = with_period_key(in_period(sub, period).select("adsh", "cik", "name", "filed", "fy", "fp", "source_file"))
    return filings.select(
        F.col("adsh").alias("_s_adsh"), F.col(PERIOD_KEY).alias("_s_pk"), "cik",
        F.col("name").alias("company_name"), F.col("filed").alias("filing_date"),
        F.col("fy").alias("fiscal_year"), F.col("fp").alias("fiscal_period"))


def facts_with_company(facts: DataFrame, sub: DataFrame) -> DataFrame:
    """Facts joined to their filing on adsh and period, carrying the company name.

    A filing delivered twice in one period doubles its rows; facts without a
    filing drop.
    """
    keyed = facts.withColumn(PERIOD_KEY, period_key_of())
    filings = _filings(sub).select("_s_adsh", "_s_pk", "company_name")
    out = keyed.join(filings, (F.col("adsh") == F.col("_s_adsh")) & (F.col(PERIOD_KEY) == F.col("_s_pk")))
    return out.select("company_name", *FACT_OUTPUT)


def statement_lines(num: DataFrame, sub: DataFrame, pre: DataFrame, stmts=None,
                    period: tuple[int, int] | None = None) -> DataFrame:
    """Unstaged numbers joined to their filing and to every line of their concept.

    Inner joins on adsh (filing) and on adsh and tag (lines), all within one
    period. No statement filter unless ``stmts`` is given.
    """
    nums = with_period_key(in_period(num, period).select("adsh", "tag", "uom", "ddate", "qtrs", "value", "source_file"))
    lines = with_period_key(stage_pre(in_period(pre, period)))
    if stmts is not None:
        lines = lines.where(F.col("stmt").isin(list(stmts)))
    lines = lines.select(F.col("adsh").alias("_l_adsh"), F.col("tag").alias("_l_tag"),
                         F.col(PERIOD_KEY).alias("_l_pk"), F.col("stmt").alias("statement_type"), "plabel")
    out = (nums.join(_filings(sub, period), (F.col("adsh") == F.col("_s_adsh")) & (F.col(PERIOD_KEY) == F.col("_s_pk")))
               .join(lines, (F.col("adsh") == F.col("_l_adsh")) & (F.col("tag") == F.col("_l_tag"))
                     & (F.col(PERIOD_KEY) == F.col("_l_pk"))))
    return out.select(
        "adsh", "cik", "company_name", "filing_date", "fiscal_year", "fiscal_period", "tag",
        F.col("uom").alias("unit_of_measure"), F.col("ddate").alias("report_date"), "qtrs",
        "statement_type", "plabel", "value", "year", "quarter")


def dense_rank_desc(df: DataFrame, partition_cols: list[str], order_col: str, out_col: str) -> DataFrame:
    """Dense rank of ``order_col`` (largest first) within ``partition_cols``, nulls forming groups.

    A dense rank depends only on the distinct order values of a partition, so
    the ranks are computed over the distinct (partition, value) pairs, found by
    an aggregation with partial aggregates, and joined back. A partition
    holding a large share of the rows is thus never sorted in one task. If
    ``order_col`` is a partition column, every rank is 1 and nothing is shuffled.
    """
    if order_col in partition_cols:
        return df.withColumn(out_col, F.lit(1))
    cols = list(dict.fromkeys(list(partition_cols) + [order_col]))
    values = df.select(*cols).distinct()
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).desc())
    ranks = values.withColumn(out_col, F.dense_rank().over(w))
    ranks = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in cols], out_col)
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return df.join(ranks, cond).drop(*[f"_r_{c}" for c in cols])


def report_date_rank(lines: DataFrame) -> DataFrame:
    """Dense rank of report_date, newest first, among rows equal in the mart columns and period.

    report_date is itself one of the partition columns, so every row ranks 1;
    the marts compute the rank this way and never filter on it.
    """
    keys = MART_KEYS + ["year", "quarter"]
    return dense_rank_desc(lines, keys, "report_date", "rn").select(*lines.columns, "rn")


def statement_mart(num: DataFrame, sub: DataFrame, pre: DataFrame, stmts=("BS",),
                   period: tuple[int, int] | None = None, match_version: bool = False) -> DataFrame:
    """Sum of unstaged values per the twelve mart columns and period, for the given statements.

    Numbers are first summed per (adsh, tag, uom, ddate, qtrs, period), which
    are mart columns themselves, so segment and co-registrant detail collapses
    before any join: the result is the same as summing after the joins, but
    the very large filings shrink to one row per concept, unit, date and
    duration before they are shuffled. A group whose values are all null has
    a null total; each line printing a concept counts it once more. With
    ``match_version`` a number pairs only with lines of its own version.
    """
    nums = with_period_key(in_period(num, period).select("adsh", "tag", "version", "uom", "ddate", "qtrs", "value",
                                                         "source_file"))
    keys = ["adsh", "tag", "uom", "ddate", "qtrs", "year", "quarter", PERIOD_KEY] + (["version"] if match_version else [])
    partial = nums.groupBy(*keys).agg(F.sum("value").alias("value"))
    lines = with_period_key(stage_pre(in_period(pre, period))).where(F.col("stmt").isin(list(stmts)))
    lines = lines.select(F.col("adsh").alias("_l_adsh"), F.col("tag").alias("_l_tag"), F.col("version").alias("_l_version"),
                         F.col(PERIOD_KEY).alias("_l_pk"), F.col("stmt").alias("statement_type"), "plabel")
    joined = (partial.join(_filings(sub, period), (F.col("adsh") == F.col("_s_adsh")) & (F.col(PERIOD_KEY) == F.col("_s_pk")))
                     .join(lines, _line_match(match_version)))
    renamed = (joined.withColumnRenamed("uom", "unit_of_measure")
                     .withColumnRenamed("ddate", "report_date"))
    return renamed.groupBy(*MART_KEYS, "year", "quarter").agg(F.sum("value").alias("total_value")).select(*MART_OUTPUT)
