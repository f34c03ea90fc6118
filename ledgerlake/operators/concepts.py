"""Reported concepts over time: history, restatements, usage and statements as printed.

A filing can be delivered again in a later quarter; then only its latest
delivery counts. Quarters are read from the delivery label, and a label that
cannot be read is older than any quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.staging import PERIOD_KEY, with_period_key

#: Rows that report a company's own total, not a breakdown or a co-registrant's share.
UNDIVIDED = "segments IS NULL AND coreg IS NULL AND value IS NOT NULL"


def mark_superseded(rows: DataFrame, keys: list[str], deliveries: DataFrame | None = None) -> DataFrame:
    """rows with their period and the flag superseded: the same keys occur in a later delivery.

    deliveries are the rows that count as deliveries, rows itself by default.
    Rows with a null key are never superseded.
    """
    newest = with_period_key((rows if deliveries is None else deliveries).select(*keys, "source_file"))
    newest = newest.dropna(subset=keys).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(PERIOD_KEY).alias("_newest"))
    dated = with_period_key(rows)
    joined = dated.join(newest, [dated[k] == newest[f"_{k}"] for k in keys], "left")
    late = F.coalesce(F.col(PERIOD_KEY) < F.col("_newest"), F.lit(False))
    return joined.select(*dated.columns, late.alias("superseded"))


def latest_rows(rows: DataFrame, keys: list[str], deliveries: DataFrame) -> DataFrame:
    """The different rows, with their period, of all deliveries that mark_superseded did not flag.

    Rows are compared with the few superseded deliveries only, so the rows of a
    very large filing need not meet in one task.
    """
    old = deliveries.where("superseded").select(*keys, PERIOD_KEY)
    return with_period_key(rows.distinct()).join(old, [*keys, PERIOD_KEY], "left_anti").select(*rows.columns, "year", "quarter")


def concept_history(num: DataFrame, sub: DataFrame, tag: str | None = None) -> DataFrame:
    """Every different value a company reported for a concept (all concepts without tag), from the latest deliveries."""
    wanted = num.where(UNDIVIDED).where("tag IS NOT NULL AND ddate IS NOT NULL")
    if tag is not None:
        wanted = wanted.where(F.col("tag") == tag)
    numbers = mark_superseded(wanted.select("adsh", "tag", "uom", "ddate", "qtrs", "value", "source_file"), ["adsh"], num)
    filings = mark_superseded(sub.select("adsh", "cik", "name", "filed", "source_file"), ["adsh"]).where("NOT superseded")
    return numbers.where("NOT superseded").join(filings.select("adsh", "cik", "name", "filed").distinct(), "adsh").select(
        "cik", F.col("name").alias("company_name"), "tag", F.col("uom").alias("unit_of_measure"), F.col("ddate").alias("report_date"),
        "qtrs", "adsh", F.col("filed").alias("filing_date"), "year", "quarter", "value").distinct()


def restated_values(history: DataFrame) -> DataFrame:
    """Facts of concept_history whose values on the last filing date differ from those on the first."""
    fact = ["cik", "tag", "unit_of_measure", "report_date", "qtrs"]
    by_date = history.groupBy(*fact, "filing_date").agg(
        F.sort_array(F.collect_set("value")).alias("reported"), F.collect_set("adsh").alias("filings"))
    return by_date.groupBy(*fact).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("filings")))).cast("long").alias("n_filings"),
        F.min("filing_date").alias("first_filed"), F.max("filing_date").alias("last_filed"),
        F.min_by("reported", "filing_date").alias("first_values"), F.max_by("reported", "filing_date").alias("last_values"),
    ).where("first_values <> last_values")


def concept_usage(num: DataFrame, sub: DataFrame, tag: DataFrame) -> DataFrame:
    """Per concept: label, companies, filings, numbers, and numbers whose concept and version no taxonomy row defines."""
    defined = tag.select("tag", "version").dropna().distinct().withColumn("known", F.lit(True))
    counted = num.where("tag IS NOT NULL").groupBy("tag", "version", "adsh").agg(F.count("*").alias("n"))
    by_filing = counted.join(defined, ["tag", "version"], "left").groupBy("tag", "adsh").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("undefined"))
    totals = by_filing.groupBy("tag").agg(F.count("adsh").alias("n_filings"), F.sum("n").alias("n_numbers"), F.sum("undefined").alias("n_undefined"))
    companies = (by_filing.join(sub.select("adsh", "cik").distinct(), "adsh").select("tag", "cik").distinct()
                 .groupBy("tag").agg(F.count("cik").alias("n_companies")))
    labels = with_period_key(tag.where("tlabel IS NOT NULL").select("tag", "tlabel", "source_file")).groupBy("tag").agg(
        F.min(F.struct(-F.col(PERIOD_KEY), "tlabel"))["tlabel"].alias("label"))
    return totals.join(companies, "tag", "left").join(labels, "tag", "left").select(
        "tag", "label", F.coalesce("n_companies", F.lit(0)).alias("n_companies"), "n_filings", "n_numbers", "n_undefined")


def printed_statements(num: DataFrame, sub: DataFrame, pre: DataFrame) -> DataFrame:
    """Each line of the three statements in printed order, headings included, with its value at the filing's own date."""
    lines = with_period_key(pre.where(F.col("stmt").isin("BS", "IS", "CF"))).select(
        "adsh", PERIOD_KEY, "stmt", "report", "line", "tag", "version", "plabel", "negating", "year", "quarter").distinct()
    filings = with_period_key(sub).select("adsh", PERIOD_KEY, "cik", "name", F.col("period").alias("ddate")).distinct()
    values = with_period_key(num.where(UNDIVIDED)).select("adsh", PERIOD_KEY, "tag", "version", "ddate", "uom", "qtrs", "value").distinct()
    printed = lines.join(filings, ["adsh", PERIOD_KEY]).join(values, ["adsh", PERIOD_KEY, "tag", "version", "ddate"], "left")
    return printed.select(
        "adsh", "cik", F.col("name").alias("company_name"), F.col("ddate").alias("report_date"), F.col("stmt").alias("statement_type"),
        "report", "line", "tag", "plabel", F.col("uom").alias("unit_of_measure"), "qtrs",
        F.when(F.col("negating") == 1, -F.col("value")).otherwise(F.col("value")).alias("printed_value"), "year", "quarter").distinct()
