"""Judge page captures by the URL-list entries that were active when each page was fetched.

A URL list changes over time: an entry is a dated statement that, from then on,
a list allows, blocks or no longer names a host. Dated entries become validity
intervals, and every capture is compared with the entries of its host and the
host's parent domains as they stood at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("allow", "block", "remove")


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and closing dot; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries as intervals: list_name, host, action, valid_from, valid_to.

    entries has list_name, host, action (allow, block or remove) and changed_at.
    An entry holds from its date until the next one of the same list and host;
    valid_to is null while none follows. Of several entries with one date,
    block wins over allow, and allow over remove. Entries with a null or with
    another action are ignored.
    """
    known = (entries.select("list_name", F.lower("host").alias("host"), "action", "changed_at")
             .where(F.col("action").isin(*ACTIONS)).dropna())
    strength = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    one_a_date = (known.groupBy("list_name", "host", "changed_at")
                  .agg(F.max_by("action", strength).alias("action")))
    following = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return (one_a_date.withColumn("valid_to", F.lead("changed_at").over(following))
            .where(F.col("action") != "remove")
            .select("list_name", "host", "action", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: page_id, url, fetched_at, verdict, matched_host, matched_lists.

    The entry of the longest matching domain decides: a list that names
    a.example.org overrules one that names example.org. Where lists disagree on
    the same domain, block wins. verdict is block, allow, or none where no entry
    was active; a capture without host or fetch time gets none. matched_lists
    names the lists behind the verdict, sorted. Repeated captures are judged
    once each.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    distinct = rows.distinct().withColumn("_host", url_host(F.col("url")))
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = (distinct.where(F.col("_host").isNotNull() & F.col("fetched_at").isNotNull())
             .select("page_id", "url", "fetched_at", F.explode(domains).alias("host")))
    lists = validity_intervals(entries)
    found = asked.alias("a").join(lists.alias("l"), F.expr(
        "a.host = l.host and a.fetched_at >= l.valid_from and (l.valid_to is null or a.fetched_at < l.valid_to)"
    )).select("page_id", "url", "fetched_at", "a.host", "action", "list_name")
    by_entry = found.groupBy("page_id", "url", "fetched_at", "host", "action").agg(
        F.sort_array(F.collect_set("list_name")).alias("lists"))
    strongest = F.struct(F.length("host"), F.col("action") == "block", "host", "action", "lists")
    judged = by_entry.groupBy("page_id", "url", "fetched_at").agg(F.max(strongest).alias("best"))
    same = " and ".join(f"c.{name} <=> j.{name}" for name in ("page_id", "url", "fetched_at"))
    return rows.alias("c").join(judged.alias("j"), F.expr(same), "left").select(
        "c.page_id", "c.url", "c.fetched_at",
        F.coalesce("j.best.action", F.lit("none")).alias("verdict"),
        F.col("j.best.host").alias("matched_host"),
        F.coalesce("j.best.lists", F.array().cast("array<string>")).alias("matched_lists"))
