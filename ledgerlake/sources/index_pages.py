"""Archive link discovery on fetched index pages.

An index page lists quarterly archives as anchors such as
``<a href="files/2023q4.zip">2023 Q4</a>``. Pages are parsed as HTML
on the executors; link text is the text within an anchor; hrefs are resolved
against the page URL with the standard relative-reference rules.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


class _Anchors(HTMLParser):
    """Collects [href, text] of every anchor element; a new anchor ends an open one."""

    def __init__(self) -> None:
        super().__init__()
        self.found: list[list[str]] = []
        self.open = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            href = dict(reversed(attrs)).get("href")
            self.open = href is not None
            if self.open:
                self.found.append([href, ""])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.open = False

    def handle_data(self, data: str) -> None:
        if self.open:
            self.found[-1][1] += data


@pandas_udf(T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("href", "link_text", "second_token")])))
def page_anchors(pages: pd.Series) -> pd.Series:
    """Anchors with an href of each page, character references decoded and text trimmed.

    The text's second token is told here, where every kind of white space counts, no-break spaces too.
    """
    def parse(html: str | None) -> list[dict[str, str]]:
        parser = _Anchors()
        parser.feed(html or "")
        parser.close()
        return [{"href": href, "link_text": text.strip(), "second_token": (text.split()[1:2] or [None])[0]} for href, text in parser.found]
    return pages.map(parse)


@pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """href resolved against base by standard relative-reference rules (vectorised over a batch)."""
    return pd.Series([None if b is None or h is None else urljoin(b, h) for b, h in zip(base, href)])


def anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href: page_id, page url, href, cleaned link text and its second token."""
    return pages.select("page_id", "url", F.inline(page_anchors("html")))


def archive_links(pages: DataFrame, year: int, quarter: int | None = None) -> DataFrame:
    """Quarterly archive links of a year: absolute URL and stored name '<year>_<token>.zip'.

    Keeps anchors whose href ends in '.zip' (case-sensitive) and whose link
    text contains the year. The quarter token is the text's second
    whitespace-separated token; with ``quarter`` only tokens equal to 'Q<n>'
    are kept.
    """
    a = anchors(pages).where(F.col("href").endswith(".zip") & F.col("link_text").contains(str(year)))
    out = a.withColumnRenamed("second_token", "quarter_token")
    if quarter is not None:
        out = out.where(F.col("quarter_token") == F.lit(f"Q{quarter}"))
    return out.select(
        F.col("page_id").cast("long"), "href", "link_text", "quarter_token",
        resolve_url(F.col("url"), F.col("href")).alias("url"),
        F.when(F.col("quarter_token").isNotNull(),
               F.concat(F.lit(f"{year}_"), F.col("quarter_token"), F.lit(".zip"))).alias("target_name"))
