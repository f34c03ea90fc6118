"""JSON text as delivered: bare NaN accepted as null, parsed into Spark variants.

Files converted from tables carry missing values as a bare ``NaN`` token,
which strict JSON (and ``parse_json``) rejects. ``nan_as_null`` rewrites
every bare NaN outside string literals to ``null`` with two regular-expression
passes that consume string literals whole, so text inside strings, such as
the value "NaN" or "x NaN y", is never touched.

``parse_json`` stops after the first complete value and ignores what follows,
so ``[1] tail`` would pass. ``parse_whole`` therefore parses the text as the
first element of ``[<text>, <end marker>]``: any content after the value
breaks that array, so only texts that are exactly one JSON value parse.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key, which JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# A JSON string literal, unrolled so that long strings need no regex backtracking.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def nan_as_null(text: Column) -> Column:
    """Rewrite bare NaN tokens outside string literals to null.

    Texts without the letters NaN anywhere skip both regular-expression passes.
    """
    tagged = F.regexp_replace(text, f"({_STRING})|NaN", "$1null")
    return F.when(text.contains("NaN"), F.regexp_replace(tagged, f"({_STRING})null", "$1")).otherwise(text)


# A JSON string no delivered document contains: its JSON text (with an escaped
# NUL character) and the value it decodes to.
_END_MARKER_JSON = '"\\u0000end-of-document"'
_END_MARKER_VALUE = "\x00end-of-document"


def parse_whole(text: Column) -> Column:
    """Variant of a text that is exactly one JSON value; null otherwise."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARKER_JSON + "]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    ended = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER_VALUE)
    return F.when((F.size(items) == 2) & ended, items[0])


def parse_lenient(text: Column) -> Column:
    """Variant of a JSON text in which bare NaN means null; null when the text is not JSON."""
    return parse_whole(nan_as_null(text))


def as_array(v: Column) -> Column:
    """The variant as an array of variants, null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def array_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def is_object_text(text: Column) -> Column:
    """Whether JSON text (already known to parse) is an object."""
    return F.ltrim(text).startswith("{")
