"""Lenient casts from delivered text to typed columns.

Typing never fails a load: text that is not a value of the target type becomes
null, and the quality jobs report which non-empty fields were lost that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECIMAL = "decimal(38,10)"


def empty_to_null(c: Column) -> Column:
    """Empty text means a missing value; every other text is kept exactly."""
    return F.when(c != F.lit(""), c)


def whole_number(c: Column, target: T.DataType) -> Column:
    """The trimmed text as a whole number of the target integral type, else null.

    Plain and exponent forms are accepted when they denote a whole number
    ('1e3' is 1000, '1.0' is 1, '0930' is 930); fractions, 'NaN', words and
    numbers outside the type's range give null.
    """
    text = F.trim(c)
    number = r"^[+-]?(\d*)\.?(\d*?)0*(?:[eE]([+-]?\d+))?$"
    whole, fraction = F.regexp_extract(text, number, 1), F.regexp_extract(text, number, 2)
    exponent = F.coalesce(F.regexp_extract(text, number, 3).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), "0+$", "")
    # The last digit other than zero must not stand behind the decimal point.
    behind = F.length(digits) - F.length(whole) - exponent
    with_point = F.when((digits == "") | (behind <= 0), text.try_cast(_DECIMAL).try_cast(target))
    # Nearly all fields are plain digits; only what is left needs the patterns.
    return F.coalesce(text.try_cast(target), F.when(F.translate(text, ".eE", "") != text, with_point))


def decimal_amount(c: Column) -> Column:
    """The trimmed text as DECIMAL(38,10); unparseable text and 'NaN' give null."""
    return F.trim(c).try_cast(_DECIMAL)


def typed_field(c: Column, target: T.DataType) -> Column:
    """Type one bound text field for a column of the given Spark type."""
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType)):
        return whole_number(c, target)
    if isinstance(target, T.DecimalType):
        return decimal_amount(c)
    return c


def is_numeric_type(t: T.DataType) -> bool:
    return isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.DecimalType))
