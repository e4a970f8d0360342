"""Text rendering of report tables for spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_DECIMALS = 10


def number_text(value: Column, decimals: int = DISPLAY_DECIMALS) -> Column:
    """A number as plain decimal text, blank when NULL or exactly zero.

    The value is rounded half away from zero to ``decimals`` places, written without an
    exponent, and trailing zeros and a trailing point are removed: 0.5 gives "0.5" and 25.0
    gives "25".  A number too large for that many places is written without any.  Real zeros are blanked along with undefined values, as the published sheet
    shows them.
    """
    number = value.cast("double")
    fixed = number.try_cast(f"decimal(38,{decimals})").cast("string")
    large = F.coalesce(number.try_cast("decimal(38,0)").cast("string"), number.cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(value.isNull() | (value == 0), F.lit("")).otherwise(F.coalesce(trimmed, large))


def date_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")
