"""Parse numbers and dates from dirty text cells. Unparseable values return null.

Each parser validates the format before casting. Spark's casts alone are too permissive
('4d', 'inf', '2020-1-1 noon') and incur exception overhead for every rejected value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.functions.text import normalize_text

# Strings that represent a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None"]

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_PLAIN_DECIMAL = r"\d{1,99}+\.?+\d{0,99}+"
_SLASHED_DATE = r"(\d{1,2})/(\d{1,2})/((?!0000)\d{4})"
_DASHED_DATE = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A(?:{pattern})\z")


def null_if_token(cell: Column) -> Column:
    """Replace values that exactly match one of `NULL_TOKENS` with null."""
    return F.when(~F.array_contains(F.lit(NULL_TOKENS), cell), cell)


def parse_integer(cell: Column) -> Column:
    """Parse ASCII digits as an int, allowing a sign and surrounding spaces."""
    return F.when(_matches_pattern(cell, r" *[+-]?\d+ *"), cell.try_cast("int"))


def parse_decimal(cell: Column) -> Column:
    """Parse a finite ASCII decimal, allowing a sign, an exponent and surrounding spaces."""
    number = cell.try_cast("double")
    return F.when(
        _matches_pattern(cell, f" *{_DECIMAL} *") & (F.abs(number) < math.inf), number
    )


def parse_number(cell: Column) -> Column:
    """Parse manual input like `parse_decimal`, allowing any whitespace and character width.

    Nearly all values are plain digits, which take a fast path that skips normalisation.
    """
    normalized_number = let(normalize_text(cell), parse_decimal)
    return F.when(
        _matches_pattern(cell, _PLAIN_DECIMAL), cell.try_cast("double")
    ).otherwise(normalized_number)


def whole_number(number: Column) -> Column:
    """Cast a double to int if it is whole and in range: 2019.0 gives 2019, 2019.5 gives null."""
    return F.when(F.rint(number) == number, number.try_cast("int"))


def clamp_percentage(number: Column) -> Column:
    """Clamp to 0..100. Preserves nulls, unlike `least` and `greatest`."""
    return F.when(number < 0, 0.0).when(number > 100, 100.0).otherwise(number)


def parse_date(cell: Column) -> Column:
    """Parse a date, trying month/day/year, day/month/year and year-month-day in that order."""
    month_first = F.regexp_replace(cell, _SLASHED_DATE, "$3-$1-$2").try_cast("date")
    day_first = F.regexp_replace(cell, _SLASHED_DATE, "$3-$2-$1").try_cast("date")
    has_date_format = _matches_pattern(cell, f"{_SLASHED_DATE}|{_DASHED_DATE}")
    return F.when(has_date_format, F.coalesce(month_first, day_first))


def parse_iso_date(cell: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(_matches_pattern(cell, r"\d{4}-\d\d-\d\d"), cell.try_cast("date"))


def first_four_digits(cell: Column | str) -> Column:
    """The first four consecutive digits: the year of a period like 'dec 9, 2020 - jan 4, 2021'."""
    return F.regexp_substr(cell, F.lit(r"\d{4}")).cast("int")
