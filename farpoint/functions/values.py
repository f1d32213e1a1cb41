"""Column expressions shared by every job: value checks, UTC calendar math and text rules.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# A number as uploaded files and result files may spell it: optional ASCII sign, ASCII digits with
# an optional decimal point (at least one digit), optional e/E exponent with an optional sign.
NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A cluster id in a result file: ASCII digits only. (\A and \z anchor the whole text; a bare $
# would also match before a trailing carriage return.)
DIGITS_PATTERN = r"\A[0-9]+\z"
INT_MAX_TEXT = "2147483647"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """True when a coordinate is not null, not NaN and finite; never null itself."""
    c = col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def nonfinite(c: str | Column) -> Column:
    """True when a coordinate is NaN or +/-infinity; false for null."""
    c = col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(False))


def zero_signless(c: str | Column) -> Column:
    """Maps -0.0 to 0.0 and leaves every other value, null and NaN included, unchanged."""
    c = col(c)
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def scaled(value: Column, center: Column, spread: Column) -> Column:
    """(value - center) / spread, and 0 where the spread is 0 or null."""
    return F.when(spread.isNull() | (spread == F.lit(0.0)), F.lit(0.0)).otherwise((value - center) / spread)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column) -> Column:
    """The double a number-shaped text spells, else null."""
    return F.when(is_number(text), text.try_cast("double"))


def is_int_text(text: Column) -> Column:
    """ASCII digits whose value fits a 32-bit signed integer."""
    digits = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    fits = (F.length(digits) < F.lit(len(INT_MAX_TEXT))) | (
        (F.length(digits) == F.lit(len(INT_MAX_TEXT))) & (digits <= F.lit(INT_MAX_TEXT))
    )
    return F.coalesce(text.rlike(DIGITS_PATTERN) & fits, F.lit(False))


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) element of a split, null when the split is shorter."""
    return F.when(F.size(parts) > F.lit(i), F.element_at(parts, i + 1))
