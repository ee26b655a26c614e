"""Scalar column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"
BROKER_PRICE = "decimal(18,6)"
AMOUNT = "decimal(24,4)"

# Text of a signed decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Text of a whole, unsigned number.
DIGITS_TEXT = r"^[0-9]+$"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def blank(c: Column | str) -> Column:
    """True when the value is missing, null or only white space."""
    c = col_or(c)
    return c.isNull() | (strip_ws(c) == "")


def is_decimal_text(c: Column | str) -> Column:
    return strip_ws(c).rlike(DECIMAL_TEXT)


def is_digits(c: Column | str) -> Column:
    return strip_ws(c).rlike(DIGITS_TEXT)


def price4(c: Column | str) -> Column:
    """A stored double price as an exact 4-decimal value."""
    return col_or(c).cast(PRICE)


def to_amount(c: Column | str, dtype: str = AMOUNT) -> Column:
    """Statement text to a number: trimmed, thousands commas dropped,
    null when it is then not a number."""
    text = F.regexp_replace(strip_ws(c), ",", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def strict_date(c: Column | str, pattern: str) -> Column:
    """Parse a date, null for text that is not a real calendar date."""
    return F.try_to_date(col_or(c), pattern)


def iso_date_from_name(name: Column | str, prefix: str) -> Column:
    """The date of a name of form ``<prefix>YYYY-MM-DD``, null otherwise."""
    name = col_or(name)
    text = F.regexp_extract(name, f"^{prefix}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$", 1)
    return F.when(text != "", strict_date(text, "yyyy-MM-dd"))


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday.  Spark's weekday() counts Monday as 0."""
    return F.weekday(col_or(d)) <= 4


# An HTTP date: weekday, day, month name, year, time and zone,
# as in "Mon, 01 Apr 2024 08:30:51 GMT".
HTTP_DATE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2} "
             r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}) "
             r"[0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{2,4}$")


def http_date(c: Column | str) -> Column:
    """Calendar date written in an HTTP date, without any zone shift."""
    c = col_or(c)
    day = F.regexp_extract(c, HTTP_DATE, 2)
    return F.when(c.rlike(HTTP_DATE), strict_date(day, "dd MMM yyyy"))


def roc_year(year: Column | str) -> Column:
    """Gregorian year to the ROC calendar year; an ROC year is kept."""
    y = col_or(year)
    return F.when(y > 1911, y - 1911).otherwise(y)


def gregorian_year(year: Column | str) -> Column:
    """ROC calendar year to Gregorian; a Gregorian year is kept."""
    y = col_or(year)
    return F.when(y <= 1911, y + 1911).otherwise(y)


def period_key(period: Column | str) -> Column:
    """Two-digit text of a month or season."""
    return F.lpad(col_or(period).cast("string"), 2, "0")


def reporting_months(year: Column | str, as_of: Column) -> Column:
    """Months of a filing year that the ratio job reports on.

    A past year reports all 12 months.  In the year of ``as_of`` the last
    month is not yet reported, nor the one before it until the 15th has
    passed; a later year gives null.
    """
    y = col_or(year)
    current = F.when(F.dayofmonth(as_of) > 15, F.month(as_of) - 1).otherwise(F.month(as_of) - 2)
    return (F.when(y < F.year(as_of), F.lit(12))
            .when(y == F.year(as_of), current))


def reporting_season(months: Column | str, year: Column | str, as_of: Column,
                     months_per_season: int = 4) -> Column:
    """Season reported on: 4 for a past year, else that of the reported months.

    The division by four is the established rule of the ratio report, kept so
    results agree with earlier reports; it never gives season 3.  With
    ``months_per_season=3`` it is the last calendar quarter that has ended.
    """
    m = col_or(months)
    y = col_or(year)
    return (F.when(y < F.year(as_of), F.lit(4))
            .when(y == F.year(as_of), F.floor(m / months_per_season).cast("int")))
