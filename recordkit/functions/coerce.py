"""Lenient parsing of text into numbers and timestamps: bad values become null, rows are kept."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordkit.functions.text import strip_ws

# Optional sign, digits with an optional fraction, optional exponent ('07', '2021.0', '-1e3').
SCIENTIFIC_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Optional sign, digits, optional fraction; no exponent ('252.7', '-3').
DECIMAL_NUMBER = r"^[+-]?\d+(\.\d+)?$"
# Digits with an optional point, no sign ('23.4', '111').
PLAIN_DECIMAL = r"^(\d+\.?\d*|\.\d+)$"
# Digits only ('1409'); '.', '1,204' and signs do not match.
UNSIGNED_DIGITS = r"^\d+$"
# Optional sign and digits ('-1', '42').
INTEGER_LITERAL = r"^[+-]?\d+$"

# Timestamp formats tried in order; the first that parses the whole trimmed text wins.
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the wall-clock time of ``value``.

    ``lit(datetime)`` would pass through the Python process's local zone and then the session
    zone; casting the ISO text is zone-free.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def matches(c: Column | str, pattern: str) -> Column:
    """True when the trimmed text matches the pattern; null for null input."""
    return strip_ws(_col(c).cast("string")).rlike(pattern)


def lenient_number(c: Column | str, pattern: str = SCIENTIFIC_NUMBER, to: str = "double") -> Column:
    """Parse trimmed text as a number when it matches ``pattern``; anything else becomes null.

    The pattern guard keeps out what Spark's cast would otherwise accept ('1d', 'NaN', '0x1p3'),
    and ``try_cast`` turns overflow into null instead of failing the job under ANSI mode; numbers
    too large for a double are null rather than infinite.
    """
    text = strip_ws(_col(c).cast("string"))
    value = F.when(text.rlike(pattern), text.try_cast(to)).otherwise(F.lit(None).cast(to))
    if to in ("double", "float"):
        # A number beyond the type's range ('1e310') is a bad value, not infinity.
        value = F.when(F.abs(value) != F.lit(float("inf")), value)
    return value


# Shapes of the default timestamp formats. The shapes exclude one another, so routing a value by
# its shape and building the timestamp from its parts equals trying the formats in order, without
# paying for a failed parse per format. Hour, minute and second ranges are checked by the pattern;
# impossible calendar dates ('02/30/2020') make the constructor return null.
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _default_formats(text: Column) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    us = F.split(text, "/")
    zero = F.lit(0)
    iso_year, us_year = part(1, 4), us[2].cast("int")
    # Year 0 has no calendar year of era, so it is rejected like any impossible date.
    return (
        F.when(text.rlike(_ISO_DATETIME) & (iso_year > 0),
               F.try_make_timestamp_ntz(iso_year, part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))
        .when(text.rlike(_ISO_DATE) & (iso_year > 0),
              F.try_make_timestamp_ntz(iso_year, part(6, 2), part(9, 2), zero, zero, zero))
        .when(text.rlike(_US_DATE) & (us_year > 0),
              F.try_make_timestamp_ntz(us_year, us[0].cast("int"), us[1].cast("int"), zero, zero, zero))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def lenient_timestamp(c: Column | str, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """Parse trimmed text with the first format that reads it fully, as a timestamp without zone.

    Impossible dates ('02/30/2020') and other text give null. The default formats are recognised by
    shape and built from their parts; other format lists are tried in order, where
    ``try_to_timestamp`` only tests the format and ``to_timestamp_ntz`` gives the value, so no
    session time zone is involved either way.
    """
    text = strip_ws(_col(c).cast("string"))
    if tuple(formats) == DEFAULT_TIMESTAMP_FORMATS:
        return _default_formats(text)
    parsed = F.lit(None).cast("timestamp_ntz")
    for fmt in reversed(list(formats)):
        parsed = F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt))).otherwise(parsed)
    return parsed
