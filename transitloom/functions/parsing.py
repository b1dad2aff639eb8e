"""Parsing of feed text into typed values, as Spark column expressions.

Everything stays JVM-side: regular expressions, integer arithmetic and the
``try_`` casts, which return null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A service-day time: 1 or 2 digits of hours (may pass 23), then minutes and
# seconds below 60, with nothing before or after.
SERVICE_TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"

# A stop sequence: an optionally signed ASCII integer, white space around it allowed.
SEQUENCE_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"

# A plain decimal number, without exponent; white space around it allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# A calendar day written as yyyyMMdd.
DAY_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_seconds(c: str | Column) -> Column:
    """Seconds from the start of the service day, or null for any other text.

    ``'25:45:00'`` gives 92700 and ``'5:07:00'`` gives 18420; ``''``,
    ``' 07:15:00'``, ``'25:61:00'``, ``'7.15'`` and null give null.
    """
    c = _col(c)
    hours, minutes, secs = (F.regexp_extract(c, SERVICE_TIME_PATTERN, i).cast("bigint") for i in (1, 2, 3))
    return F.when(c.rlike(SERVICE_TIME_PATTERN), hours * 3600 + minutes * 60 + secs).cast("bigint")


def sequence_number(c: str | Column) -> Column:
    """A stop sequence read as an integer, or null when it is not one.

    Surrounding white space is ignored; ``'x'``, ``'3b'``, ``'1.0'``, ``''``
    and values outside the int range give null.
    """
    return F.regexp_extract(_col(c), SEQUENCE_PATTERN, 1).try_cast("int")


def decimal_number(c: str | Column) -> Column:
    """A plain decimal number read as a double, or null for any other text."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def clock_label(seconds: str | Column, with_seconds: bool = False) -> Column:
    """Wall-clock label of service-day seconds: ``HH:MM`` or ``HH:MM:SS``.

    Hours past 23 wrap to the next morning, so 92700 gives ``01:45``; null
    stays null.
    """
    seconds = _col(seconds)
    s = F.pmod(seconds, F.lit(86400))
    h, m, sec = F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60), F.pmod(s, F.lit(60))
    text = F.format_string("%02d:%02d:%02d", h, m, sec) if with_seconds else F.format_string("%02d:%02d", h, m)
    return F.when(seconds.isNotNull(), text)


def is_valid_day(c: str | Column) -> Column:
    """True when the text is a real calendar day written as ``yyyyMMdd``."""
    c = _col(c)
    return F.coalesce(c.rlike(DAY_PATTERN) & F.try_to_date(c, "yyyyMMdd").isNotNull(), F.lit(False))
