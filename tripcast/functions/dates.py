"""Date parsing and calendar arithmetic.

All timestamps are ``TIMESTAMP_NTZ``: the exports carry wall-clock values with
no zone, so no session time zone may shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
STAMP_FORMAT = "yyyyMMddHHmmss"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text, fmt: str, what: str) -> Column:
    """Parse text to ``TIMESTAMP_NTZ``; a null stays null, a malformed value fails the job.

    Under ANSI mode the parser raises by itself; without it, the explicit
    ``raise_error`` turns the parser's null into the same failure.
    """
    text = _col(text)
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    bad = text.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"malformed {what}: "), text)
    return F.when(bad, F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def parse_date(text, what: str = "date") -> Column:
    """``yyyy-MM-dd`` text at midnight."""
    return parse_strict(text, DATE_FORMAT, what)


def parse_stamp(stamp, what: str = "timestamp") -> Column:
    """14-digit ``yyyyMMddHHmmss`` number or text. Numbers are cast through
    ``bigint`` first so a floating value never renders in exponent form."""
    stamp = _col(stamp)
    return parse_strict(stamp.cast("bigint").cast("string"), STAMP_FORMAT, what)


def floor_days(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, floored toward minus infinity.

    Uses the exact microsecond difference: midnight minus 14:30 the same day
    is -1, not 0 as ``datediff`` would say.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later``, with fraction."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000)


def weekday(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))
