"""Text helpers: message times, note prefixes and id canonical forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text(ts: Column | str) -> Column:
    """A timestamp as epoch seconds with exactly six fraction digits.

    2026-03-25 00:00:38.221127 UTC gives '1774396838.221127'.  Built from
    integer microseconds so no double ever prints in exponent form.
    """
    micros = F.unix_micros(_col(ts))
    return F.format_string("%d.%06d", F.floor(micros / F.lit(1000000)).cast("bigint"),
                           F.pmod(micros, F.lit(1000000)))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def starts_with(c: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test; NULL text gives false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def canonical_id(c: Column | str) -> Column:
    """An id with its leading '0' characters dropped, '0' if nothing remains.

    Two ids with the same canonical form would be merged by numeric handling.
    """
    stripped = F.regexp_replace(_col(c), r"^0+", "")
    return F.when(_col(c).isNull(), None).when(stripped == "", F.lit("0")).otherwise(stripped)
