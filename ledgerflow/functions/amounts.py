"""Reading and writing money and times stored as text.

Amounts travel as text (ledger rows, topic payloads).  They are parsed into
exact decimals, never doubles, so cents are never lost to binary rounding.
``try_cast`` keeps a bad value from failing the job under ANSI mode: an
unreadable amount becomes NULL and is counted by the reports that look for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY

# A decimal number with optional sign, fraction and exponent; what the parsers accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_text(c: Column | str) -> Column:
    """The text with surrounding white space removed, or NULL if it is not a number."""
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER_PATTERN), text)


def parse_cents(c: Column | str) -> Column:
    """Text to DECIMAL(18,2), rounded half away from zero.

    NULL for NULL, unreadable text (doubled sign, letters, empty) or more than
    16 integer digits.  '5.999' gives 6.00, '1e3' 1000.00, '--5' NULL.
    """
    return _number_text(c).try_cast(MONEY)


def parse_whole_dollars(c: Column | str) -> Column:
    """Text to INT the way legacy balance monitors counted: whole dollars only.

    The exact value is truncated toward zero ('5.75' gives 5, '-0.50' 0);
    NULL if unreadable or outside the 32-bit signed range ('3000000000').  The digits
    are cut in the text, so that none of them is ever rounded.
    """
    text = _number_text(c)
    # Shift the point by the exponent and keep what stands before it; 10 digits are in range.
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"),
                          F.when(text.rlike("[eE]"), F.lit(None).cast("int")).otherwise(F.lit(0)))
    digits = F.regexp_replace(text, r"[eE].*$|[+-]", "")
    before = F.regexp_replace(F.substring_index(digits, ".", 1), "^0+", "")
    after = F.when(digits.contains("."), F.substring_index(digits, ".", -1)).otherwise(F.lit(""))
    places = F.length(before) + exponent
    kept = F.when(places <= 0, F.lit("0")).when(
        places <= 400, F.rpad(F.substr(F.concat(before, after), F.lit(1), places), places, "0"))
    whole = kept.try_cast("decimal(38,0)")
    whole = F.when(text.startswith("-"), -whole).otherwise(whole)
    return F.when((whole >= -2147483648) & (whole <= 2147483647), whole.cast("int"))


def parse_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds as text (fraction and exponent allowed) to a timestamp,
    rounded to the nearest microsecond; NULL if unreadable or not in the years 1 to 9999."""
    seconds = _in_calendar(_number_text(c).try_cast("decimal(38,6)"))
    return F.timestamp_micros((seconds * F.lit(1000000)).cast("bigint"))


def epoch_timestamp(seconds: Column | str) -> Column:
    """Whole epoch seconds to a timestamp; NULL if not in the years 1 to 9999."""
    return F.timestamp_seconds(_in_calendar(_col(seconds)))


def _in_calendar(seconds: Column) -> Column:
    """Epoch seconds that later arithmetic on times can hold, otherwise NULL."""
    return F.when((seconds >= F.lit(-62_135_596_800)) & (seconds < F.lit(253_402_300_799)), seconds)


def amount_text(c: Column | str) -> Column:
    """DECIMAL amount in plain notation with exactly two decimals: 5 gives '5.00'."""
    return _col(c).cast(MONEY).cast("string")
