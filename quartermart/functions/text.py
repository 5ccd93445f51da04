"""Scalar text, flag and number functions, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marker shown instead of a protected party's name or address.
PROTECTED = "Protected Party"
#: Stand-in for a missing party (direct sales); an ordinary value, not NULL.
UNKNOWN = "UNKNOWN"


def normalize_name(c: Column) -> Column:
    """Trimmed, upper-cased name; a blank result is NULL."""
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def name_key(c: Column) -> Column:
    """Trimmed, upper-cased name used as a lookup key (blank stays blank)."""
    return F.upper(F.trim(c))


def strip_leading_zeros(c: Column) -> Column:
    """Id without leading zeros; all zeros (or blank) is NULL."""
    return F.nullif(F.regexp_replace(c, r"^0+", ""), F.lit(""))


def cap_width(c: Column, width: int) -> Column:
    """First ``width`` characters of a text value."""
    return F.substring(c, 1, width)


def join_parts(parts: list[Column], blank_values: tuple[str, ...] = ()) -> Column:
    """Parts joined with single spaces; NULL parts and the given sentinel values
    count as empty text, but still take their separator."""
    cleaned = []
    for p in parts:
        value = F.coalesce(p, F.lit(""))
        for sentinel in blank_values:
            value = F.when(value == sentinel, F.lit("")).otherwise(value)
        cleaned.append(value)
    return F.concat_ws(" ", *cleaned)


def yes_no_flag(c: Column) -> Column:
    """``Yes`` gives ``Y``, ``No`` gives ``N``, anything else (any case or padding) NULL."""
    return F.when(c == "Yes", F.lit("Y")).when(c == "No", F.lit("N"))


def flag(condition: Column) -> Column:
    """A ``Y``/``N`` text flag; an unknown condition is ``N``."""
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def parse_day_first(c: Column) -> Column:
    """Day-first ``d/M/yyyy`` text to a date; blanks, ``n/a`` and impossible dates are NULL."""
    text = F.trim(c)
    shaped = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(text, "d/M/yyyy"))


def parse_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Text to a decimal; blank or unparsable text is NULL."""
    return F.trim(c).try_cast(f"decimal({precision},{scale})")


def like_escape(c: Column) -> Column:
    """Doubles backslashes so that a column can be used as a LIKE pattern body in
    which only ``%`` and ``_`` are wildcards."""
    return F.regexp_replace(c, r"\\", r"\\\\")


def rounded_percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half away from zero to a whole number; NULL
    when ``whole`` is zero.

    The rounded value is ``floor((2 * 100 * |part| + |whole|) / (2 * |whole|))``.
    The quotient is first taken in decimal arithmetic, then corrected by one step
    with exact multiplications, so a ratio just below a half never rounds up.
    """
    num = (F.abs(part) * 200 + F.abs(whole)).cast("decimal(38,2)")
    den = (F.abs(whole) * 2).cast("decimal(38,2)")
    guess = F.floor(num / den)
    exact = (F.when((guess + 1) * den <= num, guess + 1)
             .when(guess * den > num, guess - 1)
             .otherwise(guess))
    sign = F.signum(part) * F.signum(whole)
    return F.when(whole != 0, (exact * sign).cast("int"))
