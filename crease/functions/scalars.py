"""Scalar column expressions: token nulling, stripping, lenient parsing, rounding.

Everything here composes built-in Spark functions, so it stays inside
whole-stage code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import MISSING_TOKENS

# Leading or trailing runs of Unicode White_Space plus the four information
# separators U+001C..U+001F; this is the character set of Python's str.strip().
_STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# The same characters listed one by one: the Unicode White_Space property
# (U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) and U+001C..U+001F.  A set lookup on the
# first and last character decides whether the regular expression must run.
STRIP_CHARACTERS = tuple(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])

# A plain decimal number such as 7, 13.0 or .5, optionally signed and padded
# by spaces; anything with letters, a lone dash or only spaces is not one.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"

# The shape of an ISO calendar date: four-digit year, two-digit month and day.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_token(c) -> Column:
    """True when the value is exactly one of the missing-value tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def null_tokens(c) -> Column:
    """The value, or NULL when it is exactly a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    ``F.trim`` only removes the ASCII space, so a regular expression with
    Unicode character classes is used instead; it only runs on values whose
    first or last character is whitespace, so clean names cost one set
    lookup per end.
    """
    c = _col(c)
    padded = (F.substring(c, 1, 1).isin(*STRIP_CHARACTERS)
              | F.substring(c, -1, 1).isin(*STRIP_CHARACTERS))
    return F.when(padded, F.regexp_replace(c, _STRIP_PATTERN, "")).otherwise(c)


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to DATE, NULL when it is not a real calendar day in ``fmt``.

    For the default ISO format the text must also have the exact shape
    ``dddd-dd-dd``; ``try_to_date`` then rejects days such as 2016-02-30.
    """
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(_ISO_DATE_PATTERN), parsed)
    return parsed


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(_DECIMAL_PATTERN)


def parse_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Text to DECIMAL, NULL when it is not a plain decimal number."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def flag_to_boolean(c) -> Column:
    """0 is false; any other value, a missing one included, is true."""
    return F.coalesce(_col(c) != 0, F.lit(True))


def round_ratio_half_up(numerator, denominator, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places``, halves away from zero.

    Both inputs are integers; the rounding is done in exact integer
    arithmetic, ``floor((2*k*|n| + d) / (2*d)) / k`` with ``k = 10**places``,
    so a ratio that is exactly a half never drifts through a binary double.
    The result is NULL when either input is NULL or the denominator is not
    positive.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    k = 10 ** places
    a = F.lit(2 * k) * F.abs(n) + d
    b = F.lit(2) * d
    quotient = (a - a % b) / b
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d > 0, signed / F.lit(float(k)))
