"""Column expressions used across the jobs; all are built-in Spark functions."""

from crease.functions.scalars import (
    flag_to_boolean,
    null_tokens,
    parse_date,
    parse_decimal,
    round_ratio_half_up,
    strip_whitespace,
    is_token,
)

__all__ = [
    "flag_to_boolean",
    "null_tokens",
    "parse_date",
    "parse_decimal",
    "round_ratio_half_up",
    "strip_whitespace",
    "is_token",
]
