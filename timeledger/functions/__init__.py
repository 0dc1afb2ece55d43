"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from timeledger.functions.expressions import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    elapsed_hours,
    is_integer_text,
    parse_integer,
    parse_number,
    round_half_up,
    strip_whitespace,
    week_start,
)

__all__ = [
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "elapsed_hours",
    "is_integer_text",
    "parse_integer",
    "parse_number",
    "round_half_up",
    "strip_whitespace",
    "week_start",
]
