"""Scalar expressions used across the ledger operators.

Numbers typed by people are guarded by a regular expression before they are
cast, because Spark's cast accepts forms such as ``1d`` or ``0x1p3`` that are
not valid entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The special floating-point words, in any case, with an optional sign.
SPECIAL_NUMBER_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The characters Python's str.strip() removes: ASCII white space, the four
# information separators and the Unicode space and line separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """The double value of ``text`` when it is a number in entry form, else NULL.

    ``nan``, ``inf`` and ``infinity`` (any case, optional sign) are numbers.
    """
    t = _col(text)
    infinite = F.when(t.startswith("-"), float("-inf")).otherwise(float("inf"))
    special = F.when(F.lower(t).endswith("nan"), float("nan")).otherwise(infinite)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).when(t.rlike(SPECIAL_NUMBER_PATTERN), special)


def parse_finite_number(text) -> Column:
    """Like :func:`parse_number` but only finite decimal forms are accepted."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_integer_text(text) -> Column:
    return _col(text).rlike(INTEGER_PATTERN)


def parse_integer(text) -> Column:
    """The long value of an integer written as text (optional sign), else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def strip_whitespace(text) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(
        _col(text), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def week_start(date) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(_col(date), "week")


def elapsed_hours(start, end) -> Column:
    """Hours between two naive timestamps, from their microsecond difference."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def round_half_up(value, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(value), digits)
