"""Amount parsing and comparison. Unparseable amounts become null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, replace, when

from tieout.functions.text import strip

# Amounts of this magnitude or greater are treated as data entry errors and excluded from all sums.
AMOUNT_LIMIT = 1e12


def _number_pattern(digits: str) -> str:
    return rf"[+-]?(?:(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?|(?i:infinity|inf))"


_GROUPED_NUMBER_PATTERN = _number_pattern("[0-9]++(?:_[0-9]++)*+")
_PLAIN_NUMBER_PATTERN = _number_pattern("[0-9]++")


def parse_amount(cell: Column) -> Column:
    """Parse a number, allowing surrounding whitespace, commas anywhere and underscores between digits.

    The regex check runs first because Spark's cast would also accept ``5d`` or ``0x1p3``.
    """
    cleaned = replace(strip(cell), lit(","))
    return when(
        cleaned.rlike(rf"\A{_GROUPED_NUMBER_PATTERN}\z"),
        replace(cleaned, lit("_")).try_cast("double"),
    )


def parse_plain_amount(cell: Column) -> Column:
    """Parse a number with no separators and optional surrounding ASCII whitespace. Return null on overflow."""
    amount = cell.try_cast("double")
    is_number = cell.rlike(rf"\A\s*+{_PLAIN_NUMBER_PATTERN}\s*+\z")
    return when(is_number, when(is_finite(amount) | cell.rlike("(?i)inf"), amount))


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null. Required before using amounts as keys, because Spark treats NaN as equal to NaN."""
    return nanvl(amount, lit(None))


def normalize_amount_key(amount: Column | str) -> Column:
    """Normalize an amount for use in a key: NaN becomes null and -0.0 becomes 0.0."""
    return nan_to_null(amount) + 0.0


def is_finite(amount: Column | str) -> Column:
    return F.abs(amount) < float("inf")


def is_valid_amount(amount: Column | str) -> Column:
    """Check that an amount can be summed: non-null, with an absolute value below `AMOUNT_LIMIT`."""
    return F.abs(amount) < AMOUNT_LIMIT


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero. Return null for invalid amounts."""
    return when(is_valid_amount(amount), F.round(amount * 100).cast("long"))
