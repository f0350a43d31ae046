"""Date parsing.

Cells are matched with a regex and rewritten in ISO order before casting. Spark's pattern-based parser would
raise and catch an exception for each format that does not match, and its result depends on session settings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rint,
    rtrim,
    struct,
    substring,
    try_multiply,
    unix_date,
    when,
)

from tieout.functions.text import WHITESPACE_PATTERN

# Supported formats in order of precedence. Ambiguous dates are parsed as month-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M",
    "yyyy",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
    "dd-MMM-yy",
    "yyyyMMdd",
)
MONTH_NAMES = "january february march april may june july august september october november december".split()

# The placeholder for unparseable dates in reports, and the minimum date string length that tables accept.
NOT_A_DATE = "NaT"
MIN_DATE_LENGTH = 10

NANOSECONDS_PER_DAY = 86_400 * 10**9
TIME_OF_DAY_PATTERN = "[ T][0-9]{1,2}:[0-9]{2}"

_SHORT_MONTHS = "|".join(name[:3] for name in MONTH_NAMES)
_FORMAT_TOKEN_PATTERN = re.compile(r"y+|M+|d+|\.")
_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "yy": "([0-9]{2})",
    "MMM": f"((?i:{_SHORT_MONTHS}))",
    "MM": "(0[1-9]|1[0-2])",
    "M": "(0?[1-9]|1[0-2])",
    "dd": "(0[1-9]|[12][0-9]|3[01])",
    "d": "(0?[1-9]|[12][0-9]|3[01])",
    ".": r"\.",
}
_DAY_FIRST_FORMATS = tuple(fmt for fmt in DATE_FORMATS if re.match(r"d\WM\W", fmt))
_MONTH_FIRST_FORMATS = tuple(fmt for fmt in DATE_FORMATS if re.match(r"M\Wd\W", fmt))
_OTHER_FORMATS = tuple(
    fmt
    for fmt in DATE_FORMATS
    if fmt not in (*_DAY_FIRST_FORMATS, *_MONTH_FIRST_FORMATS)
)


def _cell_pattern(formats: Sequence[str], suffix: str = TIME_OF_DAY_PATTERN) -> str:
    """Build a whole-cell regex that tries the formats in order, allows padding or a suffix, and captures each field."""
    alternatives = "|".join(
        _FORMAT_TOKEN_PATTERN.sub(lambda token: _FIELD_PATTERNS[token.group()], fmt)
        for fmt in formats
    )
    return rf"(?s)\A{WHITESPACE_PATTERN}*+(?:{alternatives})(?:{suffix}.*|{WHITESPACE_PATTERN}*+)\z"


def _field_backreferences(field_letter: str, formats: Sequence[str]) -> str:
    """Concatenate a field's backreferences across the formats of a `_cell_pattern`. Only the matched format adds text."""
    fields = re.findall("y+|M+|d+", " ".join(formats))
    return "".join(
        f"${group_index}"
        for group_index, field in enumerate(fields, start=1)
        if field.startswith(field_letter)
    )


def matches_date_format(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Check whether a cell matches any of the formats, even if it is not a valid calendar date."""
    return cell.rlike(_cell_pattern(formats))


def _month_number(text: Column) -> Column:
    """Return the month number of the first English month name in the text."""
    month_abbr = lower(regexp_extract(text, f"(?i){_SHORT_MONTHS}", 0))
    return find_in_set(month_abbr, lit(_SHORT_MONTHS.replace("|", ",")))


def _parse_with_formats(
    cell: Column, formats: Sequence[str], suffix: str = TIME_OF_DAY_PATTERN
) -> Column:
    """Parse a cell as a date. Return null if no format matches or the date is invalid.

    Formats that need the same rewrite share one regex. Trying only the first matching format is sufficient,
    because a day that is out of range for its month is too large to be the month in another format.
    """
    format_groups = defaultdict(list)
    for fmt in formats:
        format_groups["" if "yyyy" in fmt else "20", "MMM" in fmt].append(fmt)

    iso_candidates = []
    for (century, has_month_name), format_group in format_groups.items():
        pattern = _cell_pattern(format_group, suffix)
        year, month, day = (
            _field_backreferences(letter, format_group) for letter in "yMd"
        )
        if has_month_name:
            replacement = concat(
                lit(f"{century}{year}-"), _month_number(cell), lit(f"-{day}")
            )
        else:
            replacement = f"{century}{year}-{month}-{day}"
        iso_candidates.append(
            when(cell.rlike(pattern), regexp_replace(cell, pattern, replacement))
        )
    return rtrim(coalesce(*iso_candidates), lit("-")).try_cast("date")


def to_date_string(date: Column) -> Column:
    """Format a date as yyyy-MM-dd if it is within the nanosecond timestamp range, 1677-09-22 to 2262-04-11.

    Out-of-range dates are treated as data entry errors and become null.
    """
    nanoseconds = try_multiply(unix_date(date), lit(NANOSECONDS_PER_DAY))
    return date_from_unix_date(
        rint(nanoseconds / NANOSECONDS_PER_DAY).cast("int")
    ).cast("string")


def parse_date(cell: Column) -> Column:
    """Parse a cell to a yyyy-MM-dd string using the first of `DATE_FORMATS` that yields a valid date, or return null."""
    return to_date_string(_parse_with_formats(cell, DATE_FORMATS))


def parse_ambiguous_date(cell: Column) -> Column:
    """Parse a cell such as ``3/4/2024`` into a struct of ``day_first`` and ``month_first`` dates, each null if invalid."""
    day_first, month_first = (
        _parse_with_formats(cell, formats, "[ T]")
        for formats in (_DAY_FIRST_FORMATS, _MONTH_FIRST_FORMATS)
    )
    return struct(day_first.alias("day_first"), month_first.alias("month_first"))


def parse_day_first(cell: Column) -> Column:
    """Parse a numeric day-first date to a yyyy-MM-dd string, or return null."""
    return to_date_string(_parse_with_formats(cell, _DAY_FIRST_FORMATS))


def _format_signature(cell: Column) -> Column:
    """Reduce a cell to its format signature: ``'3/14/2024 10:00'`` becomes ``'n/n/y:'``. Padding is preserved."""
    year_masked = regexp_replace(
        regexp_replace(cell, f"(?s){TIME_OF_DAY_PATTERN}.*", ":"), "[0-9]{4}", "y"
    )
    return regexp_replace(year_masked, "[0-9]+|[A-Za-z]{3}", "n")


def _needs_day_first(cell: Column) -> Column:
    """Check whether a parseable cell, such as ``13/2/2024``, matches only a day-first format."""
    return ~matches_date_format(cell, (*_OTHER_FORMATS, *_MONTH_FIRST_FORMATS))


def detect_date_style(cell: Column) -> Column:
    """Return a cell's date style as a struct of ``outline`` and ``day_first``, or null if it does not parse untrimmed."""
    signature = _format_signature(cell)
    is_valid = _parse_with_formats(cell, DATE_FORMATS).isNotNull() & ~signature.rlike(
        rf"\A{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}\z"
    )
    return when(
        is_valid,
        struct(signature.alias("outline"), _needs_day_first(cell).alias("day_first")),
    )


def parse_date_in_style(cell: Column, style: Column) -> Column:
    """Parse a cell only if it matches a style from `detect_date_style`. A null style falls back to `parse_date`."""
    day_first = style["day_first"]
    matches_style = _format_signature(cell) == style["outline"]
    return when(day_first, when(matches_style, parse_day_first(cell))).when(
        style.isNull() | (matches_style & ~_needs_day_first(cell)), parse_date(cell)
    )


def date_of_number(number: Column) -> Column:
    """Interpret a numeric cell as nanoseconds since the Unix epoch, so an Excel serial number becomes 1970-01-01."""
    nanoseconds = floor(number.try_cast("decimal(38,9)")).try_cast("long")
    return to_date_string(
        date_from_unix_date(
            floor(nanoseconds.cast("decimal(20,0)") / NANOSECONDS_PER_DAY).cast("int")
        )
    )


def date_or_placeholder(date: Column | str) -> Column:
    return coalesce(date, lit(NOT_A_DATE))


def is_storable_date(date: Column | str) -> Column:
    """Check the table constraint on ``date``. Only length is validated: ``'NaT'`` fails, ``'2024-02-30'`` passes."""
    return coalesce(length(date), lit(0)) >= MIN_DATE_LENGTH


def calendar_day(date: Column | str) -> Column:
    """Cast a stored date string to a date. Return null unless it is a valid date in strict yyyy-MM-dd format."""
    date_col = col(date) if isinstance(date, str) else date
    return when(
        date_col.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_col.try_cast("date"),
    )


def extract_year_month(date: Column | str) -> Column:
    """Return the first seven characters of a stored date string, without validation."""
    return substring(date, 1, 7)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal for comparisons that are independent of the session time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")
