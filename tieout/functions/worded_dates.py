"""Reading dates that are written out in English words, such as 'Sunday, the 3rd of March 2024'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, trim, when

from tieout.functions.dates import MONTH_NAMES, matches_date_format
from tieout.functions.text import NON_WORD_PATTERN

_WEEKDAY_PATTERN = "mon(?:day)?|tue(?:s(?:day)?)?|wed(?:nesday)?|thu(?:rs?(?:day)?)?|fri(?:day)?|sat(?:urday)?|sun(?:day)?"
_FILLER_PATTERN = rf"(?is)\b[0-9]{{1,2}}:[0-9]{{2}}.*|(?<=[0-9])(?:st|nd|rd|th)\b|\b(?:{_WEEKDAY_PATTERN}|the|day|of|on|at)\b"
_MONTH_SPELLINGS = "|".join([*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)])
_MONTH_PATTERN = f"(?=(?<month>...))(?i:{_MONTH_SPELLINGS})"
_DAY_PATTERN = "(?<day>[0-9]{1,2})"
_YEAR_PATTERN = "(?<year>[0-9]{4})"

# Maps each field order, after removing filler words and punctuation, to a replacement in a supported date format.
_REWRITES = {
    f"{_MONTH_PATTERN} ?{_DAY_PATTERN} {_YEAR_PATTERN}": "${day} ${month} ${year}",
    f"{_DAY_PATTERN} ?{_MONTH_PATTERN} ?{_YEAR_PATTERN}": "${day} ${month} ${year}",
    f"{_YEAR_PATTERN} ?{_MONTH_PATTERN} ?{_DAY_PATTERN}": "${day} ${month} ${year}",
    f"{_MONTH_PATTERN} {_YEAR_PATTERN}": "1 ${month} ${year}",
    f"{_YEAR_PATTERN} (?<month>[0-9]{{1,2}}) {_DAY_PATTERN}": "${year}-${month}-${day}",
}


def normalize_worded_date(cell: Column) -> Column:
    """Normalize a cell for `parse_date` if it has a four-digit year and either a month name or year-first order.

    Nothing is inferred: cells with no year, a two-digit year or unrecognized words remain unparseable.
    """
    # Only a successful rewrite removes the "?" sentinel, so stripping punctuation alone cannot produce a date.
    text = concat(
        lit("?"),
        trim(
            regexp_replace(
                regexp_replace(cell, _FILLER_PATTERN, " "), NON_WORD_PATTERN, " "
            )
        ),
    )
    for pattern, replacement in _REWRITES.items():
        text = regexp_replace(text, rf"\A\?{pattern}\z", replacement)
    return when(matches_date_format(cell), cell).otherwise(text)
