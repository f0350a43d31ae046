"""Pure-Python, scalar reference implementations of the cleaning rules, used to compute expected test results."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

_TIME_SUFFIX = re.compile(r"[ T][0-9]{1,2}:[0-9]{2}.*", re.DOTALL)
_DATE_FORMATS = (
    *(
        "%Y-%m-%d",
        "%Y-%m",
        "%Y",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%d-%m-%Y",
        "%m.%d.%Y",
        "%d.%m.%Y",
    ),
    *("%d %b %Y", "%b %d, %Y", "%d-%b-%y", "%Y%m%d"),
)
_FIXED_WIDTH_FORMATS = {"%d-%b-%y": 9, "%Y%m%d": 8}


def _parse_with_format(text: str, date_format: str) -> date | None:
    is_well_formed = (
        text.isascii()
        and text.isprintable()
        and text.count(" ") == date_format.count(" ")
    )
    if not is_well_formed or len(text) != _FIXED_WIDTH_FORMATS.get(
        date_format, len(text)
    ):
        return None
    try:
        parsed_date = datetime.strptime(text, date_format).date()
    except ValueError:
        return None
    return (
        parsed_date.replace(year=2000 + parsed_date.year % 100)
        if "%y" in date_format
        else parsed_date
    )


def _detect_date_format(text: str) -> str | None:
    return next(
        (
            date_format
            for date_format in _DATE_FORMATS
            if _parse_with_format(text, date_format)
        ),
        None,
    )


def _to_iso_date(value: date | None) -> str | None:
    return (
        value.isoformat()
        if value and date(1677, 9, 22) <= value <= date(2262, 4, 11)
        else None
    )


def read_date(cell: str | None) -> str | None:
    text = _TIME_SUFFIX.sub("", (cell or "").strip())
    date_format = _detect_date_format(text)
    return date_format and _to_iso_date(_parse_with_format(text, date_format))


def read_date_in_first_format(cell: str | None, first_cell: str) -> str | None:
    """Parse using the format of the sheet's first date (legacy rule). Both cells or neither must include a time."""
    date_format = _detect_date_format(_TIME_SUFFIX.sub("", first_cell))
    if date_format is None:
        return read_date(cell)
    if cell is None or bool(_TIME_SUFFIX.search(cell)) != bool(
        _TIME_SUFFIX.search(first_cell)
    ):
        return None
    return _to_iso_date(_parse_with_format(_TIME_SUFFIX.sub("", cell), date_format))


def _parse_number(text: str) -> float | None:
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if text.isascii() and text == text.strip() and not math.isnan(number)
        else None
    )


def read_amount(cell: str | None) -> float | None:
    return _parse_number((cell or "").strip().replace(",", ""))


def read_plain_amount(cell: str | None) -> float | None:
    text = (cell or "").strip(" \t\n\r\f\v")
    number = None if "_" in text else _parse_number(text)
    return (
        None
        if number is not None and math.isinf(number) and "inf" not in text.lower()
        else number
    )
