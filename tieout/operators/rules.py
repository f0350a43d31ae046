"""Rule sets for parsing raw cells into values."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tieout.functions.amounts import parse_amount, parse_plain_amount
from tieout.operators import sheet_dates


@dataclass(frozen=True)
class ParsingRules:
    """Options for parsing and validating a sheet.

    With ``strict_headers`` a client sheet needs all five columns, and may not repeat date, description or amount.
    Without ``clean_labels`` the coding and name columns are stored unchanged.
    """

    read_dates: Callable[[DataFrame], DataFrame] = sheet_dates.each_alone
    read_amount: Callable[[Column], Column] = parse_amount
    strict_headers: bool = False
    clean_labels: bool = True


CURRENT = ParsingRules()
LEGACY = ParsingRules(
    sheet_dates.like_the_first,
    parse_plain_amount,
    strict_headers=True,
    clean_labels=False,
)
WORDED = ParsingRules(sheet_dates.each_alone_or_worded)
DAY_FIRST = ParsingRules(sheet_dates.day_first_where_evident)

RULE_SETS = {
    "current": CURRENT,
    "legacy": LEGACY,
    "worded": WORDED,
    "day-first": DAY_FIRST,
}
