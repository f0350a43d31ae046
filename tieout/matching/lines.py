"""Prepare the input lines for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tieout.operators.sides import union_sides, current_lines
from tieout.storage.scratch import materialize

# Maximum number of days between the bank and client dates of the same payment.
TOLERANCE_DAYS = 5


def prepare_match_lines(
    bank: DataFrame, client: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Union and materialise both tables' current lines as ``side``, ``id``, ``day``, ``cents`` and ``extra_cols``."""
    lines = union_sides(current_lines(bank), current_lines(client))
    return materialize(lines.select("side", "id", "day", "cents", *extra_cols))
