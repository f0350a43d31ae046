"""Input to a load: cleaned lines and a validation result for each source sheet, file or batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tieout.operators.skew import BROADCAST_ROWS, join_by_source

OK, BAD_DATE = "ok", "bad_date"


@dataclass(frozen=True)
class Intake:
    """Lines from multiple sources of the same ``kind``. ``source`` is the name of the source id column.

    ``lines`` has the source id, ``row_pos`` and the target table's columns except ``id``. Redelivered lines may
    appear twice: deduplication by key removes them later, so dropping them here would waste a shuffle.

    ``verdicts`` has one row per source, with its `extent`, its ``status`` (`OK` or the rejection reason), the
    ``inserted`` line count and the ``first_bad_pos``. Sources load in order of the ``ranked_by`` columns, then by id.
    """

    kind: str
    source: str
    lines: DataFrame
    verdicts: DataFrame
    ranked_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that sort `accepted_lines` in arrival order."""
        return *self.ranked_by, self.source, "row_pos"

    def accepted_lines(self, source_count: int | None = None) -> DataFrame:
        """Return lines from sources with status `OK`. Uses a broadcast join if ``source_count`` is known and small."""
        accepted_df = self.verdicts.filter(col("status") == OK)
        if source_count is not None and source_count <= BROADCAST_ROWS:
            return self.lines.join(
                broadcast(accepted_df.select(self.source, *self.ranked_by)), self.source
            )
        metadata_df = accepted_df.select(
            self.source, "first_pos", "last_pos", *self.ranked_by
        )
        return join_by_source(self.lines, metadata_df, self.source).drop(
            "first_pos", "last_pos"
        )
