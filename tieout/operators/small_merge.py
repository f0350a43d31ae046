"""Fast path for incremental loads: upsert a small batch into a large table written by an earlier load.

Such a table has unique keys and consecutive ids. Each new line therefore replaces at most one stored row, and a
stored row's new id follows from the number of replaced rows before it. The table is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from tieout.operators.dedupe import keep_latest, lines_with_valid_key, prefilter_by_keys
from tieout.operators.numbering import get_max_id, number_rows
from tieout.schemas import LINE_KEY
from tieout.storage.scratch import materialize


def merge_few_lines(
    stored: DataFrame, size: int, lines: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return ``stored`` (``size`` rows) with ``lines`` upserted. The batch must be small enough to broadcast its ids."""
    incoming_df = number_rows(keep_latest(lines, order), order).select(*stored.columns)
    incoming_keys_df = lines_with_valid_key(incoming_df).select(*LINE_KEY)
    candidates_df = prefilter_by_keys(
        lines_with_valid_key(stored), incoming_keys_df, LINE_KEY
    )
    replaced_df = materialize(
        candidates_df.join(incoming_keys_df, list(LINE_KEY), "left_semi").select("id")
    )
    replaced_ids = np.sort(replaced_df.toArrow()["id"].to_numpy())

    @arrow_udf("bigint")
    def count_replaced_before(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(replaced_ids, ids.to_numpy()))

    retained_df = stored.join(broadcast(replaced_df), "id", "left_anti")
    max_retained_id = get_max_id(stored) + size - len(replaced_ids)
    return retained_df.withColumn(
        "id", col("id") + size - count_replaced_before("id")
    ).unionByName(incoming_df.withColumn("id", col("id") + max_retained_id))
