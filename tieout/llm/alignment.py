"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

import numpy as np

# Score for a matching word, penalty for a substitution, and penalty for an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1
_SCORE_SCALE = 2**32


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and stop offsets in the passage.

    Only one row of the scoring matrix is stored. Each cell packs the score into its high bits and the start offset into
    its low bits, so taking a maximum also propagates the start. Gaps within a row use a cumulative maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * _SCORE_SCALE)
    row, best_cell, stop = initial_row, 0, 0
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_SCALE, -MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row - GAP * _SCORE_SCALE, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        column = int(row.argmax())
        if row[column] // _SCORE_SCALE > best_cell // _SCORE_SCALE:
            best_cell, stop = int(row[column]), column
    return *divmod(best_cell, _SCORE_SCALE), stop
