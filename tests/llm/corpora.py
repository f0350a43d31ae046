"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi nu pe ra si to vu za ber lin dor fen gal hé ñu ört".split()
_STOPWORDS = "the of and to in".split()

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "identity",
    "doc",
    "digest",
    "spans",
    "bytes",
    "copy",
    "score",
    "fingerprint",
    "size",
    "ids",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with stopwords."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).rstrip(" ,.\n").capitalize() + "."


# Nulls, empty and very long texts, duplicate rows, duplicate ids, boundary ids and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, generate_text(9004, 90)),
    (None, None),
    (9005, generate_text(9005, 90)),
    (9005, generate_text(9005, 90)),
    (9006, generate_text(9006, 30)),
    (9006, generate_text(9007, 30)),
    (9008, generate_text(9008, 160_000)),
    (9009, "x" * 70_000),
    (-(2**63), "Ünï  cödé　\n\n 漢字 🙂 é. İSTANBUL ΟΔΟΣ, it's 12,5%\x00\x1c!"),
    (2**63 - 1, "a<|endoftext|> b <|endoftext|>\n<|startoftext|><|ENDOFTEXT|>  "),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and each column in `CONFLICTING_COLUMN_NAMES`."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that `create_documents_df` adds."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def split_ascii_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
