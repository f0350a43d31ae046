"""Render chats as training text with a loss mask, and parse that text back, using only column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tieout.llm.byte_ranges import ByteSlicer, with_byte_slicer
from tieout.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

RECORDS_PER_PART = 1024

_ESCAPE = "\\"


def _regex_quote(literal: str) -> str:
    return rf"\Q{literal}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Loss is computed on ``trained_role`` texts.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker and ``reserved`` string. This prevents control token injection and is fully reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            len(token) < 2 or _ESCAPE in token
            for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        suffixes = [
            marker[start:] for marker in self.markers for start in range(len(marker))
        ]
        overlaps = sum(
            marker.startswith(suffix) or suffix.startswith(marker)
            for marker in self.markers
            for suffix in suffixes
        )
        if overlaps > len(self.markers):
            raise ValueError(
                "No marker may begin inside a marker, or texts could not be read back"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        token_pattern = "|".join(map(_regex_quote, (*self.markers, *self.reserved)))
        first_chars = _regex_quote(
            "".join(sorted({token[0] for token in (*self.markers, *self.reserved)}))
        )
        escaped = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        return regexp_replace(
            escaped, f"(?s)(?=[{first_chars}])(?={token_pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        raw_turns = F.filter(
            split(formatted, _regex_quote(self.opening)), lambda _, index: index > 0
        )
        delimiter_pattern = (
            f"{_regex_quote(self.separator)}|{_regex_quote(self.closing)}"
        )
        return transform(
            transform(raw_turns, lambda text: split(text, delimiter_pattern)),
            parse_turn,
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def read_span(span: Column, slicer: ByteSlicer) -> Column:
            return self.unescape(
                slicer(span["start"], span["start"] + span["size"]).cast("string")
            )

        return with_byte_slicer(
            formatted,
            lambda slicer: transform(loss_spans, lambda span: read_span(span, slicer)),
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    part_records: int | None = RECORDS_PER_PART,
) -> DataFrame:
    """Render chat records (see `normalize_turns`), ordered by their integer ``position``, in a single shuffle.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` (``start`` and ``size`` in UTF-8 bytes of the text) and
    ``n_unread``, the number of records without a known layout. Long chats are split into parts of ``part_records``
    positions, whose texts concatenate to the full chat. Pass None to get one row per chat and no ``part`` column.

    Records with a null position sort last, in a null part. Ties on position are broken by content, and duplicate
    records produce duplicate turns. Records with a null ``conv_id`` form one chat. Other columns are ignored.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.separator),
        )
        is_trained = turn["role"] == template.trained_role
        return struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    part_cols = {"part": floor(col("position") / part_records)} if part_records else {}
    keys = ["conv_id", *part_cols]
    record = struct(
        isnull("position").alias("last"),
        "position",
        "turns",
        isnull("layout").alias("unread"),
    )
    parts = (
        normalize_turns(records, layouts)
        .withColumns({**part_cols, "record": record})
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("record")).alias("records"),
            count_if("record.unread").alias("n_unread"),
        )
    )
    exploded_turns = posexplode_outer(transform(flatten("records.turns"), render_turn))
    turns = parts.select(*keys, "n_unread", exploded_turns.alias("index", "turn"))

    turn_text = concat("turn.head", "turn.body", lit(template.closing))
    body_size = octet_length("turn.body")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = (
        F.sum(octet_length(turn_text)).over(cumulative_window)
        - len(template.closing.encode())
        - body_size
    )
    span = when(
        col("turn.trained"),
        struct(body_start.cast("int").alias("start"), body_size.alias("size")),
    )
    turns_with_spans = turns.withColumns(
        {"piece": struct("index", turn_text.alias("text")), "span": span}
    )
    return turns_with_spans.groupBy(*keys).agg(
        array_join(sort_array(collect_list("piece"))["text"], "").alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
        F.max("n_unread").alias("n_unread"),
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted row and return counts and SHA-256 digests for round-trip validation against its source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    keys = [name for name in ("conv_id", "part") if name in formatted_df.columns]
    parsed_df = formatted_df.select(
        *keys,
        template.read_turns(col("text")).alias("turns"),
        array_join(template.read_loss_texts(col("text"), col("loss_spans")), "").alias(
            "trained"
        ),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        *keys,
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
