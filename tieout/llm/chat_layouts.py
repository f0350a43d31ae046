"""Normalize chat records with different layouts into canonical turns, using only column expressions.

A record's schema fingerprint is the hash of its nested field paths. It selects a `ChatLayout`, which maps fields to
roles and texts. Paths that no layout references are excluded from the hash, so ids and metadata do not affect it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StructType, VariantType


def _get_variant_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FieldSource:
    """Maps a non-null field to one turn with a fixed role. A non-empty ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None

    @property
    def paths(self) -> list[str]:
        return [self.path, self.addition] if self.addition else [self.path]

    def turns(self, record: Column) -> Column:
        text, *additions = (_get_variant_string(record, path) for path in self.paths)
        full_text = concat_ws(
            "\n\n", text, *(nullif(addition, lit("")) for addition in additions)
        )
        return when(text.isNull(), array()).otherwise(
            array(_turn_struct(lit(self.role), full_text))
        )


@dataclass(frozen=True)
class MessageSource:
    """Maps each object in the array at ``path`` to one turn. If ``path`` is None, maps the record itself."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def _turn_of(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role)
        mapped_roles = (
            when(role == name, lit(canonical))
            for name, canonical in self.role_names.items()
        )
        return _turn_struct(
            coalesce(*mapped_roles, role), _get_variant_string(message, self.text)
        )

    def turns(self, record: Column) -> Column:
        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return coalesce(transform(messages, self._turn_of), array())


@dataclass(frozen=True)
class ChatLayout:
    """The ordered sources of a record's turns. All source paths are required unless listed in ``optional``."""

    name: str
    sources: tuple[FieldSource | MessageSource, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for source in self.sources for path in source.paths} | set(
            self.optional
        )

    def fingerprints(self) -> list[Column]:
        subsets = chain.from_iterable(
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [
            _schema_fingerprint(lit(sorted(self.paths.difference(omitted_paths))))
            for omitted_paths in subsets
        ]


_SYSTEM_FIELD = FieldSource("system", "system")

LAYOUTS = (
    ChatLayout("turn", (MessageSource(None, "role", "text"),)),
    ChatLayout("message", (MessageSource(None, "role", "content"),)),
    ChatLayout(
        "messages",
        (_SYSTEM_FIELD, MessageSource("messages", "role", "content")),
        ("system", "prompt", "text"),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_FIELD,
            MessageSource(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system", "text"),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_FIELD,
            FieldSource("user", "instruction", "input"),
            FieldSource("assistant", "output"),
        ),
        ("system", "input", "text"),
    ),
    ChatLayout(
        "instruction_response",
        (
            _SYSTEM_FIELD,
            FieldSource("user", "instruction", "context"),
            FieldSource("assistant", "response"),
        ),
        ("system", "context"),
    ),
    ChatLayout(
        "prompt_completion",
        (
            _SYSTEM_FIELD,
            FieldSource("user", "prompt"),
            FieldSource("assistant", "completion"),
        ),
        ("system",),
    ),
    ChatLayout(
        "prompt_response",
        (
            _SYSTEM_FIELD,
            FieldSource("user", "prompt"),
            FieldSource("assistant", "response"),
        ),
        ("system",),
    ),
    ChatLayout(
        "question_answer",
        (
            FieldSource("user", "question", "context"),
            FieldSource("assistant", "answer"),
        ),
        ("context",),
    ),
)


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's field paths up to ``depth`` levels deep, such as ``messages`` and ``messages[].role``."""

    def entry_paths(entry: Column) -> Column:
        path = (
            entry["key"] if prefix is None else concat(prefix, lit("."), entry["key"])
        )
        return concat(array(path), _field_paths(entry["value"], depth - 1, path))

    def element_paths(element: Column) -> Column:
        return _field_paths(element, depth - 1, concat(prefix, lit("[]")))

    nested = []
    if depth > 0:
        nested.append(
            transform(
                map_entries(try_variant_get(value, "$", "map<string, variant>")),
                entry_paths,
            )
        )
    if depth > 1 and prefix is not None:
        nested.append(
            transform(try_variant_get(value, "$", "array<variant>"), element_paths)
        )
    return coalesce(*map(flatten, nested), array().cast("array<string>"))


def _record_as_variant(records: DataFrame) -> Column:
    data_type = records.schema["record"].dataType
    if isinstance(data_type, (StructType, MapType)):
        return to_variant_object("record")
    return (
        col("record")
        if isinstance(data_type, VariantType)
        else try_parse_json(col("record").cast("string"))
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each ``record`` (JSON string, struct, map or variant) at ``position`` in chat ``conv_id`` into turns.

    Returns one row per record with ``conv_id``, ``position``, all field ``paths``, ``fingerprint``, the ``layout`` name
    and ``turns`` (``role`` and ``text``). Null message roles and texts become empty strings. Null, malformed or
    unrecognised records get a null layout and no turns. If several layouts match, the first takes precedence.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    parsed_df = records.select(
        "conv_id", "position", _record_as_variant(records).alias("record")
    )
    paths_df = parsed_df.withColumn(
        "paths", sort_array(array_distinct(_field_paths(col("record"), depth)))
    )
    hashed_df = paths_df.withColumn(
        "fingerprint", _schema_fingerprint(array_intersect("paths", lit(known_paths)))
    )

    name, turns = lit(None), array()
    for layout in reversed(layouts):
        is_match = col("fingerprint").isin(layout.fingerprints())
        name = when(is_match, layout.name).otherwise(name)
        turns = when(
            is_match,
            concat(*(source.turns(col("record")) for source in layout.sources)),
        ).otherwise(turns)
    return hashed_df.select(
        "conv_id",
        "position",
        "paths",
        "fingerprint",
        name.alias("layout"),
        turns.alias("turns"),
    )


def count_records_by_layout(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records by ``layout`` and set of ``paths``. A null layout marks a schema that still needs a mapping."""
    grouped = normalize_turns(records, layouts).groupBy(
        "layout", "fingerprint", "paths"
    )
    return grouped.agg(count("*").alias("records"))
