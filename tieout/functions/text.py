"""Text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    size,
    sort_array,
    split,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Unicode White_Space plus the four ASCII separators, as a regex and as literal characters. The highest is U+3000.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_WORD_WITH_DIGIT_PATTERN = r"(?<!\p{L})\p{L}*+\p{N}[\p{L}\p{N}]*+"
INVOICE_REFERENCE_PATTERN = "[0-9]{7,}"

# Placeholder stored in tables for an empty text cell.
MISSING_TEXT = "nan"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming scans the whole string, so skip it in the common case where both ends are printable ASCII.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(_WHITESPACE_CHARS)))


def required_text(cell: Column) -> Column:
    """Trim a cell, replacing null with ``'nan'``."""
    return coalesce(strip(cell), lit(MISSING_TEXT))


def optional_text(cell: Column) -> Column:
    """Like `required_text`, but return null for blank strings."""
    return nullif(required_text(cell), lit(""))


def has_text(text: Column) -> Column:
    """Check that stored text is not null, ``''`` or ``'nan'``."""
    return text.isNotNull() & ~text.isin("", MISSING_TEXT)


def text_or_null(text: Column) -> Column:
    """Replace missing-value placeholders in stored text with null."""
    return when(has_text(text), text)


def normalize_column_name(
    header: Column, position: Column, lower: bool = True
) -> Column:
    """Normalize a header cell: ``'Amount (USD)'`` becomes ``amount_usd``, and a null third cell ``unnamed_2``."""
    name = btrim(regexp_replace(header, NON_WORD_PATTERN, "_"), lit("_"))
    return coalesce(
        F.lower(name) if lower else name,
        concat(lit("unnamed_"), position.cast("string")),
    )


def column_names(headers: Column) -> Column:
    """Return the normalized column names for a header row, in order."""
    return transform(
        headers, lambda header, position: normalize_column_name(header, position)
    )


def last_position(names: Column, name: Column | str) -> Column:
    """Return the 1-based index of a name's last occurrence in an array, or null if it is absent."""
    reverse_position = nullif(array_position(reverse(names), name), lit(0))
    return (size(names) - reverse_position + 1).cast("int")


def split_on_spaces(text: Column | str) -> Column:
    """Split text on spaces, dropping empty tokens."""
    return array_remove(split(text, " "), "")


def words(text: Column) -> Column:
    """Split stored text into lowercase alphanumeric tokens, in order. ``'nan'`` and null yield an empty array."""
    cleaned = regexp_replace(
        coalesce(text_or_null(text), lit("")), NON_WORD_PATTERN, " "
    )
    return split_on_spaces(F.lower(cleaned))


def wording(text: Column) -> Column:
    """Normalize stored text to uppercase words, as on bank statements, separated by single spaces.

    Tokens containing a digit are dropped: they are references and card numbers, which do not recur.
    """
    upper_text = upper(coalesce(text_or_null(text), lit("")))
    return trim(
        regexp_replace(
            upper_text, f"(?:{NON_WORD_PATTERN}+|{_WORD_WITH_DIGIT_PATTERN})++", " "
        )
    )


def extract_invoice_references(description: Column) -> Column:
    """Extract the distinct sequences of seven or more digits from a description, in order."""
    return array_distinct(
        regexp_extract_all(description, lit(INVOICE_REFERENCE_PATTERN), 0)
    )


def extract_valid_invoices(description: Column) -> Column:
    """Like `extract_invoice_references`, but exclude all-zero references, which are placeholders."""
    return F.filter(
        extract_invoice_references(description),
        lambda reference: reference.rlike("[1-9]"),
    )


def invoice_set_key(description: Column) -> Column:
    """Build a sorted, space-separated key from `extract_valid_invoices`. Return null if there are no invoices."""
    return nullif(
        array_join(sort_array(extract_valid_invoices(description)), " "), lit("")
    )


def extract_first_reference(description: Column) -> Column:
    return regexp_substr(description, lit(INVOICE_REFERENCE_PATTERN))


def normalize_case_and_whitespace(text: Column) -> Column:
    return F.lower(regexp_replace(text, f"{WHITESPACE_PATTERN}+", ""))


def normalize_alphanumeric(text: Column) -> Column:
    return regexp_replace(F.lower(text), NON_WORD_PATTERN, "")
