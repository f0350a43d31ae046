"""Parse CSV exports into a single DataFrame of sheet rows.

Spark's CSV source pads or truncates records to a fixed width, loses row order and silently repairs malformed quoting.
The loads need the original width, order and quoting errors, so records and fields are parsed with regular expressions,
still inside the JVM. Small files are read whole by a single task. Large files are read line by line in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from tieout.operators.skew import KeySkew
from tieout.operators.windows import (
    apply_window_functions,
    group_row_number,
    group_lag,
    running_max,
    running_sum,
)
from tieout.sources.files import Inbox
from tieout.storage.scratch import materialize

WHOLE_FILE_BYTES = 64 * 2**20

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack depth on any input size.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f'(?:{_UNCLOSED_QUOTED_FIELD}"|{_UNQUOTED_FIELD})'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_WELL_FORMED = rf"\A(?:{_RECORD}\r?\n)*+{_RECORD}\z"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_RECORD})"
_NEXT_FIELD = rf"\G({_FIELD}),"
_COMPLETE_LINE = rf"\A{_RECORD}\r?\z"
_UNCLOSED_QUOTE_LINE = rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z"

_LINE_ORDER = ("block", "serial")


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _to_sheet_rows(records: DataFrame) -> DataFrame:
    fields = regexp_extract_all(concat("record", lit(",")), lit(_NEXT_FIELD))
    return records.select(
        col("file_id").alias("sheet_id"),
        coalesce("row_pos", lit(0)).alias("row_pos"),
        expr("if(row_pos > 0, NULL, path) AS path"),
        coalesce(transform(fields, _parse_field), array().cast("array<string>")).alias(
            "cells"
        ),
        "problem",
    )


def csv_rows(files: DataFrame) -> DataFrame:
    """Parse whole files into rows of string ``cells``, with ``file_id`` as ``sheet_id``. Empty lines are skipped.

    A file that is empty, is not UTF-8 or has malformed quoting produces one empty row with the error in ``problem``.
    """
    decoded = try_validate_utf8(coalesce(col("content").cast("string"), lit("")))
    text_df = files.select(
        "file_id", "path", regexp_replace(decoded, r"\A\ufeff", "").alias("text")
    )
    records = when(
        col("text").rlike(_WELL_FORMED), regexp_extract_all("text", lit(_NEXT_RECORD))
    )
    error_code = when(isnull("records"), "unreadable").when(
        size("records") == 0, "empty"
    )
    return _to_sheet_rows(
        text_df.select("file_id", "path", records.alias("records"))
        .withColumn("problem", error_code)
        .select(
            "file_id",
            "path",
            "problem",
            posexplode_outer("records").alias("row_pos", "record"),
        )
    )


def _with_quote_state(lines: DataFrame, file_skew: KeySkew) -> DataFrame:
    """Add ``ends_open``, which flags lines that end inside a quoted field.

    The end state depends on the start state, so each line is evaluated as starting both outside and inside quotes.
    A line either preserves the state, toggles it, or resets it to a known value. The actual state is the value at
    the most recent reset, flipped once for each toggle since.
    """
    opens_quote = col("text").rlike(_UNCLOSED_QUOTE_LINE)
    stays_open = ~concat(lit('"'), "text").rlike(_COMPLETE_LINE)
    if lines.filter(opens_quote).isEmpty():
        return lines.withColumn("ends_open", lit(False))
    toggles = running_sum((opens_quote & ~stays_open).cast("int"))
    numbered_df = materialize(
        apply_window_functions(
            lines, file_skew, _LINE_ORDER, number=group_row_number(), swaps=toggles
        )
    )
    # Pack the line number into the high bits and the state into the low bit, so the running max is the latest reset.
    encoded_reset = 2 * col("number") + (opens_quote.cast("int") + col("swaps")) % 2
    latest_reset = running_max(
        when(opens_quote == stays_open, encoded_reset).otherwise(0)
    )
    state_df = apply_window_functions(
        numbered_df, file_skew, _LINE_ORDER, settled=latest_reset
    )
    return materialize(
        state_df.selectExpr(*lines.columns, "(settled + swaps) % 2 = 1 AS ends_open")
    )


def _parse_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of `FileListing.lines` into the same rows that `csv_rows` returns."""
    file_skew = KeySkew.measure(lines, ["file_id"])
    ends_record = ~col("ends_open") & ~col("text").isin("", "\r")
    numbered_df = apply_window_functions(
        _with_quote_state(lines, file_skew),
        file_skew,
        _LINE_ORDER,
        records=running_sum(ends_record.cast("int")),
        starts_open=group_lag(col("ends_open"), "serial"),
    )
    requoted_text = when(col("starts_open"), concat(lit('"'), "text")).otherwise(
        col("text")
    )
    is_valid = is_valid_utf8("text") & requoted_text.rlike(
        f"{_COMPLETE_LINE}|{_UNCLOSED_QUOTE_LINE}"
    )
    row_pos = (col("records") - ends_record.cast("int")).cast("int")
    indexed_df = materialize(
        numbered_df.withColumns({"is_sound": is_valid, "row_pos": row_pos})
    )

    error_sql = """CASE WHEN NOT bool_and(is_sound) OR count_if(ends_open) > count_if(starts_open) THEN 'unreadable'
                      WHEN max(records) = 0 THEN 'empty' END AS problem"""
    invalid_files = (
        indexed_df.groupBy("file_id", "path")
        .agg(expr(error_sql))
        .filter("problem IS NOT NULL")
    )
    valid_lines = file_skew.join(
        indexed_df.filter(col("ends_open") | ends_record),
        invalid_files,
        "left_anti",
        spread_by=["serial"],
    )
    text = array_join(
        sort_array(collect_list(struct(*_LINE_ORDER, "text")))["text"], "\n"
    )
    records = valid_lines.groupBy("file_id", "row_pos", "path").agg(
        regexp_replace(text, r"\r\z", "").alias("record")
    )
    return _to_sheet_rows(records.unionByName(invalid_files, allowMissingColumns=True))


def read_exports(
    spark: SparkSession, inbox: Inbox, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read an inbox's CSV files in the `csv_rows` format, splitting those over ``whole_file_bytes`` across tasks."""
    files = inbox.files(spark)
    if files.largest <= whole_file_bytes:
        return files.decoded(csv_rows)
    large_file_rows = _parse_rows_from_lines(materialize(files.lines(whole_file_bytes)))
    return files.decoded(csv_rows, whole_file_bytes).unionByName(large_file_rows)
