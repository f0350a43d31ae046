"""Schemas of the stored ledger tables and the key columns of a ledger line."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, types
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType

LONG = types.LongType()
INT = types.IntegerType()
DOUBLE = types.DoubleType()
STRING = types.StringType()
BOOLEAN = types.BooleanType()
DAY = types.DateType()
MOMENT = types.TimestampNTZType()

# The natural key of a line. Amount comes first because it is the most selective column, which speeds up sorting by key.
LINE_KEY = ("amount", "date", "description")
LINE_COLUMNS = ("date", "description", "amount")
LABEL_COLUMNS = ("counterpart_coding", "talos_name")


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table: its name, its schema and the date column that determines each row's month.

    A table with a ``fold`` function is loaded incrementally by appending pre-aggregated batches by month. Batches
    that share a month are merged on read until compaction merges them permanently.
    """

    name: str
    fields: tuple[StructField, ...]
    dated_by: str = "date"
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate column types against the table schema and add any missing nullable columns as nulls."""
        dtypes = dict(df.dtypes)
        missing = [
            field
            for field in self.fields
            if field.nullable and field.name not in dtypes
        ]
        expected = (field for field in self.fields if field not in missing)
        invalid = [
            field.name
            for field in expected
            if dtypes.get(field.name) != field.dataType.simpleString()
        ]
        if invalid:
            raise TypeError(
                f"Columns of {self.name} are missing or of the wrong type: {', '.join(invalid)}"
            )
        return (
            df.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in missing}
            )
            if missing
            else df
        )

    def companion(self, suffix: str, *fields: StructField) -> Table:
        """Define an auxiliary table stored alongside this one, such as its load report."""
        return Table(f"{self.name}_{suffix}", fields)


ID_FIELD = required("id", LONG)
LINE_FIELDS = (
    required("date", STRING),
    required("description", STRING),
    optional("amount", DOUBLE),
)
LABEL_FIELDS = tuple(optional(name, STRING) for name in LABEL_COLUMNS)
BATCH_ORIGIN_FIELDS = (required("batch_id", LONG), required("row_pos", INT))
SHEET_ORIGIN_FIELDS = (required("sheet_id", LONG), required("row_pos", INT))
FILE_ORIGIN_FIELDS = (required("file_id", LONG), required("row_pos", INT))

BANK = Table("bankraw", (ID_FIELD, *LINE_FIELDS))
BANK_STAGING = Table("bankrawstg", BANK.fields)
CLIENT = Table("clientraw", (ID_FIELD, *LINE_FIELDS, *LABEL_FIELDS))
CLIENT_STAGING = Table("clientrawstg", CLIENT.fields)
PROCESSED = Table(
    "clientprocessed",
    (
        ID_FIELD,
        required("date", STRING),
        optional("description", STRING),
        optional("amount", DOUBLE),
        optional("coding", STRING),
        optional("entity", STRING),
        optional("name", STRING),
    ),
)
PROCESSED_STAGING = Table("clientprocessedstg", PROCESSED.fields)

LEDGER_TABLES = (
    BANK,
    BANK_STAGING,
    CLIENT,
    CLIENT_STAGING,
    PROCESSED,
    PROCESSED_STAGING,
)
TABLE_BY_SIDE = {"bank": BANK, "client": CLIENT}
