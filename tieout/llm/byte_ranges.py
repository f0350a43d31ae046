"""Slice multiple byte ranges from one text using column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform

ByteSlicer = Callable[[Column, Column], Column]


def with_byte_slicer(text: Column, func: Callable[[ByteSlicer], Column]) -> Column:
    """Return ``func(slicer)``, where ``slicer`` extracts the zero-based byte range [start, stop) from ``text``.

    Inside a higher-order array function, Spark would copy the entire text for every element. Wrapping the bytes in a
    single-element array ensures they are copied only once.
    """

    def apply_to_bytes(data: Column) -> Column:
        return func(
            lambda start, stop: data.substr(
                (start + 1).cast("int"), (stop - start).cast("int")
            )
        )

    return transform(array(text.cast("binary")), apply_to_bytes)[0]
