"""Read input files as rows of ``file_id``, ``path``, ``sheet_name`` and ``content``.

Files are identified by path and loaded in natural sort order (digit sequences are compared numerically), so the
latest version of a line takes precedence whether files are named by date or by sequence number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from tieout.operators.numbering import number_rows
from tieout.operators.skew import salted_join, repartition_across_tasks
from tieout.sources.tables import get_stream_options
from tieout.storage.folders import iter_hidden_paths, list_input_paths
from tieout.storage.scratch import materialize

# Maximum number of paths to broadcast to the tasks reading the files. Above this, the contents are shuffled instead.
BROADCAST_FILES = 250_000
# Problem code for a file or directory that Spark's readers skip because of its name.
HIDDEN_NAME = "hidden_name"

# Both return sheet rows, including a row 0 per file that holds its path. A decoder takes whole files:
# `workbook_rows` or `csv_rows`. A reader takes an inbox: `read_workbooks` or `read_exports`.
Decoder = Callable[[DataFrame], DataFrame]
Reader = Callable[[SparkSession, "Inbox"], DataFrame]


def _strip_scheme(path: Column | str) -> Column:
    """Strip the URI scheme, because Spark reports the same location as both ``file:/a`` and ``file:///a``."""
    return regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "").alias(
        "place"
    )


def _decode_uri(uri: str) -> Column:
    return url_decode(replace(col(uri), lit("+"), lit("%2B")))


def _natural_sort_key(path: str) -> Column:
    """Build the load-order sort key: the path with zero-padded numbers, then the unpadded path as a tiebreaker."""
    padded = regexp_replace(
        regexp_replace(_strip_scheme(path), "[0-9]+", f"{'0' * 20}$0"),
        "0*([0-9]{20,})",
        "$1",
    )
    return concat(padded, lit("\0"), _strip_scheme(path)).alias("load_order")


@dataclass(frozen=True)
class FileListing:
    """A snapshot of an inbox, so that files arriving during a load cannot change any file id.

    ``wanted`` lists ``count`` files, with ``is_found`` marking those found by the scan. ``largest`` is the maximum
    file size in bytes.
    """

    location: str
    found: DataFrame
    wanted: DataFrame
    count: int
    largest: int

    def _listed(self, is_found: bool) -> DataFrame:
        return self.wanted.filter(col("is_found") == is_found).drop("is_found")

    def _contents(self, scanned: DataFrame) -> DataFrame:
        contents = scanned.select(_strip_scheme("path"), "content")
        listed = self._listed(is_found=True)
        if self.count <= BROADCAST_FILES:
            return contents.join(broadcast(listed), "place").drop("place")
        return (
            repartition_across_tasks(contents, "place")
            .join(listed.hint("shuffle_hash"), "place")
            .drop("place")
        )

    def unread(self) -> DataFrame:
        """Return the files that the scan skips because they are empty, missing or hidden."""
        return self._listed(is_found=False).drop("place")

    def contents(self, max_bytes: int | None = None) -> DataFrame:
        """Return one row per file, optionally filtered by size. `unread` files have null ``content`` for reporting."""
        scanned = (
            self.found
            if max_bytes is None
            else self.found.filter(col("length") <= max_bytes)
        )
        return self._contents(scanned).unionByName(
            self.unread(), allowMissingColumns=True
        )

    def decoded(self, decode: Decoder, max_bytes: int | None = None) -> DataFrame:
        """Decode `contents` into sheet rows within the tasks that read the files."""
        is_hidden = isnotnull("problem") & col("path").rlike(
            r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$"
        )
        problem = when(is_hidden, HIDDEN_NAME).otherwise(col("problem"))
        return decode(self.contents(max_bytes)).withColumn("problem", problem)

    def lines(self, threshold_bytes: int) -> DataFrame:
        """Read files above the threshold as ``text`` lines across tasks. ``block`` and ``serial`` give line order."""
        raw_lines = self.found.sparkSession.read.text(
            self.location, lineSep="\n", recursiveFileLookup=True
        )
        lines = raw_lines.filter(col("_metadata.file_size") > threshold_bytes).select(
            _strip_scheme(_decode_uri("_metadata.file_path")),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        )
        listed = self._listed(is_found=True).drop("sheet_name")
        return salted_join(
            materialize(lines), listed, ["place"], spread_by=["serial"]
        ).drop("place")


@dataclass(frozen=True)
class Inbox:
    """An input location: a file, directory or glob.

    By default, all files are numbered in load order starting at ``first_id``, and ``sheet_name`` is read from each
    workbook. A ``listing`` of ``file_id``, ``path`` and optionally ``sheet_name`` specifies these per file instead.
    """

    location: str
    sheet_name: str | None = None
    listing: DataFrame | None = None
    first_id: int = 1

    def _numbered(self, scanned: DataFrame) -> DataFrame:
        spark = scanned.sparkSession
        listed = list_input_paths(scanned).select(_decode_uri("uri").alias("path"))
        hidden_paths = pa.array(iter_hidden_paths(spark, self.location), pa.string())
        paths = listed.union(spark.createDataFrame(pa.table({"path": hidden_paths})))
        unique_paths = paths.select("path", _natural_sort_key("path")).dropDuplicates(
            ["load_order"]
        )
        return number_rows(unique_paths, ["load_order"], self.first_id, "file_id")

    def files(self, spark: SparkSession) -> FileListing:
        """Return a snapshot of the files currently in the inbox."""
        scanned = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location)
        )
        listing = self.listing if self.listing is not None else self._numbered(scanned)
        metrics = Observation()
        if "sheet_name" not in listing.columns:
            listing = listing.withColumn(
                "sheet_name", lit(self.sheet_name).cast("string")
            )
        listed = listing.select("file_id", "path", "sheet_name", _strip_scheme("path"))
        combined = listed.unionByName(
            scanned.select(_strip_scheme("path"), "length"), allowMissingColumns=True
        )
        requested = (
            combined.withColumn(
                "size", F.max("length").over(Window.partitionBy("place"))
            )
            .filter("length IS NULL")
            .observe(
                metrics,
                expr("count(*) AS count"),
                expr("coalesce(max(size), 0) AS largest"),
            )
            .select(*listed.columns, isnotnull("size").alias("is_found"))
        )
        return FileListing(
            self.location, scanned, materialize(requested), **metrics.get
        )

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream each file once, excluding `unread` files. Files must arrive atomically, for example via a move.

        Each file has a ``load_order`` so that arrival order does not determine which version of a line takes
        precedence. Its ``file_id`` is a hash of its path.
        """
        reader = spark.readStream.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        return reader.load(
            self.location, schema=schema, **get_stream_options(spark)
        ).select(
            xxhash64(_strip_scheme("path")).alias("file_id"),
            _natural_sort_key("path"),
            "path",
            lit(self.sheet_name).cast("string").alias("sheet_name"),
            "content",
        )
