"""Predefined queries that run the corpus operators on full tables in a data directory, checksumming large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from tieout.llm.decontamination import find_leaks
from tieout.llm.license_templates import BASE_TEMPLATES, TEMPLATES
from tieout.llm.licenses import scan_licenses
from tieout.llm.neighbours import build_index, search_index
from tieout.llm.packing import pack_sequences, sequence_pieces
from tieout.llm.quality import (
    THRESHOLD,
    is_held_out,
    score_quality,
    train_quality_model,
)
from tieout.llm.repeats import find_repeats
from tieout.llm.segments import resolve_tokenizer_path
from tieout.llm.simhash import group_near_duplicates
from tieout.llm.tables import read_corpus_table, training_labels
from tieout.llm.token_counts import count_tokens
from tieout.llm.token_files import read_token_files, write_token_files
from tieout.llm.token_stream import Encoding
from tieout.storage.scratch import get_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID, SEQUENCE_END_ID = 1, 2
TOKEN_LIMIT = 1024
MIN_PASSAGE_WORDS = 51
QUERY_EVERY, NEIGHBOURS = 20, 20


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited copy of a benchmark item, with the item and match location."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions and the positions of the three base phrases in it."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    base_ids = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out third."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is dropped when all repeated 400-byte substrings are removed.

    A repeated passage of over 50 words can be shorter than 400 bytes, in which case it is kept. The last two columns
    count the words and spans covered by all repeated passages of over 50 words, whether or not they are removed.
    """
    return find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=MIN_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_repeated_words",
        "bigint(size(word_spans)) AS n_word_spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write session-scoped token files and read back each document's offset, token count and checksum."""
    output_dir = get_scratch_folder(spark).unused_path("tokens")
    encoding = Encoding.from_file(
        resolve_tokenizer_path(TRAINING_TOKENIZER), FILE_END_ID
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), encoding, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents into 4,096-token sequences using the training tokenizer."""
    return pack_sequences(
        docs,
        Encoding.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_END_ID),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document's tokens after packing into 4,096-token sequences."""
    pieces = sequence_pieces(
        build_training_sequences(read_corpus_table(spark, data_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
