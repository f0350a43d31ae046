"""Match a bulk payment to a subset of open client lines that sums to its amount.

Given enough lines, some subset sums to almost any amount, so an equal total alone is not a match. A subset is a
candidate only with one of the following types of evidence. Every candidate is evaluated using joins, regardless of
its size, dates and signs:

* ``invoices``: all open lines booked under the invoices that the payment references.
* ``day_total``: all open lines on any single day for the counterparty that the payment names in full.
* ``same_wording``: that counterparty's open lines on a single day with the same description, ignoring numbers.
* ``month_total``: all of that counterparty's open lines in a single month, as on a monthly statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    trunc,
    xxhash64,
)

from tieout.functions.text import (
    invoice_set_key,
    normalize_case_and_whitespace,
    wording,
    split_on_spaces,
)
from tieout.matching.lines import prepare_match_lines
from tieout.operators.pairing import pair_in_passes
from tieout.operators.sides import union_sides, is_side
from tieout.operators.skew import KeySkew, salted_join
from tieout.storage.scratch import materialize

# Prefer matching a total to a payment within this many days over a much earlier or later one.
NEAR_DAYS = 10
# Legal suffixes of company names, which banks often omit.
_LEGAL_FORMS = "( (AG|BV|CO|CORP|GMBH|INC|LIMITED|LLC|LLP|LTD|PLC|SA))+$"


def _deduplicate_client_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest of any client lines that differ only in case or whitespace, as duplicates distort totals."""
    duplicate_groups = lines.filter(is_side("client")).groupBy(
        "cents", "day", normalize_case_and_whitespace(col("description"))
    )
    latest_lines = duplicate_groups.agg(
        max_by(struct(*lines.columns), "id").alias("line")
    ).select("line.*")
    return lines.filter(is_side("bank")).unionByName(materialize(latest_lines))


def _exclude_one_to_one_matches(lines: DataFrame, *passes: list[str]) -> DataFrame:
    """Return the lines left unmatched after one-to-one pairing on each list of keys."""
    value_cols = [name for name in lines.columns if name not in ("side", "id")]
    results = pair_in_passes(lines, passes, value_cols, of_partner=())
    return materialize(results.filter("partner IS NULL").select(*lines.columns))


def _exclude_subset_members(lines: DataFrame, subsets: DataFrame) -> DataFrame:
    matched_ids = subsets.selectExpr(
        "stack(2, 'bank', bank_id, 'client', client_id) AS (side, id)"
    ).distinct()
    return lines.join(matched_ids, ["id", "side"], "left_anti")


def _join_subset_members(
    client_lines: DataFrame, subsets: DataFrame, keys: list[str], evidence: str
) -> DataFrame:
    return salted_join(client_lines, subsets, keys, spread_by=["id"]).selectExpr(
        "bank_id",
        "id AS client_id",
        "'explained' AS status",
        f"'{evidence}' AS evidence",
        "bank_cents",
        "cents AS client_cents",
        "day - bank_day AS day_gap",
        "line_count",
    )


def _match_subsets_by_invoices(lines: DataFrame) -> DataFrame:
    invoice_refs = lines.select(
        "side",
        "id",
        "day",
        "cents",
        explode(split_on_spaces("invoices")).alias("invoice"),
    )
    invoice_skew = KeySkew.measure(invoice_refs, ["invoice"])
    invoice_stats = invoice_refs.groupBy("invoice").agg(
        count("*").alias("uses"), bool_or(is_side("bank")).alias("is_paid")
    )
    # Use each line's rarest reference: a frequent one, such as a customer number, is the least selective.
    client_lines = materialize(
        invoice_skew.join(
            invoice_refs.filter(is_side("client")), invoice_stats.filter("is_paid")
        )
        .groupBy("id", "day", "cents")
        .agg(F.min(struct("uses", "invoice"))["invoice"].alias("invoice"))
    )
    totals = client_lines.groupBy("invoice").agg(
        F.sum("cents").alias("total"), count("*").alias("lines")
    )
    payments = invoice_refs.filter(is_side("bank")).selectExpr(
        "id AS bank_id", "day AS bank_day", "cents AS bank_cents", "invoice"
    )
    candidates = materialize(
        invoice_skew.join(payments, totals)
        .groupBy("bank_id", "bank_day", "bank_cents")
        .agg(
            F.sum("total").alias("total"),
            F.sum("lines").alias("line_count"),
            collect_list("invoice").alias("claims"),
        )
        .filter("total = bank_cents")
    )

    candidate_invoices = candidates.withColumn("invoice", explode("claims")).drop(
        "claims"
    )
    earliest_payments = candidate_invoices.groupBy("invoice").agg(
        F.min(struct("bank_day", "bank_id"))["bank_id"].alias("bank_id")
    )
    matches = candidates.join(
        earliest_payments.groupBy("bank_id").count(), "bank_id"
    ).filter("count = size(claims)")
    return _join_subset_members(
        client_lines,
        matches.withColumn("invoice", explode("claims")).drop("claims"),
        ["invoice"],
        "invoices",
    )


def _longest_mentions(texts: DataFrame, party_names: DataFrame) -> DataFrame:
    """For each ``text_id``, return the longest ``party`` name that appears as a whole phrase in its ``wording``."""
    first_words = party_names.select(
        split_on_spaces("party")[0].alias("word"),
        size(split_on_spaces("party")).alias("length"),
    ).distinct()
    tokenized = materialize(
        texts.select("text_id", split_on_spaces("wording").alias("words"))
    )
    word_positions = tokenized.select(
        "text_id", posexplode("words").alias("place", "word")
    )
    phrase_starts = salted_join(word_positions, first_words, ["word"]).join(
        tokenized, "text_id"
    )
    phrases = phrase_starts.withColumn(
        "party", expr("array_join(slice(words, place + 1, length), ' ')")
    ).drop("words")
    mentions = salted_join(materialize(phrases), party_names, ["party"], "left_semi")
    return mentions.groupBy("text_id").agg(
        expr("min_by(party, struct(-length, place)) AS party")
    )


def _with_counterparty(lines: DataFrame) -> DataFrame:
    """Add ``party``: the longest counterparty name found in full in the description, or else the line's own name.

    Lines share a ``kind`` if their descriptions match once numbers are removed. Each distinct (wording, name)
    combination is searched only once.
    """
    line_cols = ["side", "id", "day", "cents"]
    text_cols = {
        "wording": wording(col("description")),
        "talos_name": coalesce("talos_name", lit("")),
    }
    normalized = materialize(
        lines.withColumns(text_cols).select(*line_cols, *text_cols)
    )
    texts = materialize(
        normalized.select(*text_cols)
        .distinct()
        .withColumn("text_id", monotonically_increasing_id())
    )

    normalized_name = nullif(
        regexp_replace(wording(col("talos_name")), _LEGAL_FORMS, ""), lit("")
    )
    party_names = materialize(
        texts.select("talos_name")
        .distinct()
        .select(normalized_name.alias("party"))
        .dropna()
        .distinct()
    )
    with_mentions = texts.join(_longest_mentions(texts, party_names), "text_id", "left")
    wording_hash = xxhash64(regexp_replace("wording", "[0-9 ]+", "")).alias("kind")
    parties = with_mentions.select(
        *text_cols, wording_hash, coalesce("party", normalized_name).alias("party")
    )
    return materialize(
        salted_join(normalized, parties, list(text_cols), spread_by=["id"]).select(
            *line_cols, "kind", "party"
        )
    )


def _filter_keys_on_both_sides(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the lines whose keys exist on both sides, since no others can match on those keys."""
    key_presence = lines.groupBy(*keys).agg(
        (bool_or(is_side("bank")) & bool_or(is_side("client"))).alias("by_both")
    )
    return materialize(
        salted_join(
            lines, key_presence.filter("by_both"), keys, "left_semi", spread_by=["id"]
        )
    )


def _match_subsets_by_total(
    lines: DataFrame, group_key: Column, evidence: str
) -> DataFrame:
    """Match payments to client totals per counterparty and ``group_key``, dating each total by its latest line."""
    payments, client_lines = (
        lines.filter(is_side(side) & isnotnull("party")) for side in ("bank", "client")
    )
    client_lines = client_lines.withColumn("lot", group_key)
    client_totals = client_lines.groupBy("party", "lot").agg(
        F.min("id").alias("id"),
        F.max("day").alias("day"),
        F.sum("cents").alias("cents"),
        count("*").alias("lines"),
    )
    totals = materialize(
        union_sides(payments.drop("side", "kind"), client_totals.filter("lines > 1"))
    )
    candidates = _filter_keys_on_both_sides(totals, ["cents", "party"])
    # Dates within NEAR_DAYS of each other share at least one of two overlapping buckets.
    periods = {
        f"period_{shift}": floor((col("day") + shift * NEAR_DAYS) / (2 * NEAR_DAYS))
        for shift in (0, 1)
    }
    passes = [*(["cents", "party", period] for period in periods), ["cents", "party"]]
    value_cols = ["cents", "party", "day", "lot", "lines"]
    paired = pair_in_passes(
        candidates.withColumns(periods), passes, value_cols, of_partner=["day"]
    )
    subsets = paired.filter("side = 'client' AND partner IS NOT NULL").selectExpr(
        "party",
        "lot",
        "partner.id AS bank_id",
        "partner.day AS bank_day",
        "cents AS bank_cents",
        "lines AS line_count",
    )
    return _join_subset_members(client_lines, subsets, ["party", "lot"], evidence)


def match_payment_subsets(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Return a status for every non-zero bank line with no one-to-one match by invoices, counterparty or date.

    An ``explained`` payment has one row for each of its two or more client lines, with the ``evidence``. A line is
    allocated to at most one payment: the earliest that references it, or otherwise preferably one close in date. A
    line that references several paid invoices is assigned to the least frequent one. An ``unexplained`` payment has
    one row with no client line, meaning that no available candidate subset sums to it.
    """
    invoices = invoice_set_key(col("description")).alias("invoices")
    lines = prepare_match_lines(
        bank, client, invoices, "description", "talos_name"
    ).filter("cents != 0")
    lines = _exclude_one_to_one_matches(
        _deduplicate_client_lines(lines), ["cents", "invoices"]
    )
    invoice_matches = materialize(_match_subsets_by_invoices(lines))

    lines = _with_counterparty(_exclude_subset_members(lines, invoice_matches))
    lines = _exclude_one_to_one_matches(lines, ["cents", "party"], ["cents", "day"])
    group_key_by_evidence = {
        "day_total": col("day"),
        "same_wording": xxhash64("day", "kind"),
        "month_total": trunc(date_from_unix_date("day"), "month"),
    }
    explained = invoice_matches.filter("line_count > 1")
    for evidence, group_key in group_key_by_evidence.items():
        subsets = materialize(_match_subsets_by_total(lines, group_key, evidence))
        explained = explained.unionByName(subsets)
        lines = materialize(_exclude_subset_members(lines, subsets))

    unexplained = lines.filter(is_side("bank")).selectExpr(
        "id AS bank_id", "'unexplained' AS status", "cents AS bank_cents"
    )
    return explained.unionByName(unexplained, allowMissingColumns=True)
