"""Connected-component clustering of payments by shared invoices, and of names by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    struct,
)

from tieout.functions.digests import hash128
from tieout.functions.text import (
    has_text,
    extract_invoice_references,
    normalize_alphanumeric,
)
from tieout.operators.components import FINAL_EDGES, connected_components
from tieout.operators.sides import (
    SIDES,
    union_sides,
    sum_cents_where,
    current_lines,
    is_side,
)
from tieout.operators.skew import KeySkew, repartition_across_tasks
from tieout.operators.windows import group_size, group_total, apply_window_functions
from tieout.storage.scratch import materialize


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per ``node``. An isolated node is its own component."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def invoice_groups(
    bank: DataFrame, client: DataFrame, final_edges: int = FINAL_EDGES
) -> DataFrame:
    """Return one row per group of lines connected by invoice references, flagging whether its two sides balance.

    Graph nodes are references, and each line adds edges from its first reference to its others. A placeholder
    reference that appears on many lines is therefore still a single node.
    """
    lines = union_sides(current_lines(bank), current_lines(client))
    with_refs = materialize(
        lines.select(
            "side",
            "cents",
            extract_invoice_references(col("description")).alias("refs"),
        )
    )
    exploded_refs = with_refs.select(
        "side", "cents", get("refs", 0).alias("first"), explode("refs").alias("node")
    )
    is_first_ref = col("node") == col("first")
    ref_totals = exploded_refs.groupBy("node").agg(
        *(
            count_if(is_first_ref & is_side(side)).alias(f"{side}_lines")
            for side in SIDES
        ),
        *(
            sum_cents_where(is_first_ref & is_side(side)).alias(f"{side}_cents")
            for side in SIDES
        ),
    )
    components = connected_components(
        exploded_refs.select("first", "node"), final_edges
    )
    groups = (
        _with_component(ref_totals, components)
        .groupBy("component")
        .agg(
            F.min("node").alias("group_ref"),
            count("*").alias("ref_count"),
            *(F.sum(name).alias(name) for name in ref_totals.columns[1:]),
        )
    )
    is_balanced = expr(
        "bank_lines > 0 AND client_lines > 0 AND bank_cents = client_cents"
    )
    return groups.drop("component").withColumn("balanced", is_balanced)


def _single_edit_edges(name_nodes: DataFrame) -> DataFrame:
    """Return edges connecting all normalized names within edit distance 1, without pairwise comparisons.

    Each name is expanded into patterns by substituting or inserting a wildcard at each position. Two names are one edit
    apart if and only if they share a pattern, and the alphabet size bounds the number of names per pattern.
    """
    positions = repartition_across_tasks(name_nodes, "node").withColumn(
        "spot", expr("explode(sequence(0, 2 * length(fold)))")
    )
    pattern = expr(
        "concat(left(fold, int(spot div 2)), '*', substr(fold, int((spot + 1) div 2) + 1))"
    )
    # Hash the patterns to keep the shuffle size linear in the name length.
    return positions.select(
        F.min("node").over(Window.partitionBy(*hash128(pattern))).alias("first"), "node"
    )


def name_clusters(client: DataFrame, final_edges: int = FINAL_EDGES) -> DataFrame:
    """Return each counterparty name variant, with the most frequent variant in its cluster as ``canonical``."""
    name_counts = (
        client.filter(has_text(col("talos_name")))
        .groupBy("talos_name")
        .agg(count("*").alias("row_count"))
    )
    normalized = name_counts.withColumn(
        "fold", normalize_alphanumeric(col("talos_name"))
    )
    names = materialize(
        normalized.withColumn("name_id", monotonically_increasing_id())
    ).filter("fold != ''")
    name_nodes = names.groupBy("fold").agg(F.min("name_id").alias("node"))
    clustered = _with_component(
        name_nodes, connected_components(_single_edit_edges(name_nodes), final_edges)
    )
    members = materialize(KeySkew.measure(names, ["fold"]).join(names, clustered))
    sort_key = struct(-col("row_count"), "talos_name")
    component_skew = KeySkew.measure(members, ["component"])
    with_canonical = apply_window_functions(
        members,
        component_skew,
        ["name_id"],
        best=group_total(F.min, sort_key),
        cluster_size=group_size(),
    )
    return with_canonical.selectExpr(
        "talos_name", "row_count", "best.talos_name AS canonical", "cluster_size"
    )
