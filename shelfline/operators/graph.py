"""Graph work on DataFrames: connected components, and store renames resolved in time order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of an undirected graph; ``component`` is its smallest node.

    Alternating large-star and small-star steps: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Paths shrink by half or more, so the rounds grow
    with the logarithm of the longest path. Each round's links are checkpointed to the session's
    checkpoint folder, so lineage stays one round long and a lost executor repeats only that round.
    The loop ends when a round changes nothing. Rows with a NULL end are ignored.
    """
    checkpoint_root(edges.sparkSession)  # the rounds are checkpointed to the shared folder
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    ends = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    links, seen = ends.where("a != b"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = small.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct().checkpoint()
    linked = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone.select("node", F.col("node").alias("component")))


RESOLVE_SCHEMA = "store_id string, final_store_id string, renames int"


def _apply_renames_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Run one component's renames in order; rows are 'member' ids (stored at the start) and 'rename's."""
    members = pdf.loc[pdf["kind"] == "member", "a"].tolist()
    renames = pdf.loc[pdf["kind"] == "rename"].sort_values(["changed_at", "a", "b"], kind="mergesort")
    origin = {m: m for m in members}  # current id -> the stored id it started as
    moves: dict[str, int] = {}
    for old, new in zip(renames["a"], renames["b"]):
        if old in origin and new not in origin:
            start = origin.pop(old)
            origin[new] = start
            moves[start] = moves.get(start, 0) + 1
    rows = [(start, now, moves[start]) for now, start in origin.items() if now != start]
    return pd.DataFrame(rows, columns=["store_id", "final_store_id", "renames"])


SKIPPED_SCHEMA = "old_store_id string, new_store_id string, changed_at timestamp_ntz, reason string"


def _skipped_renames(pdf: pd.DataFrame) -> pd.DataFrame:
    """The renames of one component that the in-order replay skips, with the reason."""
    current = set(pdf.loc[pdf["kind"] == "member", "a"].tolist())
    renames = pdf.loc[pdf["kind"] == "rename"].sort_values(["changed_at", "a", "b"], kind="mergesort")
    rows = []
    for old, new, at in zip(renames["a"], renames["b"], renames["changed_at"]):
        if old not in current:
            rows.append((old, new, at, "unknown old id"))
        elif new in current:
            rows.append((old, new, at, "new id taken"))
        else:
            current.discard(old)
            current.add(new)
    return pd.DataFrame(rows, columns=["old_store_id", "new_store_id", "changed_at", "reason"])


def _rename_groups(rekeys: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct renames and the stored ids they touch, tagged with their connected component."""
    renames = rekeys.select(
        F.col("old_store_id").alias("a"), F.col("new_store_id").alias("b"), "changed_at"
    ).distinct()
    components = connected_components(renames, "a", "b")
    tagged = renames.join(components.withColumnRenamed("node", "a"), "a").select(
        "component", F.lit("rename").alias("kind"), "a", "b", "changed_at"
    )
    members = components.join(
        stores.select(F.col("store_id").alias("node")).distinct(), "node", "left_semi"
    ).select(
        "component",
        F.lit("member").alias("kind"),
        F.col("node").alias("a"),
        F.lit(None).cast("string").alias("b"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
    )
    return tagged.unionByName(members)


def rekey_conflicts(rekeys: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct renames skipped in time order: their old id is not current, or their new id is taken."""
    return _rename_groups(rekeys, stores).groupBy("component").applyInPandas(_skipped_renames, SKIPPED_SCHEMA)


def resolve_rekeys(rekeys: DataFrame, stores: DataFrame) -> DataFrame:
    """Final store id of every stored store that moves, following renames in time order.

    Renames are applied one by one by ``changed_at`` (ties by old, then new id): a rename moves
    ``old`` to ``new`` when ``old`` is a current id and ``new`` is not; otherwise it is skipped.
    Renames only interact through the ids they touch, so the ids linked by renames are split into
    connected components and each component is replayed on its own, in parallel.
    """
    return _rename_groups(rekeys, stores).groupBy("component").applyInPandas(_apply_renames_in_order, RESOLVE_SCHEMA)
