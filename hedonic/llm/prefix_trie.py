"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so text that many of them repeat is one node.
Totals roll up by bands of a fixed depth: a node adds its own figures to its ancestors within its band only, and the
finished total of a band's top nodes then passes to all nodes above them in the next band. Neither the number of rounds
nor the copies of a row grow with the depth alone: a band is as deep as there are bands, eight levels at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.session import materialize

#: Depth of a band, at least.
HEIGHT = 8
#: Consecutive conversation ids that are listed together.
LISTED = 4096


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _paths(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """conv, depth, id, n_bytes and last of every turn; an id is two hashes of all turns so far."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.octet_length(said[1]).cast("long").alias("n_bytes"), *[F.xxhash64(F.lit(k), *said).alias(f"h{k}") for k in (1, 2)]
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    a, b = (F.bit_xor(F.xxhash64("depth", h)).over(so_far) for h in ("h1", "h2"))
    return rows.select("conv", "turn", "h1", "h2", "depth", "n_bytes", _node(a, b).alias("id"), F.lead("conv").over(order).isNull().alias("last"))


def _digests(ends: DataFrame) -> DataFrame:
    """id and ends_sha256 of the nodes where conversations (id, conv) end.

    Ids are first joined within ranges of `LISTED` numbers; the digest then streams over a node's ranges.
    """
    ranges = ends.groupBy("id", F.floor(F.col("conv") / LISTED).alias("range")).agg(F.array_join(F.array_sort(F.collect_set("conv")), ",").alias("listed"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for rows in batches:
            done = []
            for a, b, listed in zip(rows["a"].tolist(), rows["b"].tolist(), rows["listed"].tolist(), strict=True):
                if (a, b) == now:
                    digest.update(b"," + listed.encode())
                    continue
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (a, b), sha256(listed.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ranges.select("id.a", "id.b", "range", "listed").repartition("a", "b").sortWithinPartitions("a", "b", "range")
    return ordered.select("a", "b", "listed").mapInPandas(run, "a long, b long, ends_sha256 string").select(_node(F.col("a"), F.col("b")).alias("id"), "ends_sha256")


def _rolled_up(nodes: DataFrame, height: int, bands: int) -> DataFrame:
    """id, n_leaves and saved_tokens over each node's subtree, from nodes (id, depth, up, above, leaf, saved)."""
    done = passed = None
    for band in range(bands - 1, -1, -1):
        own = nodes.where(F.floor(F.col("depth") / height) == band).select(F.explode("up").alias("id"), "leaf", "saved")
        totals = (own if passed is None else own.union(passed)).groupBy("id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
        if bands > 1:
            totals = materialize(totals)
        done = totals if done is None else done.union(totals)
        if band:
            tops = nodes.where(F.col("depth") == band * height).select("id", "above")
            passed = tops.join(totals, "id").select(F.explode("above").alias("id"), "leaf", "saved")
    return done


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", height: int = HEIGHT) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), from the root, which has none.

    conv_id is the smallest conversation that starts with the sequence, depth its number of turns, parent_conv_id the
    parent's conv_id (null for the root), n_convs the number of conversations, n_children that of nodes one turn longer,
    n_leaves that of nodes without children in the subtree, itself included. saved_tokens sums, over the subtree, the
    bytes of a node's last text that all conversations but one repeat. ends_sha256 is a digest of the conversations that
    end here: their ids in ascending order, joined by commas.

    Turns without a number come first, those with equal numbers in a fixed order, and repeated rows count as turns of
    their own. A null role or text equals an empty one. Rows without a conversation id belong to none and are left out.
    `conversations` (a table with the id column) names all conversations, where some may have no turns. An empty table
    gives an empty result. The turns of one conversation are sorted in one task, which may spill them to disk.
    """
    paths = materialize(_paths(turns, conv, turn, role, text))
    every = paths.where("depth = 1").select("conv")
    if conversations is not None:
        every = materialize(conversations.select(F.col(conv).cast("long").alias("conv")).where("conv IS NOT NULL").union(every).distinct())
    n_convs, least, deepest = every.agg(F.count("*"), F.min("conv")).join(paths.agg(F.max("depth"))).first()
    height = max(height, isqrt(deepest or 0))
    bands = (deepest or 0) // height + 1

    # All nodes from the top of the band above to the present one, by way of the conversation that leads here.
    before = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "h1", "h2").rowsBetween(-height, Window.currentRow)
    trail = F.collect_list("id").over(before)
    trail = F.when(F.col("depth") <= height, F.concat(F.array(_root()), trail)).otherwise(trail)
    rows = paths.withColumn("trail", F.slice(trail, -F.least(F.lit(height + 1), F.col("depth") + 1).cast("int"), height + 1))
    nodes = rows.groupBy("id").agg(
        F.min("conv").alias("conv_id"), F.max("depth").alias("depth"), F.max("n_bytes").alias("n_bytes"), F.count("*").alias("n_convs"), F.sum(F.col("last").cast("long")).alias("ends"), F.any_value("trail").alias("trail")
    )
    ending = paths.where("last").select("id", "conv")
    silent = every.join(paths.where("depth = 1").select("conv"), "conv", "left_anti").select(_root().alias("id"), "conv")
    top = silent.agg(F.lit(least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"), F.lit(n_convs).cast("long").alias("n_convs"), F.count("*").alias("ends"))
    nodes = nodes.unionByName(top.where("n_convs > 0").select(_root().alias("id"), "*", F.array(_root()).alias("trail")))
    in_band = (F.col("depth") % height + 1).cast("int")
    nodes = materialize(nodes.select(
        "id", "conv_id", "depth", "n_convs", F.slice("trail", -in_band, in_band).alias("up"), F.when((F.col("depth") > 0) & (in_band == 1), F.slice("trail", 1, height)).alias("above"),
        F.when(F.col("depth") > 0, F.element_at("trail", -2)).alias("parent"), (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    ))

    totals = _rolled_up(nodes, height, bands).select("id", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    figures = nodes.join(totals, "id").join(children, "id", "left").join(_digests(ending.union(silent)), "id", "left")
    # The root is the parent of many nodes, so theirs is filled in; others are looked up.
    parents = nodes.join(children.select("id"), "id", "left_semi").where("depth > 0").select(F.col("id").alias("parent"), F.col("conv_id").alias("parents"))
    parent = F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.col("parents")).cast("long")
    none = F.lit(sha256(b"").hexdigest())
    return figures.withColumn("parent", F.when(F.col("depth") > 1, F.col("parent"))).join(parents, "parent", "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
