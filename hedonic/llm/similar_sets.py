"""Joins documents whose word shingles have a high Jaccard similarity, by chosen paths.

Each run splits the documents' shingle sets again and again: sets that pick the same shingle, the lowest under a random
order that all share, go the same way. Groups that are small enough are compared pair by pair; groups that stay large
split again on another shingle. Two sets of similarity s part at a split with a chance of 1 - s, so a run misses a pair
now and then, and runs are repeated until the wanted recall is reached even for pairs that go the whole way down.

Links are never listed pair by pair: a comparison returns each set's number of links, and one edge to the smallest set
that it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.llm.shingles import mix, shingle_sets

#: Splits in a run at most; from the second on, a group of this size or less is compared without splitting it again.
DEPTH, SMALL = 3, 48
#: Sets of a large group that meet in one comparison; it is cut into blocks of half as many.
BLOCK = 1024


def runs_for(threshold: float, recall: float) -> int:
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))) if threshold < 1 else 1


def _set_id(found: np.ndarray) -> int | None:
    if not len(found):
        return None
    weights = (np.arange(len(found), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
    return int(mix(np.sum(mix(found) * weights, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def signatures(docs: DataFrame, runs: int, *, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, text_hash, set_id (a hash of the whole shingle set; null if empty) and picks, the shingles that runs pick."""
    orders = np.random.default_rng(20).integers(1, 2**63, runs * DEPTH, np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, picks = [], []
            for found in shingle_sets(rows["text"].tolist(), words):
                ids.append(_set_id(found))
                picks.append(np.array([np.min((found ^ o) * np.uint64(0x9FB21C651E98DF25)) for o in orders]).view(np.int64) if len(found) else None)
            yield pd.DataFrame({key: rows["key"], "text_hash": rows["text_hash"], "set_id": pd.array(ids, "Int64"), "picks": pd.Series(picks, dtype=object)})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"`{key}` {kind}, text_hash long, set_id long, picks array<long>")


def _shingles(texts: DataFrame, words: int) -> DataFrame:
    """set_id and shingles of texts, each set once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (rows.iloc[k : k + 1000] for rows in batches for k in range(0, len(rows), 1000)):
            found = list(shingle_sets(rows["text"].tolist(), words))
            yield pd.DataFrame({"set_id": pd.array([_set_id(x) for x in found], "Int64"), "shingles": [x.tobytes() for x in found]})

    return texts.mapInPandas(run, "set_id long, shingles binary").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _leaves(sets: DataFrame, runs: int) -> DataFrame:
    """set_id, run, leaf, size and members: the groups to compare in each run that hold two sets or more.

    Every split starts from a checkpoint of what the one before left, as each reads its rows twice.
    """
    parts = [F.struct(F.lit(r).alias("run"), *[F.col("picks")[r * DEPTH + d].alias(f"p{d}") for d in range(DEPTH)]) for r in range(runs)]
    rows = sets.select("set_id", F.explode(F.array(*parts)).alias("x")).select("set_id", "x.*").withColumn("leaf", F.xxhash64("run"))
    found = None
    for depth in range(DEPTH):
        rows = rows.withColumn("leaf", F.xxhash64("leaf", f"p{depth}"))
        # Two hashes of the members, as different groups now and then agree in one.
        members = F.struct(F.sum(F.shiftright(F.xxhash64("set_id"), 20)).alias("sum"), F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("xor"))
        sizes = rows.groupBy("leaf").agg(F.count("*").alias("size"), members.alias("members")).where("size > 1")
        rows = rows.join(sizes, "leaf").drop(f"p{depth}")
        if not depth:  # one shared passage may bring sets here that have little else in common
            rows = rows.drop("size", "members").checkpoint()
            continue
        rows = rows if depth == DEPTH - 1 else rows.checkpoint()
        done = rows if depth == DEPTH - 1 else rows.where(F.col("size") <= SMALL)
        done = done.select("set_id", "run", "leaf", "size", "members")
        found = done if found is None else found.unionByName(done)
        rows = rows.where(F.col("size") > SMALL).drop("size", "members")
    return found


def _compare(threshold: float, runs: int):
    """Compares the sets of each cell, whose rows arrive together, and yields a row for every set with a link."""

    def cell(rows: pd.DataFrame) -> pd.DataFrame | None:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        size = np.array([len(x) for x in sets])
        if len(sets) == 2:
            shared = np.array([[size[0], k := len(np.intersect1d(*sets, assume_unique=True))], [k, size[1]]])
        else:
            _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owner, several = np.repeat(np.arange(len(sets)), size), often[token] > 1
            token, owner = (np.cumsum(often > 1) - 1)[token[several]], owner[several]
            order = np.argsort(token, kind="stable")
            token, owner = token[order], owner[order]
            shared = np.zeros((len(sets), len(sets)), np.float32)
            for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
                a, b = np.searchsorted(token, (low, low + 4096))
                table = np.zeros((len(sets), 4096), np.float32)
                table[owner[a:b], token[a:b] - low] = 1
                shared += table @ table.T
        linked = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        block, (left, right) = rows["block"].to_numpy(), rows[["left", "right"]].iloc[0]
        if left != right:  # pairs within a block meet in a cell of their own
            linked &= block[:, None] != block
        # A pair counts in the first run that brings it together.
        leaves = np.stack(rows["leaves"].to_list())
        for run in range(int(rows["run"].iloc[0])):
            linked &= (leaves[:, run, None] != leaves[:, run]) | (leaves[:, run] == 0)
        if not linked.any():
            return None
        ids = rows["set_id"].to_numpy()
        least = ids.copy()
        while True:  # smallest id that each set hangs together with
            following = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
            if (following == least).all():
                break
            least = following
        some = linked.any(axis=1)
        return pd.DataFrame({"set_id": ids, "links": linked @ rows["copies"].to_numpy(np.int64), "least": least})[some]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            names = rows["cell"].to_numpy()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist()]
            found = [x for a, b in zip(cuts, cuts[1:], strict=False) if (x := cell(rows.iloc[a:b])) is not None]
            rest = rows.iloc[cuts[-1] :]
            if found:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and len(rest) and (found := cell(rest)) is not None:
            yield found

    return run


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node that it hangs together with, of undirected edges (a, b) between long ids.

    Every node in turn hands its neighbours to the smallest of them, first the larger ones and then the smaller ones,
    until each hangs directly on its root; the number of rounds grows with the logarithm of the longest chain. `edges`
    is read several times.
    """

    def star(both: DataFrame, larger: bool) -> DataFrame:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a" if larger else "b <= a")
        pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            pairs = pairs.union(least.select("a", F.col("m").alias("b")))
        return pairs.where("a <> b").distinct()

    edges = edges.select("a", "b").where("a <> b")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both, True).checkpoint()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = star(down, False).checkpoint()
        # Done once every node has one edge to a smaller one, and that one has none.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("x"))
        open_ends = ends.groupBy("x.node").agg(F.sum("x.up").alias("ups"), F.min("x.up").alias("least")).where("ups > 1 OR ups = 1 AND least = 0")
        if not open_ends.count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def similar_classes(
    docs: DataFrame, store: str, *, threshold: float = 0.8, recall: float = 0.999, words: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each row of `docs`: key, text_hash, class_id, class_hash and n_links.

    n_links is the number of other rows whose shingles have a similarity of at least `threshold`, equal texts
    included. class_id is the smallest key among all rows that links join, directly or by way of others, and class_hash
    the smallest text hash that this key has among them: where keys repeat, only both together name a text. A text
    without words has no links; its class is its own. `store` is a new folder for what is known of each row.
    """
    spark, runs = docs.sparkSession, runs_for(threshold, recall)
    signatures(docs, runs, words=words, key=key, text=text).write.parquet(store)
    table = spark.read.parquet(store)
    one = F.min(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), "text_hash")).alias("one")  # the row that stands for a set
    sets = table.where("set_id IS NOT NULL").groupBy("set_id").agg(F.count("*").alias("copies"), F.first("picks").alias("picks"), one)
    sets = sets.checkpoint()
    leaves = _leaves(sets, runs).checkpoint()
    # Runs often bring the same sets together; one group of each kind is enough.
    first = leaves.groupBy("size", "members").agg(F.min(F.struct("run", "leaf")).alias("x")).select("x.leaf")
    own = leaves.join(first, "leaf", "left_semi")
    places = own.groupBy("set_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("m"), F.collect_list(F.struct("run", "leaf", "size")).alias("groups"))
    places = places.select("set_id", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("m")[r], F.lit(0))).alias("leaves"), "groups")
    places = places.checkpoint()
    chosen = bounded_broadcast(sets.join(places.select("set_id"), "set_id", "left_semi").select("one"), 64)
    same = (F.xxhash64(text) == F.col("one.text_hash")) & F.col(key).eqNullSafe(F.col("one.key"))
    shingles = _shingles(docs.join(chosen, same, "left_semi").select(F.col(text).alias("text")), words)
    rows = places.join(sets.select("set_id", "copies"), "set_id").join(shingles, "set_id")
    rows = rows.select("set_id", "copies", "leaves", "shingles", F.explode("groups").alias("g")).select("*", "g.*").drop("groups", "g")
    # Large groups are compared block against block.
    blocks = F.ceil(F.col("size") * 2 / BLOCK).cast("int")
    rows = rows.withColumn("blocks", F.when(F.col("size") <= BLOCK, 1).otherwise(blocks)).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    rows = rows.withColumn("cell", F.xxhash64("leaf", "left", "right")).drop("other", "blocks", "size", "leaf")
    dealt = rows.repartition("cell").sortWithinPartitions("cell")
    linked = dealt.mapInPandas(_compare(threshold, runs), "set_id long, links long, least long").checkpoint()
    roots = components(linked.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    counts = linked.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = sets.select("set_id", "copies", "one").join(counts, "set_id", "left").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    known = known.withColumn("root", F.coalesce("root", "set_id"))
    names = known.groupBy("root").agg(F.min("one").alias("least"))
    classes = known.join(names, "root").select("set_id", F.col("least.key").alias("class_id"), F.col("least.text_hash").alias("class_hash"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = table.select(key, "text_hash", "set_id").join(classes, "set_id", "left")
    class_id = F.coalesce(F.when(F.col("set_id").isNotNull(), F.col("class_id")), F.col(key)).alias("class_id")
    return result.select(key, "text_hash", class_id, F.coalesce("class_hash", "text_hash").alias("class_hash"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
