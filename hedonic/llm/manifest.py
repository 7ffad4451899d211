"""A Merkle manifest of a dataset: one digest that stands for every row, and proofs that single rows belong to it.

Rows are the leaves of one tree for each group (a source, say), in key order; the trees' roots are the leaves of a last
tree. Up to 16 nodes in a row share a parent. Trees are built in pieces that start at multiples of 4096 leaves, so each
piece is a whole subtree, whatever the size of its group. A builder appends nodes to the piece's log as they are
completed, children before their parent. A node's position in the log then follows from the sizes of the subtrees before
it, so a proof reads the digests beside a leaf's path straight from the log, without an index.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.llm.numbering import numbered
from hedonic.session import materialize

#: Children of a node, levels that a piece rises, and so the leaves of a piece.
ARITY, LEVELS = 16, 3
PIECE = ARITY**LEVELS
#: Characters of a digest, in lowercase hexadecimal.
DIGEST = 64


def digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def levels_over(nodes: int) -> int:
    """Levels from so many nodes to a single one, for one piece at most."""
    return next((k for k in range(LEVELS) if ARITY**k >= nodes), LEVELS)


def completed(leaves: Sequence[bytes], levels: int) -> bytes:
    """The digests of all nodes over some leaves, `levels` high, in the order of their completion."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(level: int, node: bytes) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children = b"".join(waiting[level])
        waiting[level].clear()
        add(level + 1, digest(children))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return b"".join(log)


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where a log over so many leaves holds the node `index` of a level: after all that is completed before it."""
    end = min((index + 1) * ARITY**level, leaves)
    below = sum(-(-end // ARITY**k) for k in range(level + 1))
    above = sum(index // ARITY ** (k - level) for k in range(level + 1, levels + 1))
    return below + above - 1


def siblings(log: bytes, leaf: int, leaves: int, levels: int) -> list[tuple[bytes, bytes]]:
    """For each level, the digests to the left and to the right of the path from a leaf within its run."""
    found = []
    for level in range(levels):
        count, own = -(-leaves // ARITY**level), leaf // ARITY**level
        first = own - own % ARITY
        nodes = [log[DIGEST * (p := position(level, k, leaves, levels)) : DIGEST * (p + 1)] for k in range(first, min(first + ARITY, count))]
        found.append((b"".join(nodes[: own - first]), b"".join(nodes[own - first + 1 :])))
    return found


def folded(node: bytes, beside: Sequence[tuple[bytes, bytes]]) -> bytes:
    for left, right in beside:
        node = digest(left + node + right)
    return node


def _pieces(nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """tree, piece, n, log and the arrays `extra`, from nodes (tree, at, n, node) of trees with n nodes."""
    listed = F.array_sort(F.collect_list(F.struct("at", "node", *extra)))
    rows = nodes.groupBy("tree", "n", F.floor(F.col("at") / PIECE).alias("piece")).agg(listed.alias("x"))
    rows = rows.select("tree", "piece", "n", "x.node", *[F.col(f"x.{c}").alias(c) for c in extra])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            logs = []
            for n, leaves in zip(rows.column("n").to_pylist(), rows.column("node").to_pylist(), strict=True):
                logs.append(completed([x.encode() for x in leaves], levels_over(n)))
            size = pa.array([len(x) for x in rows.column("node")], pa.int32())
            columns = [rows.column(c) for c in ("tree", "piece", "n", *extra)]
            yield pa.RecordBatch.from_arrays([*columns, size, pa.array(logs, pa.binary())], ["tree", "piece", "n", *extra, "size", "log"])

    kinds = "".join(f", `{c}` array<{nodes.schema[c].dataType.simpleString()}>" for c in extra)
    return rows.mapInArrow(run, f"tree long, piece long, n long{kinds}, size int, log binary")


def _tops(pieces: DataFrame) -> DataFrame:
    """The last node of each piece, as the nodes of the trees above."""
    last = F.decode(F.substring("log", -DIGEST, DIGEST), "UTF-8")
    return pieces.select("tree", F.col("piece").alias("at"), F.ceil(F.col("n") / PIECE).alias("n"), last.alias("node"))


def _towers(nodes: DataFrame, store: str, most: int, extra: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """Pieces from the leaves up, as written below `store`, and the root of every tree; the largest has `most` leaves."""
    layers = []
    while not layers or most > 1:
        path = f"{store}/layer-{len(layers)}"
        _pieces(nodes, () if layers else extra).write.parquet(path)
        layers.append(nodes.sparkSession.read.parquet(path))
        nodes, most = _tops(layers[-1]), -(-most // PIECE)
    return layers, nodes


_PATH = "array<struct<left:binary,right:binary>>"


def _beside(rows: pa.RecordBatch) -> Iterator[tuple[int, int, list[tuple[bytes, bytes]]]]:
    """Row, leaf and all that lies beside the leaf's path to the root, for every leaf of some pieces."""
    for k, (n, size, log, above) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("n", "size", "log", "path")), strict=True)):
        above, levels = [(x["left"], x["right"]) for x in above], levels_over(n)
        for leaf in range(size):
            yield k, leaf, siblings(log, leaf, size, levels) + above


def _paths(pieces: DataFrame, above: DataFrame) -> DataFrame:
    """tree, at and path of every leaf of some pieces, given the same of their tops."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            trees, numbers = rows.column("tree").to_pylist(), rows.column("piece").to_pylist()
            found = [(trees[k], numbers[k] * PIECE + leaf, [{"left": a, "right": b} for a, b in beside]) for k, leaf, beside in _beside(rows)]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in found], kind) for j, kind in enumerate(kinds)], ["tree", "at", "path"])

    return _under(pieces, above).mapInArrow(run, f"tree long, at long, path {_PATH}")


def _under(pieces: DataFrame, above: DataFrame) -> DataFrame:
    tops = above.select(F.col("tree").alias("__tree"), F.col("at").alias("__at"), "path")
    # A path has up to 15 digests for each of at most 16 levels.
    tops = bounded_broadcast(tops, ARITY * 16 * DIGEST)
    return pieces.join(tops, (F.col("tree") == F.col("__tree")) & (F.col("piece") == F.col("__at"))).drop("__tree", "__at")


def _written(column: str) -> Column:
    value = F.col(column).cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of some columns: each `-` if null, else its length in bytes, a colon and its text."""
    return F.sha2(F.concat(*map(_written, columns)), 256)


def audit(docs: DataFrame, store: str, *, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), received: Mapping[str, str] | None = None, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Writes the manifest of `docs` to the new folder `store` and checks every row against it.

    `received` maps columns to those that hold what arrived in their place, such as another copy's text. One row for
    each row of `docs`: key; leaf, its digest; subroot, that of its group's tree; root, that of the whole dataset;
    proof_sha256, a digest of all siblings on its path from the leaf up; folded_root, the root that the received values
    and these siblings lead to; verified, whether that is the root.

    Groups are ordered by name and rows by key, nulls first; rows with equal keys by their digests. A null group is a
    group of its own. Other columns play no part, and an empty table gives an empty result.
    """
    spark, received = docs.sparkSession, dict(received or {})
    same = F.lit(True)
    for column, other in received.items():
        same = same & F.col(column).eqNullSafe(F.col(other))
    now = F.when(~same, leaf_digest([received.get(c, c) for c in columns]))
    rows = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(columns).alias("node"), now.alias("now"))
    rows = materialize(numbered(rows, F.asc_nulls_first("group"), F.asc_nulls_first("key"), "node"))
    groups = rows.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    groups = materialize(numbered(groups, "first", name="tree"))
    n_groups, most = groups.agg(F.count("*"), F.max("n")).first()
    if not n_groups:
        return rows.select(F.col("key").alias(key), *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    named = bounded_broadcast(groups.select(F.col("group").alias("__group"), "tree", "first", "n"), 128)
    leaves = rows.join(named, F.col("group").eqNullSafe(F.col("__group"))).select("tree", (F.col("at") - F.col("first")).alias("at"), "n", "node", "now", "key")

    layers, subroots = _towers(leaves, f"{store}/groups", most, ("now", "key"))
    subroots = materialize(subroots.select("tree", "node"))
    upper, roots = _towers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).cast("long").alias("n"), "node"), f"{store}/all", n_groups)
    root = roots.first()["node"]

    paths = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("at"), F.array().cast(_PATH).alias("path"))
    for pieces in reversed(upper):
        paths = _paths(pieces, paths)
    paths = paths.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    for pieces in reversed(layers[1:]):
        paths = _paths(pieces, paths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            logs, sizes, levels = rows.column("log").to_pylist(), rows.column("size").to_pylist(), [levels_over(n) for n in rows.column("n").to_pylist()]
            changed = rows.column("now").to_pylist()
            found = [[] for _ in logs]
            for k, leaf, beside in _beside(rows):
                own = logs[k][DIGEST * (p := position(0, leaf, sizes[k], levels[k])) : DIGEST * (p + 1)]
                present = changed[k][leaf]
                proof = sha256(b"".join(x for pair in beside for x in pair)).hexdigest()
                found[k].append({"leaf": own.decode(), "proof_sha256": proof, "folded_root": folded(present.encode() if present else own, beside).decode()})
            kind = pa.list_(pa.struct([(c, pa.string()) for c in ("leaf", "proof_sha256", "folded_root")]))
            yield pa.RecordBatch.from_arrays([rows.column("tree"), rows.column("key"), pa.array(found, kind)], ["tree", "key", "found"])

    kind = docs.schema[key].dataType.simpleString()
    proved = _under(layers[0], paths).mapInArrow(run, f"tree long, key array<{kind}>, found array<struct<leaf:string,proof_sha256:string,folded_root:string>>")
    proved = proved.select("tree", F.explode(F.arrays_zip("key", "found")).alias("x")).select("tree", F.col("x.key").alias(key), "x.found.*")
    known = bounded_broadcast(subroots.select(F.col("tree").alias("__tree"), F.col("node").alias("subroot")), 128)
    return proved.join(known, F.col("tree") == F.col("__tree")).select(
        key, "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
