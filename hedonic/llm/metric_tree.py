"""Exact search for the vectors with the highest inner product, by best-first search in M-trees.

Inner products are no distances, but become ones with one more component: data vectors are lengthened to equal norm,
queries get a zero there, and the nearest vector is then the one with the highest product. A tree's nodes are pages of
vectors around a pivot. A page stores its covering radius, and each entry its distance to the pivot above it, so that
the triangle inequality often rules an entry or a whole page out before any distance to it is computed. Many queries
search a tree at once: each page they need is multiplied with all of them in one step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a leaf page; pages below an inner node.
PAGE, FANOUT = 128, 16
#: Data vectors in a tree; queries that go through it together.
TREE_ROWS, TOGETHER = 8192, 1000
#: Largest squared norm whose products surely fit 64 bits.
MOST_SQUARED = 2.0**62


def _distances(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - pivot, axis=1)


class MetricTree:
    """Vectors (rows of integers) with the ids `names`, for products with queries; `longest` bounds their squared norms."""

    def __init__(self, vectors: np.ndarray, names: np.ndarray, longest: int):
        self.vectors, self.names, self.longest = vectors, names, longest
        rest = np.sqrt(np.maximum(0, longest - (vectors * vectors).sum(1)).astype(np.float64))
        self.points = np.column_stack([vectors, rest])
        self.root = self._node(np.arange(len(vectors)), self.points.mean(0))

    def _node(self, rows: np.ndarray, pivot: np.ndarray) -> dict:
        """A page: its pivot, the rows or pages below it, and each one's distance to the pivot and radius."""
        points = self.points[rows]
        away = _distances(points, pivot)
        node = {"pivot": pivot, "radius": float(away.max(initial=0))}
        if len(rows) > PAGE:
            fanout = min(FANOUT, -(-len(rows) // PAGE))
            at = points[np.argsort(away, kind="stable")[np.linspace(0, len(rows) - 1, fanout).astype(int)]]
            nearest = np.argmin([_distances(points, x) for x in at], axis=0)
            parts = [p for k in range(fanout) if len(p := rows[nearest == k])]
            if len(parts) == 1:  # such as equal vectors
                parts = np.array_split(rows, fanout)
            below = [self._node(p, self.points[p].mean(0)) for p in parts]
            return node | {"below": below, "away": _distances(np.stack([x["pivot"] for x in below]), pivot)}
        return node | {"rows": rows, "away": away}

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query (a row) the k highest (product, -id), best first, without vectors named like its entry of `own`.

        The queries go through the tree together, and a page is read once for all that may find something there. Before
        that, each query reads the page to which the nearest pivots lead, so that it needs few others.
        """
        points = np.column_stack([queries, np.zeros(len(queries))])
        squares = [int(q @ q) for q in queries]
        exact = int(self.longest) * max(squares) < 2**106  # no product exceeds 2**53, so floats hold it
        found: list[list[tuple[int, int]]] = [[] for _ in queries]  # the worst of the best so far comes first
        least = np.full(len(queries), np.iinfo(np.int64).min)  # lower products can't enter the result
        reach = np.full(len(queries), np.inf)  # nor can anything beyond this distance; it has room for rounding

        def read(rows: np.ndarray, asking: np.ndarray) -> None:
            products = points[asking] @ self.points[rows].T if exact else queries[asking] @ self.vectors[rows].T
            which, where = np.nonzero(products >= least[asking, None])
            scores = products[which, where].astype(np.int64)
            for q, score, name in zip(asking[which].tolist(), scores.tolist(), self.names[rows[where]].tolist(), strict=True):
                entry = (score, -name)
                if name != own[q] and (len(found[q]) < k or entry > found[q][0]):
                    (heapq.heappush if len(found[q]) < k else heapq.heappushpop)(found[q], entry)
            for q in np.unique(asking[which]).tolist():
                if len(found[q]) == k:
                    least[q] = worst = found[q][0][0]
                    reach[q] = max(0, int(self.longest) + squares[q] - 2 * worst) ** 0.5 * (1 + 1e-9) + 1e-3

        everyone = np.arange(len(queries))
        first, starts = [self.root] * len(queries), [(self.root, everyone)]
        while starts:
            node, asking = starts.pop()
            if "rows" in node:
                read(node["rows"], asking)
                for q in asking.tolist():
                    first[q] = node
            else:
                nearest = np.argmin([_distances(points[asking], x["pivot"]) for x in node["below"]], axis=0)
                starts += [(x, part) for c, x in enumerate(node["below"]) if len(part := asking[nearest == c])]

        queue = [(0.0, 0, self.root, everyone, _distances(points, self.root["pivot"]))]
        pushed = 0
        while queue:
            _, _, node, asking, to_pivot = heapq.heappop(queue)
            left = to_pivot - node["radius"] <= reach[asking]
            if "rows" in node:
                left &= [first[q] is not node for q in asking.tolist()]
            asking, to_pivot = asking[left], to_pivot[left]
            if not len(asking):
                continue
            limit = reach[asking]
            if "rows" in node:
                near = (node["away"] >= (to_pivot - limit).min()) & (node["away"] <= (to_pivot + limit).max())
                read(node["rows"][near], asking)
                continue
            for child, away in zip(node["below"], node["away"].tolist(), strict=True):
                near = np.abs(away - to_pivot) - child["radius"] <= limit
                if near.any():
                    distance = _distances(points[asking[near]], child["pivot"])
                    pushed += 1
                    heapq.heappush(queue, (float((distance - child["radius"]).min()), pushed, child, asking[near], distance))
        return [sorted(x, reverse=True) for x in found]


def search(vectors: DataFrame, queries: DataFrame, *, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score: for each query the k rows of `vectors` with the highest inner product.

    Components count as floor(scale * x). Ties go to the smaller id, a row with the query's own id is no candidate, and
    all are returned if there are fewer than k. Rows without an id, and vectors that are null, empty or hold nulls or
    non-finite numbers, take no part, nor do those so large that products may exceed 64 bits; vectors meet only others
    of their own length.

    Data is dealt to trees. Each is built once, by the one task that holds its rows, and all queries then stream past it.
    """

    def whole(rows: DataFrame) -> DataFrame:
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.coalesce(fine, F.lit(False)))
        size = F.aggregate(vector, F.lit(0.0), lambda a, x: a + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
        rows = rows.where(size < MOST_SQUARED)
        return rows.select(F.col(key).cast("long").alias("id"), F.size(vector).alias("n"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))

    data, asked = whole(vectors), whole(queries)
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)
    rows, longest = data.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0))).first()
    trees = max(1, -(-rows // TREE_ROWS))
    data = data.select("n", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), F.lit(False).alias("asks"), "id", "v")
    asked = asked.select("n", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(True).alias("asks"), "id", "v")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Takes the rows of a tree, then its queries, tree after tree."""
        place, kept, tree = None, [], None
        for batch in batches:
            found = []
            for here, rows in batch.groupby(["n", "tree", "asks"]):
                if here[:2] != place:
                    place, kept, tree = here[:2], [], None
                if not here[2]:
                    kept.append((np.stack(rows["v"].to_list()), rows["id"].to_numpy()))
                    continue
                if kept:
                    tree, kept = MetricTree(*(np.concatenate(x) for x in zip(*kept, strict=True)), longest), []
                if tree:
                    for start in range(0, len(rows), TOGETHER):
                        some = rows.iloc[start : start + TOGETHER]
                        best = tree.best(np.stack(some["v"].to_list()), k, some["id"].to_numpy())
                        found += [(name, -other, score) for name, own in zip(some["id"].tolist(), best, strict=True) for score, other in own]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    dealt = data.union(asked).repartition("n", "tree").sortWithinPartitions("n", "tree", "asks")
    best = dealt.mapInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
