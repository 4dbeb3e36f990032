"""Exact top-k search by inner product with a dual-tree cover-tree search.

Queries and data are indexed alike: a small tree over a bounded sample deals
all vectors out to the nodes they are nearest to, and inside a node each task
builds cover trees over its queries and its data.  A pair of nodes is left out
when not even the best pair of vectors within their covering radii could reach
the worst k-th score of the queries concerned.  Vectors have whole-number
components, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stage

#: Vectors sampled for the upper tree, and its number of nodes.
SAMPLE, NODES = 4096, 32
#: Most vectors that one task compares with each other, on either side.
BLOCK = 20_000
#: A cover-tree node of at most LEAF vectors, or one that would fall apart into more than FAN_OUT children, stays whole.
LEAF, FAN_OUT = 256, 24


@dataclass
class Node:
    """``rows`` lie within ``radius`` of ``centre``; ``worst`` is the least
    k-th score among them when they are queries."""
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A cover tree over ``points[rows]``: children of a node lie more than half
    its radius apart, and every row is within that of its child's centre."""
    far = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    node = Node(rows, points[rows[0]], float(far.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    children, left, distance = [], rows, far
    while len(left):
        if len(children) == FAN_OUT:
            return node
        near = distance <= node.radius / 2
        children.append(left[near])
        left = left[~near]
        if len(left):
            distance = np.linalg.norm(points[left] - points[left[0]], axis=1)
    node.children = [cover_tree(points, c) for c in children]
    return node


def _bound(q: Node, d: Node) -> float:
    """No query in ``q`` scores higher with a vector in ``d``."""
    reach = q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius \
        + q.radius * d.radius
    return float(reach + 1e-9 * abs(reach) + 1e-6)


class DualTreeSearch:
    """The k best data ids of every query, by score and then smaller id.

    An id that several rows share counts once, by its best score."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, data: np.ndarray,
                 data_ids: np.ndarray, k: int):
        width = max(queries.shape[1], data.shape[1])
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * width
        kind = np.float64 if largest < 2 ** 53 else np.int64  # floats are exact up to there, and much faster
        self.queries, self.data = queries.astype(kind), data.astype(kind)
        self.query_ids, self.data_ids, self.k = query_ids, data_ids, k
        self.floors = floors.astype(float)
        # so many of the best rows hold k different ids
        self.enough = k * int(np.unique(data_ids, return_counts=True)[1].max(initial=1))
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]

    def run(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """(scores, ids) of each query, best first."""
        q, d = (cover_tree(x.astype(np.float64), np.arange(len(x))) for x in (self.queries, self.data))
        self._set_worst(q)
        self._visit(q, d)
        return self.found

    def _set_worst(self, q: Node) -> None:
        for child in q.children:
            self._set_worst(child)
        q.worst = min(c.worst for c in q.children) if q.children else self.floors[q.rows].min()

    def _visit(self, q: Node, d: Node) -> None:
        if _bound(q, d) < q.worst:
            return
        if d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -_bound(q, c)):
                self._visit(q, child)
        elif q.children:
            for child in q.children:
                self._visit(child, d)
            q.worst = min(c.worst for c in q.children)
        else:
            for start in range(0, len(d.rows), 4096):
                self._compare(q.rows, d.rows[start:start + 4096])
            q.worst = self.floors[q.rows].min()

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        for part in np.array_split(rows, len(rows) // 512 + 1):
            scores = self.queries[part] @ self.data[others].T
            # a query's own row takes no part
            own = self.query_ids[part][:, None] == self.data_ids[others]
            for i, row, mine in zip(part, scores, own):
                good = np.flatnonzero((row >= self.floors[i]) & ~mine)
                if len(good) > self.enough:
                    good = good[row[good] >= np.partition(row[good], -self.enough)[-self.enough]]
                if len(good):
                    old_scores, old_ids = self.found[i]
                    s = np.concatenate([old_scores, row[good].astype(np.int64)])
                    ids = np.concatenate([old_ids, self.data_ids[others[good]]])
                    best = np.lexsort((ids, -s))
                    if self.enough > self.k:
                        best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                    best = best[:self.k]
                    self.found[i] = s[best], ids[best]
                    if len(best) == self.k:
                        self.floors[i] = max(self.floors[i], s[best[-1]])


def _matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """Whole-number vectors from their bytes; shorter ones end in zeros."""
    rows = [np.frombuffer(v, "<i8") for v in vectors]
    out = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """id and v (binary, 64-bit whole numbers: floor(scale * component)) of the
    vectors that are not null and hold neither null nor non-finite components."""
    odd = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x")) \
        .where(F.col("id").isNotNull() & F.col("x").isNotNull() & ~odd)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x")
            numbers = np.floor(x.flatten().to_numpy(zero_copy_only=False) * scale).astype("<i8")
            cuts = np.cumsum([0, *(len(v) for v in x)]) * 8
            data = numbers.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["id", "v"])

    return rows.mapInArrow(scaled, "id long, v binary")


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows:
    query_id, rank (from 1), the row's id and score; ties go to the smaller id.

    ``is_query`` is a condition on the column ``id``.  Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.
    Vectors of unequal length are compared as if the shorter ended in zeros.
    Of rows that repeat an id the better score counts.

    Queries that lie near each other are compared together, and a block of
    vectors goes only to the groups of queries that it can matter to.
    """
    whole = stage(whole_vectors(vectors, id_col, vector_col, scale).distinct(), "whole-vectors")
    total = whole.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = whole.where(F.pmod(F.xxhash64("id", "v"), F.lit(1 << 30)) < share * (1 << 30)).toPandas().sort_values("id")
    known, known_ids = _matrix(sample["v"].tolist()).astype(float), sample["id"].to_numpy()
    known_ids, first_rows = np.unique(known_ids, return_index=True)
    centres = _spread(known)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v").to_pylist(), centres.shape[1]).astype(float)
            c = np.pad(centres, ((0, 0), (0, x.shape[1] - centres.shape[1])))
            away = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ c.T + (c ** 2).sum(1), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(1)), pa.array(away.min(1))],
                                             names=["id", "v", "node", "away"])

    placed = stage(whole.mapInArrow(place, "id long, v binary, node long, away double"), "placed-vectors") \
        if len(centres) else whole.selectExpr("id", "v", "0L as node", "0D as away")
    sizes = {r["node"]: r for r in placed.groupBy("node").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    blocks = {n: ceil(r["n"] / BLOCK) for n, r in sizes.items()}
    groups = query_groups({r["node"]: r["count"] for r in placed.where(is_query).groupBy("node").count().collect()})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with a floor for its k-th score and the nodes whose vectors can reach it."""
        for batch in batches:
            ids = batch.column("id").to_numpy()
            x = _matrix(batch.column("v").to_pylist(), known.shape[1]).astype(float)
            wide = lambda m: np.pad(m, ((0, 0), (0, x.shape[1] - m.shape[1])))
            scores = x @ wide(known).T
            if len(known_ids) < len(known):  # the best score of each id
                scores = np.maximum.reduceat(scores, first_rows, axis=1)
            scores = np.where(ids[:, None] == known_ids, -np.inf, scores)
            floors = np.partition(scores, -k, axis=1)[:, -k] if len(known_ids) >= k else np.full(len(x), -np.inf)
            reach = x @ wide(centres).T + np.linalg.norm(x, axis=1)[:, None] \
                * np.array([sizes[n]["radius"] if n in sizes else 0 for n in range(len(centres))])
            near = [np.flatnonzero(r + 1e-9 * np.abs(r) + 1e-6 >= f) for r, f in zip(reach, floors)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "v", "group"]).columns, pa.array(floors), pa.array(near, pa.list_(pa.int64()))],
                names=["id", "v", "group", "floor", "nodes"])

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        q = _matrix(queries["v"].tolist())
        d = _matrix(data["v"].tolist(), q.shape[1])
        found = DualTreeSearch(np.pad(q, ((0, 0), (0, d.shape[1] - q.shape[1]))), queries["id"].to_numpy(),
                               queries["floor"].to_numpy(), d, data["id"].to_numpy(), k).run()
        return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), [len(s) for s, _ in found]),
                             "id": np.concatenate([i for _, i in found]), "score": np.concatenate([s for s, _ in found])})

    if not groups:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    part = lambda counts: F.pmod(F.xxhash64("id", "v"), _by_node(counts))
    first, parts = ({n: g[i] for n, g in groups.items()} for i in (0, 1))
    queries = stage(placed.where(is_query).select("id", "v", (_by_node(first) + part(parts)).alias("group")).mapInArrow(
        send, "id long, v binary, group long, floor double, nodes array<long>"), "vector-queries")
    of_node = F.explode(F.sequence(F.lit(0).cast("long"), _by_node(blocks) - 1)).alias("block")
    asked = queries.select("id", "v", "floor", "group", F.explode("nodes").alias("node")).where(
        F.col("node").isin(list(blocks))).select("*", of_node)
    # an alias makes it a column of its own, as both sides of the grouping come from these rows
    wanted = asked.select("node", "block", F.col("group").alias("group")).distinct()
    held = placed.select("id", "v", "node", part(blocks).alias("block")).join(wanted, ["node", "block"])
    keys = ("node", "block", "group")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def query_groups(counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each node with queries the first of its groups and their number.

    Nodes share a group while it holds at most ``BLOCK`` queries; a node with
    more has groups of its own."""
    groups, last, held = {}, 0, 0
    for node, n in sorted(counts.items()):
        if held and held + n > BLOCK:
            last, held = last + 1, 0
        groups[node] = last, ceil(n / BLOCK)
        last, held = last + groups[node][1] - 1, BLOCK if n > BLOCK else held + n
    return groups


def _by_node(values: dict[int, int]) -> Column:
    """The value of each row's node."""
    return F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in values.items() for x in pair)), F.col("node"))


def _spread(points: np.ndarray) -> np.ndarray:
    """Up to ``NODES`` points, each the farthest from those before it."""
    if not len(points):
        return points
    chosen, away = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < NODES and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]
