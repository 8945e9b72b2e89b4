"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector is assigned to a leaf. A query
visits leaves best bin first: a priority queue holds the open branches by the inner
product with the means of the vectors below them. How many leaves to visit is calibrated: for some queries the
true neighbours among all vectors are computed, and visits are widened until the wanted
recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.storage import written


#: Queries whose neighbours a task holds before it passes them on.
MAX_HELD = 50_000
#: Vectors that are brought together to meet queries, and queries that meet them at once.
PART_BYTES, QUERY_ROWS = 16 << 20, 512


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1
    centres: np.ndarray | None = None  # of the children, one row each


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        for j in np.unique(own):
            centres[j] = x[own == j].mean(0)
    return (x @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)


class Tree:
    """Splits the sample into ``branches`` groups again and again, down to ``size`` rows."""

    def __init__(self, sample: np.ndarray, size: int, branches: int = 8, seed: int = 7):
        self.leaves, rng = 0, np.random.default_rng(seed)

        def grow(x: np.ndarray) -> Node:
            node = Node(x.mean(0) if len(x) else np.zeros(sample.shape[1]))
            own = _k_means(x, branches, rng) if len(x) > max(size, branches) else np.zeros(len(x), int)
            if len(set(own.tolist())) > 1:
                node.children = [grow(x[own == j]) for j in np.unique(own)]
            else:
                node.leaf, self.leaves = self.leaves, self.leaves + 1
            return node

        self.root = grow(sample)

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row, going down to the nearest centre."""
        out = np.zeros(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not node.children:
                out[rows] = node.leaf
                continue
            centres = np.stack([c.centre for c in node.children])
            own = (x[rows] @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
            todo += [(child, rows[own == j]) for j, child in enumerate(node.children) if (own == j).any()]
        return out

    def place(self, means: dict[int, np.ndarray], sizes: np.ndarray) -> None:
        """Move every centre to the mean of the vectors that lie below it."""

        def move(node: Node) -> int:
            if not node.children:
                node.centre = means.get(node.leaf, node.centre)
                return int(sizes[node.leaf])
            held = [move(child) for child in node.children]
            if sum(held):
                node.centre = np.average([c.centre for c in node.children], axis=0, weights=held)
            node.centres = np.stack([c.centre for c in node.children])
            return sum(held)

        move(self.root)

    def visits(self, query: np.ndarray, number: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """``number`` leaves, best bin first, and more until they hold ``least`` vectors by
        the leaves' ``sizes``."""
        queue, count, found, held = [(0.0, 0, self.root)], 1, [], 0
        while queue and (len(found) < number or held < least):
            _, _, node = heapq.heappop(queue)
            if node.children:
                for score, child in zip((node.centres @ query).tolist(), node.children, strict=True):
                    heapq.heappush(queue, (-score, count, child))
                    count += 1
            else:
                found.append(node.leaf)
                held += int(sizes[node.leaf]) if sizes is not None else 0
        return found


class Nearest:
    """Each query's ``k`` nearest rows of the blocks seen so far, itself left out.

    A matrix product finds the rows of a block that can still get among them. Their products
    are then summed in one fixed order, so that equal vectors tie exactly wherever they are
    stored. Ties go to the smaller id. ``mark`` is returned with each row of its block.
    """

    def __init__(self, k: int):
        self._k, self._at = k, {}
        self._ids, self._marks, self._scores = np.zeros((0, k), np.int64), np.zeros((0, k), np.int64), np.zeros((0, k))

    def __len__(self) -> int:
        return len(self._at)

    def _rows(self, query_ids: np.ndarray) -> np.ndarray:
        found = np.fromiter((self._at.setdefault(q, len(self._at)) for q in query_ids.tolist()), np.int64, len(query_ids))
        if (new := len(self._at) - len(self._ids)) > 0:
            new += len(self._at)  # grow in doubling steps
            self._ids, self._marks = (np.concatenate([v, np.zeros((new, self._k), np.int64)]) for v in (self._ids, self._marks))
            self._scores = np.concatenate([self._scores, np.full((new, self._k), -np.inf)])
        return found

    def add(self, queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, mark: int = 0) -> None:
        k, own = self._k, self._rows(query_ids)
        rough = queries @ x.T
        rough[query_ids[:, None] == ids[None, :]] = -np.inf
        slack = 1e-9 * (np.linalg.norm(queries, axis=1) * np.linalg.norm(x, axis=1).max(initial=0) + 1e-300)
        least = self._scores[own, -1]
        if len(x) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k]) if np.isinf(least).any() else least
        row, near = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        if not len(row):
            return
        left, right, score = queries[row].T, x[near].T, np.zeros(len(row))
        for d in range(x.shape[1]):
            score += left[d] * right[d]
        changed = np.unique(row)
        old = own[changed]
        row = np.concatenate([np.repeat(changed, k), row])
        score = np.concatenate([self._scores[old].ravel(), score])
        found = np.concatenate([self._ids[old].ravel(), ids[near]])
        marks = np.concatenate([self._marks[old].ravel(), np.full(len(near), mark)])
        order = np.lexsort((found, -score, row))
        best = order[np.searchsorted(row[order], changed)[:, None] + np.arange(k)]
        self._scores[old], self._ids[old], self._marks[old] = score[best], found[best], marks[best]

    def frame(self) -> pd.DataFrame:
        """All that was found: ``query_id``, ``vec_id``, ``score`` and ``leaf`` (the mark)."""
        row, column = np.nonzero(self._scores[: len(self._at)] > -np.inf)
        keys = np.fromiter(self._at, np.int64, len(self._at))
        return pd.DataFrame({"query_id": keys[row], "vec_id": self._ids[row, column], "score": self._scores[row, column], "leaf": self._marks[row, column]})


def _pack(frame: pd.DataFrame, matrix: np.ndarray, rows: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Blocks of at most ``rows`` vectors of one leaf: leaf, ids, matrix."""
    order = np.argsort(frame.leaf.to_numpy(), kind="stable")
    leaf, ids = frame.leaf.to_numpy()[order], frame.id.to_numpy(np.int64)[order]
    for own in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
        for at in range(0, len(own), rows):
            part = own[at : at + rows]
            yield int(leaf[part[0]]), ids[part].tobytes(), matrix[order[part]].tobytes()


def parts_of(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First part and number of parts of each leaf. Neighbouring leaves share a part of at
    most ``most`` vectors; a larger leaf has several of its own."""
    first, number = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // most))
    part, held = 0, 0
    for leaf, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            part, held = part + 1, 0
        first[leaf] = part
        if number[leaf] > 1:
            part += int(number[leaf])
        else:
            held += size
    return first, number


def search(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    leaf_size: int = 256,
    max_sample: int = 20_000,
    calibration_queries: int = 256,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for
    each row that meets the condition ``is_query``, ties going to the smaller id.

    Every vector is indexed; a query never finds rows with its own id. Vectors that are
    null, all zero, of another length than most, or hold null or non-finite numbers take
    no part. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("x"), F.coalesce(F.expr(is_query), F.lit(False)).alias("query")
    ).where("id is not null and x is not null and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(x, v -> v != 0)")
    sizes = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, total = sizes
    usable = usable.where(F.size("x") == width)
    picked = usable.orderBy(F.xxhash64("id"), "id").limit(max_sample).toPandas()
    sample = np.stack(picked.x.to_numpy())
    tree = Tree(sample, max(8, leaf_size * len(sample) // total))
    shared = spark.sparkContext.broadcast(tree)

    def index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            matrix = np.stack(frame.x.to_numpy())
            frame["leaf"] = shared.value.assign(matrix)
            yield pd.DataFrame(_pack(frame, matrix, 2048), columns=["leaf", "ids", "matrix"])

    blocks = written(usable.mapInPandas(index, "leaf bigint, ids binary, matrix binary"), "vector-blocks")

    def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids, np.int64), np.frombuffer(matrix, np.float64).reshape(-1, width)

    def add_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for frame in frames:
            for leaf, raw_ids, raw in zip(frame.leaf, frame.ids, frame.matrix, strict=True):
                ids, x = unpack(raw_ids, raw)
                rows, total = held.get(leaf, (0, np.zeros(width)))
                held[leaf] = rows + len(ids), total + x.sum(0)
        yield pd.DataFrame([(leaf, rows, total) for leaf, (rows, total) in held.items()], columns=["leaf", "rows", "total"])

    def sum_leaf(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"leaf": parts.leaf[:1], "rows": [parts["rows"].sum()], "total": [np.sum(parts.total.to_list(), axis=0)]})

    # One row for each leaf comes back: as many as the sample allows.
    held = "leaf bigint, rows bigint, total array<double>"
    leaves = blocks.mapInPandas(add_up, held).groupBy("leaf").applyInPandas(sum_leaf, held).toPandas()
    sizes = np.zeros(tree.leaves, np.int64)
    sizes[leaves.leaf] = leaves["rows"]
    tree.place({leaf: np.asarray(total) / rows for leaf, rows, total in leaves.itertuples(index=False)}, sizes)
    routing = spark.sparkContext.broadcast(tree)

    asked = picked[picked["query"]].head(calibration_queries)
    asked = asked if len(asked) else picked.head(calibration_queries)
    tried, tried_ids = np.stack(asked.x.to_numpy()), asked.id.to_numpy(np.int64)

    def truth(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Nearest(k)
        for frame in frames:
            for leaf, raw_ids, raw in zip(frame.leaf, frame.ids, frame.matrix, strict=True):
                ids, x = unpack(raw_ids, raw)
                best.add(tried, tried_ids, x, ids, leaf)
        yield best.frame()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = blocks.mapInPandas(truth, schema + ", leaf bigint").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()
    at = {int(q): {leaf: n for n, leaf in enumerate(tree.visits(x, tree.leaves), 1)} for q, x in zip(tried_ids, tried, strict=True)}
    needed = np.sort([at[q][leaf] for q, leaf in zip(true.query_id, true.leaf, strict=True)])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.leaves

    # A query is sent once to each part that holds a leaf it visits, not once to each leaf.
    first, number = parts_of(sizes, max(1, PART_BYTES // (8 * width)))
    inside = [np.flatnonzero((first <= part) & (part < first + number)) for part in range(int((first + number).max()))]

    def deal(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for frame in frames:
            leaf = frame.leaf.to_numpy()
            yield frame.assign(part=first[leaf] + (turn + np.arange(len(leaf))) % number[leaf])
            turn += len(leaf)

    def gather(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("leaf", kind="stable")
        leaf = np.repeat(blocks.leaf.to_numpy(), blocks.ids.str.len() // 8)
        return pd.DataFrame({"part": blocks.part.iloc[:1], "leaves": [leaf.tobytes()], "ids": [b"".join(blocks.ids)], "matrix": [b"".join(blocks.matrix)]})

    def route(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), QUERY_ROWS):
                ids, x = frame.id.to_numpy(np.int64)[at : at + QUERY_ROWS], np.stack(frame.x.iloc[at : at + QUERY_ROWS].to_numpy())
                visited = np.zeros((len(x), tree.leaves), bool)
                for row, query in enumerate(x):
                    visited[row, routing.value.visits(query, visits, sizes, k + 1)] = True
                for part, leaves in enumerate(inside):
                    own = visited[:, leaves]
                    if len(rows := np.flatnonzero(own.any(1))):
                        yield pd.DataFrame({"part": [part], "query_ids": [ids[rows].tobytes()], "queries": [x[rows].tobytes()], "visited": [np.packbits(own[rows], axis=1).tobytes()]})

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Nearest(k)
        for frame in frames:
            for part, query_ids, queries, visited, leaves, ids, matrix in frame.itertuples(index=False):
                (own, q), (ids, x), leaf = unpack(query_ids, queries), unpack(ids, matrix), np.frombuffer(leaves, np.int64)
                wanted = np.unpackbits(np.frombuffer(visited, np.uint8).reshape(len(own), -1), axis=1)
                edges = np.append(np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])), len(leaf))
                for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    rows = np.flatnonzero(wanted[:, np.searchsorted(inside[part], leaf[start])])
                    for at in range(start, end if len(rows) else start, 2048):
                        best.add(q[rows], own[rows], x[at : min(at + 2048, end)], ids[at : min(at + 2048, end)])
                if len(best) > MAX_HELD:
                    yield best.frame().drop(columns="leaf")
                    best = Nearest(k)
        yield best.frame().drop(columns="leaf")

    dealt = blocks.mapInPandas(deal, "leaf bigint, ids binary, matrix binary, part bigint")
    gathered = dealt.groupBy("part").applyInPandas(gather, "part bigint, leaves binary, ids binary, matrix binary")
    routed = usable.where("query").select("id", "x").mapInPandas(route, "part bigint, query_ids binary, queries binary, visited binary")
    pairs = routed.join(gathered, "part").select("part", "query_ids", "queries", "visited", "leaves", "ids", "matrix")
    found = pairs.mapInPandas(compare, schema)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
