"""Similarity join of documents on word n-grams with signature trees.

Two texts link when their sets of n-grams overlap by a given share of their union. Such
texts must share an n-gram among the first few of each in any fixed order; frequent ones
are put last, so few unrelated texts meet. Texts that meet, directly or through others,
form a family, which is brought together once. In a family, texts are leaves of a tree
whose nodes hold the OR of all token bitmaps below and the range of set sizes. The tree is
traversed against itself; pairs of nodes whose largest possible overlap is too small are
left out, and what remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.repeated_phrases import document_blocks
from roadflow.llm.storage import written
from roadflow.llm.word_hashes import Spans, WordHashes

#: Most n-grams that are known as frequent. They only decide the order, never the result.
MAX_FREQUENT = 100_000
_FREQUENT = 64
#: Larger families are compared part by part.
FAMILY_PART = 1500
_WORDS64, _LEAF, _FAN_OUT = 8, 64, 4
#: Bitmaps compared at once, and n-grams brought together at once, on average.
_COMPARED_BYTES, _GROUP_BYTES = 4 << 20, 16 << 20


class NgramSets:
    """Sorted distinct n-gram hashes of a text; fewer words than ``n`` count as one n-gram."""

    def __init__(self, n: int):
        self._n, self._hashes, self._spans = n, WordHashes(), Spans()

    def of(self, text: str | None) -> np.ndarray:
        words = self._hashes.of((text or "").encode().lower())
        found = np.sort(self._spans.runs(words, min(self._n, max(1, len(words)))))
        return found[np.append(True, found[1:] != found[:-1])] if len(found) else found

    def name(self, found: np.ndarray) -> int:
        """One number for the whole set."""
        return int(self._spans.of(found, np.array([0]), np.array([len(found)]))[0].view(np.int64))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list, list, list]]:
    """Block, keys, texts and what a third column lists, for each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            table = pa.ipc.open_stream(batch.column(1)[i].as_py()).read_all()
            more = batch.column(2)[i].as_py() if batch.num_columns > 2 else []
            yield batch.column(0)[i].as_py(), table.column("_key").to_pylist(), table.column("_text").to_pylist(), more


def _batch(**columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == "bits" else pa.int64()) for k, c in columns.items()], list(columns))


def bitmap(found: np.ndarray, words: int = _WORDS64) -> np.ndarray:
    """A bit for each n-gram, chosen by its hash; several may share one."""
    bits = np.zeros(64 * words, np.uint8)
    bits[(found % np.uint64(64 * words)).astype(int)] = 1
    return np.packbits(bits).view(np.uint64)


def signature(found: np.ndarray) -> bytes:
    """A bitmap with at least as many bits as n-grams, so that long texts differ in it too."""
    return bitmap(found, max(_WORDS64, 1 << (len(found) // 64).bit_length())).tobytes()


def folded(bits: bytes, size: int) -> np.ndarray:
    """The bitmap that ``size`` bytes would have held."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8))


def possible(a: tuple, b: tuple, share: int) -> np.ndarray:
    """Whether sets under two nodes can overlap enough. Each node: bitmap, smallest and
    largest size, fewest bits of a set. A bit that the other side lacks costs an n-gram."""
    common = np.bitwise_count(a[0] & b[0]).sum(-1).astype(int)
    overlap = np.minimum(a[2] - np.maximum(0, a[3] - common), b[2] - np.maximum(0, b[3] - common))
    union = np.maximum(a[1] + b[1] - overlap, np.maximum(a[1], b[1]))
    return 100 * overlap >= share * union


class SignatureTree:
    """Finds pairs of sets that may link, until all that can be connected are."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, share: int):
        self.order, self.share = np.argsort(sizes, kind="stable"), share
        bits, sizes = bits[self.order], sizes[self.order]
        self._levels = [(bits, sizes, sizes, np.bitwise_count(bits).sum(1).astype(int))]
        while len(self._levels) == 1 or len(self._levels[-1][0]) > 1:
            bits, low, high, few = self._levels[-1]
            at = np.arange(0, len(bits), _FAN_OUT if len(self._levels) > 1 else _LEAF)
            self._levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(few, at)))

    def links(self, linked=lambda x, y: True, apart: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Positions of pairs that ``linked`` confirms, without those that others connect.
        Two sets that ``apart`` marks are not compared with each other."""
        levels, root = self._levels, np.arange(len(self.order))
        apart = np.zeros(len(root), bool) if apart is None else apart[self.order]
        found, todo = [], [(len(levels) - 1, 0, 0)]
        while todo:
            level, i, j = todo.pop()
            below, width = levels[level - 1], _FAN_OUT if level > 1 else _LEAF
            left, right = (np.arange(k * width, min((k + 1) * width, len(below[0]))) for k in (i, j))
            a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
            useful = a <= b if level > 1 else (a < b) & (root[a] != root[b]) & ~(apart[a] & apart[b])
            low, high = below[1], below[2]
            useful &= 100 * np.minimum(high[a], high[b]) >= self.share * np.maximum(low[a], low[b])
            a, b = a[useful], b[useful]
            step = max(1, _COMPARED_BYTES // below[0][0].nbytes)
            parts = [possible(tuple(v[a[at : at + step]] for v in below), tuple(v[b[at : at + step]] for v in below), self.share) for at in range(0, len(a), step)]
            good = np.concatenate(parts) if parts else np.zeros(0, bool)
            for x, y in zip(a[good].tolist(), b[good].tolist(), strict=True):
                if level > 1:
                    todo.append((level - 1, x, y))
                elif root[x] != root[y] and linked(p := int(self.order[x]), q := int(self.order[y])):
                    found.append((p, q))
                    root[root == root[y]] = root[x]
        return found


def exact_links(sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
    """Links that connect all sets that belong together, each compared in full."""
    ids = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum([len(x) for x in sets])[:-1])
    mark, marked = np.zeros(1 + max(int(x.max()) for x in ids), np.int64), [0]
    mark[ids[0]] = 1

    def linked(x: int, y: int) -> bool:
        if marked[0] != x:
            mark[ids[marked[0]]] = 0
            mark[ids[x]] = 1
            marked[0] = x
        overlap = int(mark[ids[y]].sum())
        return 100 * overlap >= share * (len(ids[x]) + len(ids[y]) - overlap)

    words = max(_WORDS64, 1 << (max(map(len, sets)) // 16).bit_length())
    return SignatureTree(np.stack([bitmap(x, words) for x in sets]), np.array(list(map(len, sets))), share).links(linked)


def possible_links(frame: pd.DataFrame, share: int) -> pd.DataFrame:
    """Pairs of rows with the same n-gram (and part) that may link, enough to connect them.

    Sets that link have bitmaps of the same width or of neighbouring ones. Two wide bitmaps
    are never compared folded: half as many bits would let unrelated texts pass."""
    frame = frame.sort_values(["gram", "i", "j"], kind="stable")
    width, found = frame.bits.str.len(), [np.empty((0, 2), np.int64)]
    for size in width.unique():
        part = frame[(width == size) | (width == 2 * size)]
        found += _possible_pairs(part, np.stack([folded(b, size) for b in part.bits]), (part.bits.str.len() > size).to_numpy(), share)
    return pd.DataFrame(np.unique(np.sort(np.concatenate(found), axis=1), axis=0), columns=["a", "b"])


def _possible_pairs(frame: pd.DataFrame, bits: np.ndarray, wide: np.ndarray, share: int) -> Iterator[np.ndarray]:
    sizes, nodes, count = frame["size"].to_numpy(), frame.node.to_numpy(), np.bitwise_count(bits).sum(1).astype(int)
    key = frame[["gram", "i", "j"]].to_numpy()
    edge = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
    length = np.diff(np.append(edge, len(frame)))
    small = np.repeat(length <= 8, length)
    group = np.repeat(np.arange(len(edge)), length)
    for step in range(1, 8):
        a = np.flatnonzero((group[step:] == group[:-step]) & small[step:] & ~(wide[step:] & wide[:-step]))
        a = a[100 * np.minimum(sizes[a], sizes[a + step]) >= share * np.maximum(sizes[a], sizes[a + step])]
        sides = [(bits[x], sizes[x], sizes[x], count[x]) for x in (a, a + step)]
        a = a[possible(*sides, share)]
        yield np.stack([nodes[a], nodes[a + step]], axis=1)
    for at, n in zip(edge[length > 8].tolist(), length[length > 8].tolist(), strict=True):
        pairs = SignatureTree(bits[at : at + n], sizes[at : at + n], share).links(apart=wide[at : at + n])
        yield nodes[at + np.array(pairs, int).reshape(-1, 2)]


def _in_parts(rows: DataFrame, most: int) -> DataFrame:
    """Groups of more than ``most`` rows in parts, so that each two parts meet once: adds
    ``i`` and ``j``. Takes the group's size from ``total`` and its members from ``node``."""
    parts = F.ceil(F.col("total") / most)
    own = F.pmod(F.xxhash64("node"), parts)
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("own", "other", "total")
    )


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, share: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link when 100 x the n-grams they share is at least ``share`` x those that
    either has. ``component_id`` is the smallest key that links lead to, itself included.
    A to Z count as lower case; words are separated by ASCII white space. A text without
    words has no n-grams and no links. No link between different sets is lost: only pairs
    that others connect already are left out. Repeated rows link; null keys come last.
    """
    blocks = document_blocks(docs.select(key, text), key, text)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = NgramSets(n)
        for block, keys, texts, _ in _texts(batches):
            found = [sets.of(t) for t in texts]
            names = [sets.name(x) if len(x) else None for x in found]
            yield _batch(kind=[0] * len(keys), value=keys, node=names, size=list(map(len, found)), block=[block] * len(keys), bits=[signature(x) for x in found])
            distinct = {name: x for name, x in zip(names, found, strict=True) if name is not None}
            grams = np.sort(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]))
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
            times = np.diff(np.append(first, len(grams)))
            often = first[times >= 4]
            yield _batch(kind=np.ones(len(often)), value=grams[often].view(np.int64), node=times[times >= 4], size=np.zeros(len(often)), block=np.full(len(often), block), bits=[None] * len(often))

    facts = written(blocks.mapInArrow(describe, "kind bigint, value bigint, node bigint, size bigint, block bigint, bits binary"), "ngram-sets")
    often = facts.where("kind = 1").groupBy("value").agg(F.sum("node").alias("times")).where(F.col("times") >= _FREQUENT)
    frequent = np.sort(np.array([r.value for r in often.orderBy(F.desc("times"), "value").limit(MAX_FREQUENT).collect()], np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, late = NgramSets(n), shared.value
        for _, _, texts, _ in _texts(batches):
            firsts: dict[int, np.ndarray] = {}
            for text in texts:
                found = sets.of(text)
                if len(found) and (name := sets.name(found)) not in firsts:
                    if len(late):
                        common = late[np.minimum(np.searchsorted(late, found), len(late) - 1)] == found
                        found = np.concatenate([found[~common], found[common]])
                    firsts[name] = found[: len(found) + (-share * len(found)) // 100 + 1]
            if firsts:
                yield _batch(gram=np.concatenate(list(firsts.values())).view(np.int64), node=np.repeat(list(firsts), list(map(len, firsts.values()))))

    # N-grams of one passage occur in the same texts: one of them stands for all. Such
    # groups of texts are told apart by size, extremes and two sums.
    half, same = F.xxhash64("node"), Window.partitionBy("gram")
    groups = {
        "total": F.count(F.lit(1)), "a": F.min("node"), "b": F.max("node"), "c": F.sum(half.bitwiseAND(0xFFFFFFFF)), "d": F.sum(F.shiftrightunsigned(half, 32))
    }
    postings = blocks.mapInArrow(prefixes, "gram bigint, node bigint").withColumns({name: value.over(same) for name, value in groups.items()})
    shared_grams = written(postings.where("a <> b"), "ngram-groups")
    meeting = shared_grams.groupBy(*groups).agg(F.min("gram").alias("gram")).select("gram")
    documents = facts.where("kind = 0").drop("kind").withColumnRenamed("value", "key")
    sets = documents.where("node is not null").groupBy("node").agg(F.min("block").alias("block"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    near = written(_in_parts(shared_grams.select("gram", "node", "total").join(meeting, "gram"), 4 * FAMILY_PART), "ngram-meetings")
    buckets = near.count() // 30_000 + 1
    near = near.join(sets.drop("block"), "node").withColumn("bucket", F.pmod(F.xxhash64("gram", "i", "j"), F.lit(buckets)))
    maybe = near.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(lambda rows: possible_links(rows, share), "a bigint, b bigint")
    families = connected_components(maybe)
    sizes = families.groupBy("root").agg(F.count(F.lit(1)).alias("total"))
    wanted = sets.join(families.join(sizes, "root"), "node").groupBy("block").agg(F.collect_list(F.struct("node", "root", "total")).alias("wanted"))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = NgramSets(n)
        for _, _, texts, listed in _texts(batches):
            open_ = {w["node"]: (w["root"], w["total"]) for w in listed}
            rows = []
            for text in texts:
                found = sets.of(text)
                if len(found) and (to := open_.pop(name := sets.name(found), None)):
                    rows.append((*to, name, found.tobytes()))
            for at in range(0, len(rows), 1000):
                root, total, node, grams = zip(*rows[at : at + 1000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(root), pa.array(total), pa.array(node), pa.array(grams, pa.binary())], ["root", "total", "node", "grams"])

    spread = blocks.repartition(max(1, blocks.count()), "block").join(wanted, "block").select("block", "payload", "wanted")
    members = _in_parts(spread.mapInArrow(gather, "root bigint, total bigint, node bigint, grams binary"), FAMILY_PART)

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in frame.groupby(["root", "i", "j"], sort=False):
            nodes = rows.node.to_numpy()
            if len(nodes) > 1:
                found += [(nodes[a], nodes[b]) for a, b in exact_links([np.frombuffer(g, np.uint64) for g in rows.grams], share)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rows, grams = families.join(sets.select("node", "size"), "node").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(rows // 500, 8 * grams // _GROUP_BYTES) + 1
    members = members.withColumn("bucket", F.pmod(F.xxhash64("root", "i", "j"), F.lit(buckets))).repartition(buckets, "bucket")
    links = members.groupBy("bucket").applyInPandas(link, "a bigint, b bigint")
    joined = connected_components(links)
    roots = documents.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = roots.where("root is not null").groupBy("root").agg(F.min("key").alias("component_id"))
    return roots.join(named, "root", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
