"""Byte-level BPE encoding with a segment tree over adjacent pair ranks, and decoding.

Every word starts as its bytes. A segment tree over the positions of a word holds the
merge rank of each adjacent pair, so its root is the leftmost pair of the lowest rank.
That pair is merged, the three positions concerned are updated up to the root, and so on
until no mergeable pair is left. The trees of many words are kept side by side in
arrays, so one step merges a pair in each of them at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level BPE files separate text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: itself for
    visible Latin-1 characters, the next free one from U+0100 on for the others."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = {}, 256
    for byte in range(256):
        letters[chr(byte if byte in shown else spare)] = byte
        spare += byte not in shown
    return letters


class PairTrees:
    """Merges symbols by rank. ``pairs``: (left id, right id, merged id) in rank order."""

    def __init__(self, pairs: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank of each pair with its position, to be compared; _NONE where it can't merge."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[found] == keys) & (left >= 0) & (right >= 0), self._rank[found] * width + at, _NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word of a flat array; ids and the number of ids of each word."""
        counts, parts = np.zeros(len(lengths), np.int64), []
        starts, levels = np.cumsum(lengths) - lengths, np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for level in np.unique(levels):
            for own in np.array_split(np.flatnonzero(levels == level), max(1, (int((levels == level).sum()) << int(level)) >> 20)):
                ids, n = self._merge_alike(symbols, starts[own], lengths[own], int(level))
                counts[own] = n
                parts.append((own, ids, n))
        out, ends = np.empty(int(counts.sum()), np.int64), np.cumsum(counts)
        for own, ids, n in parts:
            out[np.repeat(ends[own] - np.cumsum(n), n) + np.arange(len(ids))] = ids
        return out, counts

    def _merge_alike(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of at most 2**levels symbols. Two spare places end each row: no neighbour."""
        n, width = len(starts), 1 << levels
        row = width + 2
        place = np.arange(width)
        inside = place < lengths[:, None]
        ids = np.full((n, row), -1, np.int64)
        ids[:, :width][inside] = symbols[(starts[:, None] + place)[inside]]
        after = np.tile(np.append(place + 1, [width, width]), (n, 1))
        before = np.tile(np.append(place - 1, [width + 1, width + 1]), (n, 1))
        before[:, 0] = width + 1
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._leaf(ids[:, :width], ids[:, 1 : width + 1], place, width)
        for level in range(levels - 1, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        flat, after, before, tree = ids.reshape(-1), after.reshape(-1), before.reshape(-1), tree.reshape(-1)
        words = np.arange(n)
        while True:
            best = tree[words * 2 * width + 1]
            words, best = words[best < _NONE], best[best < _NONE]
            if not len(words):
                break
            base, top = words * row, words * 2 * width
            rank, at = best >> levels, best & (width - 1)
            gone = after[base + at]
            right, left = after[base + gone], before[base + at]
            flat[base + at] = merged = self._merged[rank]
            flat[base + gone] = -1
            after[base + at] = right
            before[base + right] = at
            leaves = [
                (at, self._leaf(merged, flat[base + right], at, width)),
                (gone, np.full(len(at), _NONE)),
                (left, self._leaf(flat[base + left], merged, left, width)),
            ]
            nodes = []
            for position, value in leaves:
                real = position < width
                node = top[real] + width + position[real]
                tree[node] = value[real]
                nodes.append(np.stack([top[real], width + position[real]]))
            top, node = np.concatenate(nodes, axis=1)
            for _ in range(levels):
                node = node >> 1
                tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
        ids = flat.reshape(n, row)[:, :width]
        kept = ids >= 0
        return ids[kept], kept.sum(axis=1)


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str, max_chars: int = 8_000_000):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        vocab, letters = data["model"]["vocab"], byte_letters()
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self._trees = PairTrees([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self._first_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self._bytes = [b""] * (1 + max(*vocab.values(), *added.values()))
        for token, i in vocab.items():
            if token not in added:
                self._bytes[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self._bytes[i] = token.encode()
        self._added = {token: np.uint32(i).astype("<u4").tobytes() for token, i in added.items()}
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._max_chars, self._chars = max_chars, 0
        self._after_space: dict[str, bytes | None] = {}

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        words = list(words)
        raw = [w.encode() for w in words]
        if not raw:
            return {}
        ids, counts = self._trees.merge(self._first_ids[np.frombuffer(b"".join(raw), np.uint8)], np.fromiter(map(len, raw), np.int64, len(raw)))
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return {w: data[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)}

    def _learn(self, new: Iterable[str]) -> None:
        """Remember what stands between two single spaces, encoded with the space before
        it. None marks what can join with white space next to it."""
        split = {c: WORDS.findall(" " + c) if c and not c[0].isspace() else None for c in new}
        known = self._encode_words({w for words in split.values() if words for w in words})
        for chunk, words in split.items():
            self._after_space[chunk] = None if words is None else b"".join([known[w] for w in words])
            self._chars += len(chunk)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for a null text."""
        sections = [self._split_added.split(t or "") if self._split_added else [t or ""] for t in texts]
        chunks = [[None if s in self._added else s.split(" ") for s in own] for own in sections]
        needed = set().union(*(c[1:] for own in chunks for c in own if c))
        new = needed - self._after_space.keys()
        if self._chars > self._max_chars:
            self._after_space, self._chars, new = {}, 0, needed
        self._learn(new)
        out: list[list] = []
        later: list[tuple[list, int, list[str]]] = []  # where the ids of single words are to go
        for own, split in zip(sections, chunks, strict=True):
            parts: list = []
            for section, chunk in zip(own, split, strict=True):
                if chunk is None:
                    parts.append(self._added[section])
                    continue
                try:
                    rest = b"".join(map(self._after_space.__getitem__, chunk[1:]))
                    first = WORDS.findall(chunk[0])
                except TypeError:
                    rest, first = b"", WORDS.findall(section)
                later.append((parts, len(parts), first))
                parts += [b"", rest]
            out.append(parts)
        known = self._encode_words({w for _, _, words in later for w in words})
        for parts, at, words in later:
            parts[at] = b"".join([known[w] for w in words])
        return [b"".join(parts) for parts in out]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each file and Python worker, kept from task to task."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) for each row of ``docs``; a null text is empty."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, coded in _coded(batches, tokenizer_path):
            yield pa.RecordBatch.from_arrays([keys, pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in coded], pa.list_(pa.int32()))], ["key", "ids"])

    return docs.select(docs[key].cast("long"), text).mapInArrow(encode, "key bigint, ids array<int>").withColumnRenamed("key", key)


def decode_documents(coded: DataFrame, tokenizer_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` for each row of token ids; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(tokenizer_path)
        for batch in batches:
            texts = [coder.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    return coded.select(coded[key].cast("long"), ids).mapInArrow(decode, "key bigint, text string").withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return digests in place of ids and text: ``key``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256``."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(tokenizer_path)
        decimal = [str(i) for i in range(len(coder._bytes))]
        for keys, coded in _coded(batches, tokenizer_path):
            rows = []
            for raw in coded:
                ids = np.frombuffer(raw, "<u4").tolist()
                listed = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()))
            n, listed, decoded = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([keys, pa.array(n, pa.int64()), pa.array(listed), pa.array(decoded)], ["key", "n", "listed", "decoded"])

    out = docs.select(docs[key].cast("long"), text).mapInArrow(digest, "key bigint, n bigint, listed string, decoded string")
    return out.toDF(key, "n_tokens", "ids_sha256", "decoded_sha256")


def _coded(batches: Iterable[pa.RecordBatch], path: str, rows: int = 1000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    coder = byte_bpe(path)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), coder.encode(part.column(1).to_pylist())
