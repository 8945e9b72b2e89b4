"""Removal of passages that an earlier document has, by repeated-phrase automata.

A passage is a window of many consecutive words. Of every window a short phrase is chosen
by the smallest hash, so equal windows choose equal phrases wherever they stand. Phrases
that occur in more than one document are confirmed by one aggregation. Documents are kept
in blocks of bounded size; for each block an Aho-Corasick automaton is compiled from the
confirmed phrases that occur in it, and all its documents are streamed through to locate
every occurrence. Only windows around those are compared between documents. So each
document is read once by one automaton, and a passage that very many documents share
costs one phrase in each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.llm.storage import written
from roadflow.llm.word_hashes import Spans, WordHashes

PHRASE = 8
#: A block ends at this many characters of text (a longer document has one of its own).
BLOCK_CHARS = 6_000_000
#: Characters that stand for a word in an automaton. Each is a node of it, so few keep it small.
_LETTERS = 2
_LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, in a number of steps of log(width)."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def phrase_hashes(words: np.ndarray, spans: Spans) -> np.ndarray:
    """A hash for each phrase of the text; its two lowest bits are free."""
    return spans.runs(words, PHRASE) & ~np.uint64(3)


def chosen_phrases(phrases: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash among every ``width`` neighbours, ties included."""
    if len(phrases) < width:
        return np.empty(0, np.int64)
    least = _sliding(phrases, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == phrases)


class _Block:
    """Documents of one block, their words hashed."""

    def __init__(self, payload: bytes, hashes: WordHashes):
        self.table = pa.ipc.open_stream(payload).read_all()
        self.keys = [_LAST if k is None else k for k in self.table.column("_key").to_pylist()]
        self._hashes = hashes

    def documents(self) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Key, text and hashed words of each document."""
        for key, text in zip(self.keys, self.table.column("_text").to_pylist(), strict=True):
            raw = (text or "").encode()
            yield key, raw, self._hashes.of(raw)


def _ranges(found: list[np.ndarray], keys: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, each with the smallest and largest key of the documents that have it."""
    if not any(map(len, found)):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    values, owner = np.concatenate(found), np.repeat(np.array(keys, np.int64), [len(f) for f in found])
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)


def document_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``block`` and ``payload``: documents with all their columns, packed and compressed."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in held:
                    out.write_batch(part)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["payload"])

        for batch in batches:
            lengths = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            start = 0
            for at, chars in enumerate(lengths):
                if size and size + chars > BLOCK_CHARS:
                    held += [batch.slice(start, at - start)] if at > start else []
                    yield block()
                    held, size, start = [], 0, at
                size += int(chars) + 1
            held.append(batch.slice(start))
        if held:
            yield block()

    rows = docs.select("*", docs[key].cast("long").alias("_key"), docs[text].alias("_text")).drop(text)
    packed = rows.withColumn("_chars", F.coalesce(F.length("_text"), F.lit(0))).mapInArrow(pack, "payload binary")
    return written(packed.select(F.monotonically_increasing_id().alias("block"), "payload"), "document-blocks")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, keep_layout: bool = False) -> DataFrame:
    """``docs`` without the words that a smaller ``key`` has in a passage of ``window`` words.

    Every word is removed that a window covers whose word sequence also starts in a row
    with a smaller key. Adds ``n_words`` (before) and ``n_removed``. The kept words are
    joined by single spaces; with ``keep_layout``, texts that lose nothing stay as they
    are. Windows are judged on the input. A null text has no words; a null key counts as
    the largest; rows with equal keys never take words from each other. Column names that
    start with an underscore are reserved.
    """
    blocks = document_blocks(docs, key, text)
    # A block means seconds of work, so few of them should meet in one task.
    spread = blocks.repartition(max(1, blocks.count()), "block")

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, spans = WordHashes(), Spans()
        for block, payload in _rows(batches):
            found, keys = [], []
            for k, _, words in _Block(payload, hashes).documents():
                grams = phrase_hashes(words, spans)
                found.append(np.unique(grams[chosen_phrases(grams, window - PHRASE + 1)]))
                keys.append(k)
            values, low, high = _ranges(found, keys)
            yield _batch(phrase=values.view(np.int64), block=np.full(len(values), block), low=low, high=high)

    postings = written(blocks.mapInArrow(phrases, "phrase bigint, block bigint, low bigint, high bigint"), "phrases")
    shared = postings.groupBy("phrase").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
    confirmed = postings.join(shared, "phrase").groupBy("block").agg(*(F.collect_list(c).alias(c) for c in ("phrase", "least", "most")))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, spans = WordHashes(), Spans()
        for block, payload, listed, least, most in _rows(batches):
            documents = [(k, words) for k, _, words in _Block(payload, hashes).documents() if len(words) >= window]
            automaton = _automaton(documents, dict(zip(listed.view(np.uint64).tolist(), zip(least.tolist(), most.tolist(), strict=True), strict=True)), spans, window)
            earlier, later, keys = [], [], []
            for k, words in documents:
                as_source, as_copy = _window_starts(automaton, k, words, spans, window)
                if len(as_source) or len(as_copy):
                    runs = spans.runs(words, window)
                    earlier.append(runs[as_source])
                    later.append(runs[as_copy])
                    keys.append(k)
            for role, found in enumerate((earlier, later)):
                values, low, high = _ranges(found, keys)
                yield _batch(window=values.view(np.int64), block=np.full(len(values), block), role=np.full(len(values), role), key=high if role else low)

    windows = written(
        spread.join(confirmed, "block").select("block", "payload", "phrase", "least", "most").mapInArrow(locate, "window bigint, block bigint, role bigint, key bigint"),
        "windows",
    )
    earliest = windows.where("role = 0").groupBy("window").agg(F.min("key").alias("least"))
    repeats = (
        windows.where("role = 1")
        .select("window", "block", "key")
        .join(earliest, "window")
        .where("least < key")
        .groupBy("block")
        .agg(F.collect_list("window").alias("windows"), F.collect_list("least").alias("least"))
    )
    fields = [f for f in docs.schema.fields if f.name != text]
    schema = StructType(fields).add(text, "string").add("n_words", "long").add("n_removed", "long")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, spans = WordHashes(), Spans()
        for _, payload, listed, least in _rows(batches):
            none = np.empty(0, np.int64)
            values, earlier = (none if x is None else np.array(x, np.int64) for x in (listed, least))
            values = values.view(np.uint64)
            order = np.argsort(values)
            values, earlier = values[order], earlier[order]
            block = _Block(payload, hashes)
            texts, counts, gone = [], [], []
            for (k, raw, codes), original in zip(block.documents(), block.table.column("_text").to_pylist(), strict=True):
                removed = 0
                if len(values) and len(codes) >= window:
                    own = spans.runs(codes, window)
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    drop = _covered(np.flatnonzero((values[at] == own) & (earlier[at] < k)), window, len(codes))
                    removed = int(drop.sum())
                kept = raw.split()
                if removed:
                    kept = list(compress(kept, (~drop).tolist()))
                texts.append(original if keep_layout and not removed else b" ".join(kept).decode())
                counts.append(len(codes))
                gone.append(removed)
            table = block.table.drop_columns(["_key", "_text", "_chars"])
            for name, column in ((text, pa.array(texts, pa.string())), ("n_words", pa.array(counts, pa.int64())), ("n_removed", pa.array(gone, pa.int64()))):
                table = table.append_column(name, column)
            yield from table.to_batches(max_chunksize=2000)

    out = spread.join(repeats, "block", "left").select("block", "payload", "windows", "least").mapInArrow(remove, schema)
    return out.select(*docs.columns, "n_words", "n_removed")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].values.to_numpy(zero_copy_only=False) if isinstance(c[i], pa.ListScalar) and c[i].is_valid else c[i].as_py() for c in batch.columns)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def _letters(words: np.ndarray) -> str:
    """Each word as ``_LETTERS`` characters of 4 bits. Every place has an alphabet of its
    own, so that phrases match at whole words only and no node has many children."""
    shifts = np.arange(0, 4 * _LETTERS, 4, dtype=np.uint64)
    digits = (words[:, None] >> shifts) & np.uint64(15)
    return (digits + np.arange(_LETTERS, dtype=np.uint64) * np.uint64(16) + np.uint64(256)).astype("<u4").tobytes().decode("utf-32-le")


def _automaton(documents: list[tuple[int, np.ndarray]], confirmed: dict[int, tuple[int, int]], spans: Spans, window: int) -> ahocorasick.Automaton:
    """Compiled from the confirmed phrases, spelt as they stand in this block; a hit gives
    the smallest and largest key that have the phrase. Words are spelt with 8 bits of
    their hashes; phrases that are spelt alike share the range of their keys, which can
    only add windows to compare."""
    automaton = ahocorasick.Automaton()
    for _, words in documents:
        grams = phrase_hashes(words, spans)
        places = chosen_phrases(grams, window - PHRASE + 1)
        for at, phrase in zip(places.tolist(), grams[places].tolist(), strict=True):
            if found := confirmed.pop(phrase, None):
                spelt = _letters(words[at : at + PHRASE])
                least, most = automaton.get(spelt, found)
                automaton.add_word(spelt, (min(least, found[0]), max(most, found[1])))
    automaton.make_automaton()
    return automaton


def _window_starts(automaton: ahocorasick.Automaton, key: int, words: np.ndarray, spans: Spans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that a larger key may repeat, and of those that may repeat a
    smaller one. Equal windows choose the same phrase, so the phrase that a window chooses
    has to be confirmed for a key on that side."""
    hits = list(automaton.iter(_letters(words))) if len(automaton) else []
    if not hits:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.array([end for end, _ in hits]) // _LETTERS - PHRASE + 1
    least, most = np.array([found for _, found in hits]).T
    marks = np.full(len(words) - PHRASE + 1, 3, np.uint64)  # 1: no larger key has it, 2: no smaller one
    marks[starts] = (most <= key) + 2 * (least >= key)
    chosen = _sliding(phrase_hashes(words, spans) | marks, window - PHRASE + 1, np.minimum)
    return np.flatnonzero(chosen & np.uint64(1) == 0), np.flatnonzero(chosen & np.uint64(2) == 0)


def _covered(starts: np.ndarray, window: int, words: int) -> np.ndarray:
    change = np.zeros(words + 1, np.int64)
    change[starts] += 1
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:words] > 0
