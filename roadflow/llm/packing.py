"""Packing of documents into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens. Each task packs the documents that it reads: full-length stretches
of long documents become sequences of their own, and what remains of each document waits
in a pool. An open sequence takes the waiting piece with the largest dot product between
the piece's needs and the sequence's free room, both as shares of the limits. When no
piece fits whole, the best one is cut to fill the gap. The last sequence of a task,
and one that has all its segments before it is full, is cut into power-of-two lengths,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadflow.llm.word_ids import word_ids

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


@dataclass
class Piece:
    """``length`` tokens of a document from ``start`` on; ``loss`` has the number of
    loss-bearing tokens before each position of the document, or None if all bear loss."""

    doc: int
    start: int
    length: int
    loss: np.ndarray | None = None

    def loss_tokens(self, length: int | None = None) -> int:
        n = self.length if length is None else length
        return n if self.loss is None else int(self.loss[self.start + n] - self.loss[self.start])

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Tokens that can be cut off the front within both limits."""
        n = min(self.length, tokens)
        if self.loss is None:
            return min(n, loss_tokens)
        reach = np.searchsorted(self.loss, self.loss[self.start] + loss_tokens, side="right") - 1
        return min(n, int(reach) - self.start)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, length, self.loss), Piece(self.doc, self.start + length, self.length - length, self.loss)


class Packer:
    """Places pieces into sequences; holds at most ``pool`` waiting pieces."""

    def __init__(self, limits: Limits = Limits(), pool: int = 256):
        self.limits, self.pool = limits, pool
        self._caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._waiting: list[Piece] = []
        self._needs = np.zeros((pool + 1, 3))
        self._reset()

    def _reset(self) -> None:
        self._open: list[Piece] = []
        self._room = self._caps.copy()

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document's tokens; yields the sequences that became full."""
        while piece.length:
            n = piece.longest(self.limits.tokens, self.limits.loss_tokens)
            if n == piece.length < self.limits.tokens:
                break
            whole, piece = piece.cut(n)
            if n == self.limits.tokens:
                yield [whole]
            else:
                yield from self._wait(whole)
        if piece.length:
            yield from self._wait(piece)

    def _wait(self, piece: Piece) -> Iterator[list[Piece]]:
        self._needs[len(self._waiting)] = piece.length, 1, piece.loss_tokens()
        self._waiting.append(piece)
        while len(self._waiting) > self.pool:
            yield from self._place()

    def _take(self, i: int) -> Piece:
        piece, last = self._waiting[i], self._waiting.pop()
        if i < len(self._waiting):
            self._waiting[i] = last
            self._needs[i] = self._needs[len(self._waiting)]
        return piece

    def _place(self) -> Iterator[list[Piece]]:
        """Move one waiting piece, or the front of one, into the open sequence."""
        needs = self._needs[: len(self._waiting)]
        score = needs @ (self._room / self._caps**2)
        fits = (needs <= self._room).all(axis=1)
        if fits.any():
            piece = self._take(int(np.where(fits, score, -1).argmax()))
        else:
            i = int(score.argmax())
            n = self._waiting[i].longest(int(self._room[0]), int(self._room[2]))
            if n <= 0:  # the next token bears loss and no room for loss is left
                yield self._open
                self._reset()
                return
            piece, rest = self._waiting[i].cut(n)
            self._waiting[i] = rest
            self._needs[i] = rest.length, 1, rest.loss_tokens()
        self._open.append(piece)
        self._room -= piece.length, 1, piece.loss_tokens()
        if self._room[0] <= 0:
            yield self._open
            self._reset()
        elif self._room[1] <= 0:
            yield from self._cut_open()

    def finish(self) -> Iterator[list[Piece]]:
        """Place what still waits, then cut the open sequence into power-of-two lengths."""
        while self._waiting:
            yield from self._place()
        yield from self._cut_open()

    def _cut_open(self) -> Iterator[list[Piece]]:
        """Close the open sequence early, as sequences of power-of-two lengths."""
        left, size = list(self._open), 1 << max(0, self.limits.tokens.bit_length() - 1)
        total = sum(p.length for p in left)
        while total:
            while size > total:
                size //= 2
            part, need = [], size
            while need:
                piece = left.pop(0)
                if piece.length > need:
                    piece, rest = piece.cut(need)
                    left.insert(0, rest)
                part.append(piece)
                need -= piece.length
            total -= size
            yield part
        self._reset()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    limits: Limits = Limits(),
    text: str = "text",
    key: str = "doc_id",
    loss_from: str | None = None,
) -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids.

    Every document is its token ids followed by ``end_id``; a null text counts as empty.
    ``loss_from`` may name a column with the number of leading tokens that bear no loss
    (a prompt); without it every token does. Each token lies in exactly one piece.
    ``offset`` is the piece's place in its sequence, from 0 and without gaps. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_ids(tokenizer_path), Packer(limits)
        end = np.uint32(end_id).astype("<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        held: dict[int, list] = {}  # documents with tokens not yet placed: key, ids, tokens left
        sequences, number, out = 0, 0, []

        def emit(sequence: list[Piece]) -> None:
            nonlocal sequences
            offset = 0
            for piece in sequence:
                document = held[piece.doc]
                ids = document[1][4 * piece.start : 4 * (piece.start + piece.length)]
                out.append((document[0], piece.start, piece.length, zlib.crc32(ids), len(document[1]) // 4, first + sequences, offset, piece.loss_tokens(), ids))
                offset += piece.length
                document[2] -= piece.length
                if not document[2]:
                    del held[piece.doc]
            sequences += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names)

        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                prompts = part.column(2).to_pylist() if loss_from else [None] * part.num_rows
                for doc, ids, prompt in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), prompts, strict=True):
                    ids += end
                    n = len(ids) // 4
                    loss = np.maximum(np.arange(n + 1) - prompt, 0) if prompt else None
                    held[number] = [doc, ids, n]
                    for sequence in packer.add(Piece(number, 0, n, loss)):
                        emit(sequence)
                    number += 1
                if out:
                    yield flush()
        for sequence in packer.finish():
            emit(sequence)
        if out:
            yield flush()

    columns = [docs[key].cast("long"), docs[text]] + ([docs[loss_from].cast("long")] if loss_from else [])
    return docs.select(*columns).mapInArrow(pack, PIECE_SCHEMA)
