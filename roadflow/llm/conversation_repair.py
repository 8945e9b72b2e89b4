"""Repairs the order of roles in conversations by the cheapest edits.

Each row of a conversation becomes one symbol: the initial of its role and its first fault.
Equal consecutive symbols form a run. A symbol's effect on the roles so far is a min-plus
transition between four states; a run advances by its cached binary powers, so that finding
the lowest cost takes time in the number of runs, not of rows. The edits are then unrolled,
the first in the alphabet wherever several are cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import written

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added for a truncated row that is not deleted.
TRUNCATED = 5
BLANK, SEEN, CUT = 1, 2, 3
_ROLES = "sua"
_SPACE = " \t\n\x0b\x0c\r"
#: States: nothing yet, after a system row, after a user row, after an assistant row.
_STATES, _FINAL, _NEVER = range(4), (0, 3), 1 << 60
_BLOCK_BITS = 16

Vector = tuple[int, int, int, int]


def next_state(state: int, role: str) -> int | None:
    """The state after a row of this role, None where it may not follow."""
    if role == "s":
        return 1 if state == 0 else None
    return 2 if role == "u" and state != 2 else 3 if role == "a" and state == 2 else None


def edits(symbol: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a row: initial, cost, state after it, rows used up. In alphabetical order."""
    role, fault = divmod(symbol, 4)
    extra, wanted = TRUNCATED * (fault == CUT), "a" if state == 2 else "u"
    after = next_state(state, wanted)
    found = [("D", DELETE, state, 1), ("I", INSERT, after, 0)]
    if fault not in (BLANK, SEEN):
        if role < 3 and (kept := next_state(state, _ROLES[role])) is not None:
            found.append(("K", KEEP + extra, kept, 1))
        found.append(("R", REROLE + extra, after, 1))
    return found


def _times(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(_NEVER, *(a[i][k] + b[k][j] for k in _STATES)) for j in _STATES) for i in _STATES)


def _apply(a: tuple[Vector, ...], end: Vector) -> Vector:
    return tuple(min(_NEVER, *(a[i][k] + end[k] for k in _STATES)) for i in _STATES)


#: Rows that may be inserted in one place: up to three change any state into any other.
_INSERTS = tuple(tuple(0 if i == j else INSERT if next_state(i, "a" if i == 2 else "u") == j else _NEVER for j in _STATES) for i in _STATES)
_INSERTS = _times(_times(_INSERTS, _INSERTS), _INSERTS)


@lru_cache(None)
def power(symbol: int, exponent: int) -> tuple[Vector, ...]:
    """The transition of 2 to the ``exponent`` rows with this symbol, inserts before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    step = [[_NEVER] * 4 for _ in _STATES]
    for state in _STATES:
        for _, cost, after, used in edits(symbol, state):
            if used:
                step[state][after] = min(step[state][after], cost)
    return _times(_INSERTS, tuple(map(tuple, step)))


def _advance(symbol: int, length: int, end: Vector) -> Vector:
    """Cheapest costs from before a run, given those from after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            end = _apply(power(symbol, exponent), end)
    return end


def _unroll(symbol: int, length: int, end: Vector, state: int) -> tuple[str, int]:
    """A run's edits, given the costs from after it and the state before it, and the state
    after it. Runs are halved, and equal halves unrolled only once."""
    least = min(end)
    end = tuple(min(_NEVER, cost - least) for cost in end)
    return (_unroll_short if length <= 4096 else _unroll_halves)(symbol, length, end, state)


def _unroll_halves(symbol: int, length: int, end: Vector, state: int) -> tuple[str, int]:
    late = 1 << (length - 1).bit_length() - 1
    first, state = _unroll(symbol, length - late, _advance(symbol, late, end), state)
    second, state = _unroll(symbol, late, end, state)
    return first + second, state


@lru_cache(1 << 14)
def _unroll_short(symbol: int, length: int, end: Vector, state: int) -> tuple[str, int]:
    if length > 1:
        return _unroll_halves(symbol, length, end, state)
    audit, start = "", _apply(power(symbol, 0), end)
    while True:
        for name, cost, after, used in edits(symbol, state):
            if cost + (end if used else start)[after] == start[state]:
                audit, state = audit + name, after
                break
        if used:
            return audit, state


def cheapest_edits(symbols: Iterable[int]) -> tuple[int, str]:
    """Cost and initials of the edits that give the roles ``(s?(ua)+)?``."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    ends = [_apply(_INSERTS, tuple(0 if s in _FINAL else _NEVER for s in _STATES))]
    for symbol, length in reversed(runs):
        ends.append(_advance(symbol, length, ends[-1]))
    state, audit = 0, []
    for (symbol, length), end in zip(runs, reversed(ends[:-1]), strict=True):
        found, state = _unroll(symbol, length, end, state)
        audit.append(found)
    while state not in _FINAL:
        state = next_state(state, "a" if state == 2 else "u")
        audit.append("I")
    return ends[-1][0], "".join(audit)


def count_faults(symbols: Iterable[int]) -> tuple[int, int, int, int]:
    """Blank, repeated and truncated rows, and neighbours whose roles do not follow each other."""
    faults, illegal, before = [0] * 4, 0, None
    for symbol, same in groupby(symbols):
        length, (role, fault) = sum(1 for _ in same), divmod(symbol, 4)
        faults[fault] += length
        illegal += length - 1 + (before is not None and (before, role) not in ((0, 1), (1, 2), (2, 1)))
        before = role
    return faults[BLANK], faults[SEEN], faults[CUT], illegal


def _initial(role: Column) -> Column:
    return F.coalesce(F.nullif(F.instr(F.lit(_ROLES), F.left(role, F.lit(1))) * (F.length(role) > 0).cast("int"), F.lit(0)), F.lit(4)) - 1


def in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with their place ``at`` among all, by conversation, turn (nulls first), role
    and text. Rows are dealt out by ranges, so a long conversation spreads over tasks."""
    keys = [*(F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")), F.sha2("text", 256)]
    known = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return written(known.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "conversation-rows")


def repair_plans(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``
    and ``audit`` for each conversation in ``rows``, which come from ``in_order``.

    A task holds one byte for each row of a conversation, which is also the size of its audit.
    """
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    digest = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("conv_id", digest.alias("digest")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(last == "", BLANK).when(F.col("first").isNull(), SEEN).when(~last.isin(*".!?"), CUT).otherwise(0)
    symbols = rows.join(first, "at", "left").select("conv_id", "turn", "at", F.chr(F.lit(65) + 4 * _initial(F.col("role")) + fault).alias("symbol"))

    def joined(order: str, part: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda x: x[part]), "").alias("symbol")

    blocks = symbols.groupBy("conv_id", F.shiftright("at", _BLOCK_BITS).alias("block")).agg(joined("at", "symbol"))
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        for batch in batches:
            found = []
            for text in batch.column(2).to_pylist():
                own = [b - 65 for b in text.encode()] if len(text) < 1000 else bytes(b - 65 for b in text.encode())
                found.append((*count_faults(own), *cheapest_edits(own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, zip(*found, strict=True))], ["conv_id", "gaps", *names])

    whole = blocks.groupBy("conv_id").agg(joined("block", "symbol"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return turns.join(whole, turns.conv_id.eqNullSafe(whole.conv_id)).select(turns.conv_id, "gaps", "symbol").mapInArrow(plan, schema)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str]]:
    """Conversation, role and text of each row after its edits. A conversation's audit comes
    first, then its rows in order. Each audit is announced by a row with the role None."""
    names, state, left, audit, conv = {"u": "user", "a": "assistant"}, 0, 0, "", None

    def inserted() -> Iterator[tuple[object, str, str]]:
        nonlocal state, left
        while left < len(audit) and audit[left] == "I":
            wanted = "a" if state == 2 else "u"
            state, left = next_state(state, wanted), left + 1
            yield conv, names[wanted], ""

    for batch in batches:
        for key, edits_, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits_ is not None:
                conv, audit, state, left = key, edits_, 0, 0
                yield conv, None, ""
            else:
                edit, left = audit[left], left + 1
                if edit != "D":
                    wanted = role[:1] if edit == "K" else "a" if state == 2 else "u"
                    state = next_state(state, wanted)
                    yield conv, role if edit == "K" else names[wanted], text
            yield from inserted()


def _with_audits(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit followed by its rows, in one task, which reads them one
    after the other and holds none."""
    heads = plans.select("conv_id", F.lit(-1).cast("bigint").alias("at"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    both = heads.unionByName(rows.select("conv_id", "at", F.lit(None).cast("string").alias("audit"), "role", "text"))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "audit", "role", "text")


def repaired_rows(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of the repaired conversations."""

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position = [], 0
        for conv, role, text in _repaired(batches):
            position = 0 if role is None else position + 1
            if role is not None:
                out.append((conv, position, role, text))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["conv_id", "position", "role", "text"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["conv_id", "position", "role", "text"])

    return _with_audits(rows, plans).mapInArrow(repair, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position bigint, role string, text string")


def repaired_digests(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its repaired rows as ``role:text``, joined by line breaks."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, state, empty = [], [], None, True
        for conv, role, text in _repaired(batches):
            if role is None:
                if state is not None:
                    found.append(state.hexdigest())
                keys.append(conv)
                state, empty = hashlib.sha256(), True
                if len(found) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys[:-1]), pa.array(found)], ["conv_id", "sha256"])
                    keys, found = keys[-1:], []
            else:
                state.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([*found, state.hexdigest()])], ["conv_id", "sha256"])

    return _with_audits(rows, plans).mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired text's digest for each conversation of ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Rows are taken by turn, nulls first, then role and text. A null role or text counts as
    one space, so such a row gets a role or goes. A row is blank if it holds only white
    space, else a duplicate if role and text occurred before, else truncated if it does not
    end in ``.``, ``!`` or ``?``. Blank and repeated rows are deleted; others are kept, given
    the role user or assistant, or deleted, and empty rows of these roles are inserted,
    whatever costs least. Conversations in ``conversations`` without rows get zeros, an empty
    audit and the digest of an empty text. Null ids form one conversation.
    """
    rows = in_order(turns)
    plans = written(repair_plans(rows), "conversation-plans")
    digests = repaired_digests(rows, plans).withColumnRenamed("conv_id", "_id")
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    if conversations is not None:
        wanted = conversations.select(F.col("conv_id").alias("_id")).distinct()
        found = wanted.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("conv_id").withColumnRenamed("_id", "conv_id")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
