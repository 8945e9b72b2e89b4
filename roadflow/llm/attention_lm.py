"""Language-model scores of documents by a small causal self-attention model.

The model reads words and predicts the next one in steps: its class from attention over the
tokens before it, first among groups of classes and then within the group, and the word
within its class from how often it occurs in the training documents. Token classes, word
counts and the weights all come from every training document: the weights start from a fit
on a few windows, then go on over each block of documents, and the blocks' changes are
averaged. A token is a word, or the end of a text; the network knows it by its kind. Long texts are scored in overlapping windows: the first half of a
window only gives context, so every token is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.kmeans_tree import _k_means
from roadflow.llm.labelled import fold
from roadflow.llm.storage import written
from roadflow.llm.word_hashes import WordHashes
from roadflow.llm.word_ids import whole_words

_STEP = 16  # tokens scored in each window, after as many that give context
_BEFORE = 64  # kinds of preceding tokens that tell classes apart
_SIDE = 16  # groups of classes, and classes in each
_FREQUENCY = 0.02  # share of word frequencies in a probability, for what context rules out
_KINDS = 1 << 16  # kinds of tokens; each has a vector
_PARTS = 16  # numbers for each token are summed in so many parts
_BLOCK_BYTES = 4_000_000  # text that is coded at once
_UNIT = 1 << 20  # changes are summed as whole numbers of this fraction, in any order alike
_END_WORD = np.uint64(1)  # stands for the end of a text among word hashes


@dataclass
class Model:
    """``group``: class of each token id; the arrays in ``weights`` are the network's."""

    group: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, ids: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log probabilities of the classes ``target`` that follow the second half of each
        row of ``ids``; 0 where a target is negative. Negative ids are padding and are masked."""
        w, (rows, length) = self.weights, ids.shape
        half, width = length // 2, w["q"].shape[0]
        x = w["embed"].take(np.maximum(ids, 0).ravel(), 0).reshape(rows, length, width)
        x += w["place"]
        flat, late = x.reshape(-1, width), np.ascontiguousarray(x[:, half:]).reshape(-1, width)
        q, k, v = ((a @ w[n]).reshape(rows, -1, width) for n, a in zip("qkv", (late, flat, flat), strict=True))
        q *= np.float32(width**-0.5)
        # Keys here and classes below come before queries: numpy adds up whole rows many times
        # faster than the numbers within short ones.
        share = k @ np.ascontiguousarray(q.transpose(0, 2, 1))
        np.clip(share, -60, 60, out=share)  # so that no sum overflows or is 0: each query has a key
        share += np.where(np.arange(length)[:, None] <= np.arange(half, length), np.float32(0), np.float32(-1e9))
        if (ids < 0).any():
            share += np.where(ids < 0, np.float32(-1e9), np.float32(0))[:, :, None]
        np.exp(share, out=share)
        share /= _over_keys(share)
        mixed = (share.transpose(0, 2, 1) @ v).reshape(-1, width)
        hidden = late + mixed @ w["o"]
        # Targets of one group stand together, so that each group's weights are used once.
        wanted = target.ravel()
        order = np.argsort(np.where(wanted < 0, _SIDE, wanted // _SIDE).astype(np.uint8), kind="stable")[: (wanted >= 0).sum()]
        own, (outer, inner) = hidden.take(order, 0), np.divmod(wanted[order], _SIDE)
        ends = np.searchsorted(outer, np.arange(_SIDE + 1))
        first, second = w["outer"].T @ own.T + w["outer_bias"][:, None], np.empty((_SIDE, len(own)), own.dtype)
        for g, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            second[:, a:b] = w["inner"][g].T @ own[a:b].T + w["inner_bias"][g][:, None]
        at, found = np.arange(len(order)), np.zeros(len(wanted), own.dtype)
        for part, chosen in ((first, outer), (second, inner)):
            part -= part.max(0)
            part -= np.log(np.exp(part).sum(0))
            found[order] += part[chosen, at]
        return found.reshape(target.shape), {
            "flat": flat, "late": late, "q": q, "k": k, "v": v, "share": share, "mixed": mixed,
            "own": own, "order": order, "first": first, "second": second, "outer": outer, "inner": inner, "ends": ends,
        }

    def gradients(self, ids: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Of the mean loss, and the tokens whose vectors ``embed`` has gradients for."""
        w, s = self.weights, self.forward(ids, target)[1]
        (rows, length), width, order, own = ids.shape, self.weights["q"].shape[0], s["order"], s["own"]
        half, scale, at = length // 2, np.float32(width**-0.5), np.arange(len(order))
        first, second = np.exp(s["first"]), np.exp(s["second"])
        for part, chosen in ((first, s["outer"]), (second, s["inner"])):
            part[chosen, at] -= 1
            part /= np.float32(max(1, len(order)))
        back, inner, inner_bias = (w["outer"] @ first).T, np.zeros_like(w["inner"]), np.zeros_like(w["inner_bias"])
        for g, (a, b) in enumerate(zip(s["ends"][:-1], s["ends"][1:], strict=True)):
            back[a:b] += (w["inner"][g] @ second[:, a:b]).T
            inner[g], inner_bias[g] = own[a:b].T @ second[:, a:b].T, second[:, a:b].sum(1)
        hidden = np.zeros_like(s["late"])
        hidden[order] = back
        mixed = (hidden @ w["o"].T).reshape(rows, half, width)
        share = s["v"] @ np.ascontiguousarray(mixed.transpose(0, 2, 1))
        share -= _over_keys(share * s["share"])
        share *= s["share"]
        q, k, v = ((a @ b).reshape(-1, width) for a, b in ((share.transpose(0, 2, 1), s["k"]), (share, s["q"]), (s["share"], mixed)))
        q *= scale
        x = (k @ w["k"].T + v @ w["v"].T).reshape(rows, length, width)
        x[:, half:] += (hidden + q @ w["q"].T).reshape(rows, half, width)
        tokens = ids.ravel()
        real = np.flatnonzero(tokens >= 0)
        by_token = real[np.argsort(tokens[real].astype(np.uint16 if len(self.group) <= 1 << 16 else np.int64), kind="stable")]
        starts = np.flatnonzero(np.diff(tokens[by_token], prepend=-1))
        return tokens[by_token[starts]], {
            "embed": _sums_of_runs(x.reshape(-1, width), by_token, starts), "place": x.sum(0),
            "q": s["late"].T @ q, "k": s["flat"].T @ k, "v": s["flat"].T @ v, "o": s["mixed"].T @ hidden,
            "outer": own.T @ first.T, "outer_bias": first.sum(1), "inner": inner, "inner_bias": inner_bias,
        }


def _over_keys(share: np.ndarray) -> np.ndarray:
    """The sum of what every query has for all keys, whose number is a power of two."""
    while half := share.shape[1] // 2:
        share = share[:, :half] + share[:, half:]
    return share


def _sums_of_runs(rows: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``rows`` in ``order`` from each start to the next; most runs have one row."""
    sums, length = rows.take(order[starts], 0), np.diff(starts, append=len(order))
    if len(more := np.flatnonzero(length > 1)):
        inside = np.repeat(length > 1, length)
        ends = np.cumsum(length[more])
        sums[more] = np.add.reduceat(rows.take(order[inside], 0), ends - length[more], axis=0)
    return sums


def windows(ids: np.ndarray, step: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``2 * step`` ids, and the ids that follow each of their second halves. The
    text starts with its own end token (the last id) as context; padding is -1."""
    rows = -(-len(ids) // step)
    before = np.concatenate([np.full(step, -1), ids[-1:], ids[:-1], np.full(rows * step - len(ids), -1)])
    after = np.concatenate([ids, np.full(rows * step - len(ids), -1)]).reshape(rows, step)
    halves = before.reshape(rows + 1, step)
    return np.concatenate([halves[:-1], halves[1:]], axis=1), after


def all_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``windows`` of all texts, one after the other."""
    rows = [windows(t) for t in texts] or [(np.zeros((0, 2 * _STEP), np.int64), np.zeros((0, _STEP), np.int64))]
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])


def pairs(texts: list[np.ndarray]) -> np.ndarray:
    """A number for each token and the kind of the one before it; a text's first token
    follows its end."""
    ids, last = np.concatenate(texts), np.concatenate([np.append(t[-1:], t[:-1]) for t in texts])
    return ids * _BEFORE + last * 40503 % 65536 * _BEFORE // 65536


def token_classes(before: np.ndarray, seed: int = 7) -> np.ndarray:
    """Classes of tokens; ``before`` has a row for each with the number of each of ``pairs``.

    The most frequent tokens are classes of their own; others are grouped by the tokens that
    stand before them. Tokens that never occur share a class. Classes are numbered so that
    each ``_SIDE`` in a row are alike.
    """
    classes, times = _SIDE * _SIDE, before.sum(1)
    single = classes // 2
    known = np.flatnonzero(times)
    known = known[np.argsort(-times[known], kind="stable")]
    group = np.full(len(times), classes - 1)
    group[known[:single]] = np.arange(len(known[:single]))
    if len(rest := known[single:]):
        profile = np.sqrt(before[rest] / times[rest, None])
        group[rest] = single + _k_means(profile, min(single - 1, len(rest)), np.random.default_rng(seed))
    total = np.stack([np.bincount(group, b, classes) for b in before.T], axis=1)
    profile, sets = np.sqrt(total / np.maximum(1, total.sum(1, keepdims=True))), [np.arange(classes)]
    while len(sets) < _SIDE:  # halve every set across its widest direction
        halves = []
        for own in sets:
            apart = profile[own] - profile[own].mean(0)
            order = own[np.argsort(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], kind="stable")]
            halves += np.split(order, 2)
        sets = halves
    number = np.empty(classes, np.int64)
    number[np.concatenate(sets)] = np.arange(classes)
    return number[group]


class Adam:
    """Steps down the gradients of a model, with a mean and a spread for each weight. Vectors
    of tokens that a step does not meet stay as they are."""

    def __init__(self, model: Model):
        self.model, self.step = model, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def learn(self, before: np.ndarray, after: np.ndarray, rate: float) -> None:
        self.step += 1
        tokens, gradients = self.model.gradients(before, np.where(after >= 0, self.model.group[after], -1))
        for name, g in gradients.items():
            held = (self.first[name], self.second[name], self.model.weights[name])
            first, second, weights = (x.take(tokens, 0) for x in held) if name == "embed" else held
            first += np.float32(0.1) * (g - first)
            second += np.float32(0.01) * (g * g - second)
            change = first / (np.sqrt(second) * np.float32((1 - 0.99**self.step) ** -0.5) + np.float32(1e-8))
            weights -= np.float32(rate / (1 - 0.9**self.step)) * change
            if name == "embed":
                row = np.dtype((np.void, weights.itemsize * weights.shape[1]))  # whole rows are copied faster than their numbers
                for x, new in zip(held, (first, second, weights), strict=True):
                    x.view(row)[tokens] = new.view(row)


def fit(before: np.ndarray, after: np.ndarray, group: np.ndarray, width: int = 16, steps: int = 1000, batch: int = 256, rate: float = 0.01, seed: int = 7, often: np.ndarray | None = None) -> Model:
    """Fit by Adam on ``windows`` of training texts; without any the weights are random. ``often``
    tells how frequent each class is; the fit starts from that."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (len(group), width), "place": (2 * _STEP, width), "outer": (width, _SIDE), "inner": (_SIDE, width, _SIDE)} | {n: (width, width) for n in "qkvo"}
    weights = {name: rng.normal(0, width**-0.5 if name != "place" else 0.02, shape).astype(np.float32) for name, shape in shapes.items()}
    classes = np.ones((_SIDE, _SIDE)) if often is None else often.reshape(_SIDE, _SIDE)
    biases = {"outer_bias": np.log(classes.sum(1) / classes.sum()), "inner_bias": np.log(classes / classes.sum(1, keepdims=True))}
    model = Model(group, weights | {n: b.astype(np.float32) for n, b in biases.items()})
    adam = Adam(model)
    for step in range(1, steps + 1 if len(before) else 1):
        own = rng.integers(0, len(before), batch)
        adam.learn(before[own], after[own], rate * (1 - step / (steps + 1)))
    return model


def fit_on_all(start: Model, coded: DataFrame, batch: int = 256, rate: float = 0.003) -> Model:
    """``start`` after one pass over the training texts of all ``coded`` blocks.

    Each block is learnt from on its own, so results do not depend on how blocks are dealt to
    tasks. A token's vector changes by the blocks' mean change, weighted by how often each
    has the token, and other weights by the number of windows.
    """
    shared, others = coded.sparkSession.sparkContext.broadcast(start), [n for n in start.weights if n != "embed"]

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = shared.value
        vectors, rest = np.zeros((len(first.group), first.weights["q"].shape[0] + 1), np.int64), 0
        for block, table, places, kinds in _tables(batches):
            texts, rng = _chosen(_texts(table, places, kinds), table.column("learn").to_numpy()), np.random.default_rng(block)
            if not texts:
                continue
            model = Model(first.group, {k: v.copy() for k, v in first.weights.items()})
            adam, (before, after) = Adam(model), all_windows(texts)
            for own in np.array_split(rng.permutation(len(before)), -(-len(before) // batch)):
                adam.learn(before[own], after[own], rate)
            times = np.bincount(np.concatenate(texts), minlength=len(vectors))
            change = {k: (v - first.weights[k]).astype(float) for k, v in model.weights.items()}
            vectors += np.rint(np.column_stack([change["embed"] * _UNIT, np.ones(len(times))]) * times[:, None]).astype(np.int64)
            rest += np.rint(np.append(np.concatenate([change[n].ravel() for n in others]) * _UNIT, 1) * len(before)).astype(np.int64)
        if np.ndim(rest):
            yield _parts([*np.array_split(vectors, _PARTS), rest])

    sums = _sums(coded.mapInArrow(learn, "part bigint, payload binary"))
    if not sums:
        return start
    vectors = np.concatenate([sums[i] for i in range(_PARTS)]).reshape(len(start.group), -1)
    weights = {"embed": start.weights["embed"] + vectors[:, :-1] / _UNIT / np.maximum(1, vectors[:, -1:])}
    rest = np.split(sums[_PARTS][:-1] / _UNIT / sums[_PARTS][-1], np.cumsum([start.weights[n].size for n in others])[:-1])
    weights |= {n: start.weights[n] + x.reshape(start.weights[n].shape) for n, x in zip(others, rest, strict=True)}
    return Model(start.group, {n: weights[n].astype(np.float32) for n in start.weights})


def _parts(numbers: list[np.ndarray]) -> pa.RecordBatch:
    return _batch({"part": np.arange(len(numbers))}, payload=[_packed(x.ravel()) for x in numbers])


def _sums(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sums of what tasks return by ``_parts``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for found in batches:
            for part, raw in zip(found.column(0).to_pylist(), found.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + _unpacked(raw)
        if sums:
            yield _batch({"part": np.array(list(sums))}, payload=[_packed(x) for x in sums.values()])

    return {r.part: _unpacked(r.payload) for r in parts.repartition(_PARTS, "part").mapInArrow(add, "part bigint, payload binary").collect()}


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows whose texts make up about ``_BLOCK_BYTES``, with a number of their own."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        start = 0
        for at, length in enumerate(pc.binary_length(batch.column(0)).to_pylist()):
            if size and size + length > _BLOCK_BYTES:
                yield block, pa.Table.from_batches([*held, batch.slice(start, at - start)])
                block, held, size, start = block + 1, [], 0, at
            size += length
        held.append(batch.slice(start))
    if sum(map(len, held)):
        yield block, pa.Table.from_batches(held)


class WordKinds:
    """Numbers words so that the last bits tell a word's kind.

    The end of a text and the first whole words of a tokenizer's vocabulary, which are the
    most frequent ones, are kinds of their own. All other words are dealt to the remaining
    kinds by their hash.
    """

    def __init__(self, tokenizer_path: str):
        known = WordHashes().of(b" ".join(whole_words(tokenizer_path)[: _KINDS // 2]))
        self._own = np.unique(np.append(known, _END_WORD))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        own, last = self._own, np.uint64(_KINDS - 1)
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        shared = len(own) + (hashes & last).astype(np.int64) * (_KINDS - len(own)) // _KINDS
        return (hashes & ~last) | np.where(own[at] == hashes, at, shared).astype(np.uint64)


def score_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
    folds: int = 7, held_out: int = 2, first_blocks: int = 64,
) -> DataFrame:
    """Log10 probabilities of every whole text, from what other documents teach.

    Columns: ``key``, ``held_out`` (its fold takes no part in learning), ``n_tokens`` (words
    and one end), ``n_known`` (those that training documents have), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the attention model's). All
    training texts teach the network; its first weights come from a few windows of at most
    ``first_blocks`` blocks of documents. Words that no training document has are one
    outcome in ``base_score``, and one in each class of the model.
    A null text is empty: only its end is scored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), docs[key].cast("long").alias("key"), (fold(key, folds) != held_out).alias("learn"))
    numbers = spark.sparkContext.broadcast(WordKinds(tokenizer_path))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each block the word counts (kind 0) and the coded texts with some windows of them
        (2); of all blocks together the counts of ``pairs`` (1)."""
        hashes, before = WordHashes(), np.zeros(_KINDS * _BEFORE, np.int64)
        for block, table in _blocks(batches):
            learn = table.column("learn").to_numpy()
            words = [np.append(hashes.of(t.encode().lower()), _END_WORD) for t in table.column("text").to_pylist()]
            lengths = np.array(list(map(len, words)))
            names, at, often = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            order, place = np.argsort(-often, kind="stable"), np.empty(len(names), np.int64)
            place[order] = np.arange(len(names))  # frequent words have small numbers, which take less room
            names, at = numbers.value.number(names[order]), place[at]
            times = np.bincount(at, np.repeat(learn, lengths), len(names))
            yield _batch({"kind": np.zeros(len(names)), "value": names.view(np.int64), "times": times, "block": np.full(len(names), block), "place": np.arange(len(names))}, docs=None, places=None, kinds=None, some=None)
            coded = pa.table({"key": table.column("key"), "learn": learn, "length": lengths})
            kinds, places, some = _packed(names & np.uint64(_KINDS - 1)), _packed(at), b""
            if taught := _chosen(_texts(coded, places, kinds), learn):
                before += np.bincount(pairs(taught), minlength=len(before))
                rng = np.random.default_rng(block)
                first, after = all_windows([taught[i] for i in rng.permutation(len(taught))[:256]])
                own = rng.permutation(len(first))[:1024]
                some = np.column_stack([first[own], after[own]]).astype("<i4").tobytes()
            yield _batch({"kind": [2], "value": [0], "times": [0], "block": [block], "place": [0]}, docs=[_table_bytes(coded)], places=[places], kinds=[kinds], some=[some])
        if before.any():
            parts = [_packed(x) for x in np.split(before, _PARTS)]
            none = np.zeros(_PARTS)
            yield _batch({"kind": none + 1, "value": none, "times": none, "block": none, "place": np.arange(_PARTS)}, docs=None, places=parts, kinds=None, some=None)

    counts = written(rows.mapInArrow(code, "kind bigint, value bigint, times bigint, block bigint, place bigint, docs binary, places binary, kinds binary, some binary"), "word-counts")
    same = Window.partitionBy("value")
    listed = written(
        counts.where("kind = 0").select("block", "place", F.sum("times").over(same).alias("total"), F.when(F.min("block").over(same) == F.col("block"), F.col("value").bitwiseAND(_KINDS - 1).cast("int")).alias("new"))
        .where("total > 0").groupBy("block")
        .agg(F.collect_list(F.struct(F.col("place").cast("int").alias("place"), "total")).alias("known"), F.collect_list("new").alias("new"))
        .select("block", F.col("known.place").alias("places"), F.col("known.total").alias("totals"), "new"),
        "word-totals",
    )
    sums = _sums(counts.where("kind = 1").select(F.col("place").alias("part"), F.col("places").alias("payload")))
    before = np.concatenate([sums[i] for i in range(_PARTS)]) if sums else np.zeros(_KINDS * _BEFORE, np.int64)
    before = before.reshape(-1, _BEFORE)
    found = listed.select(F.explode("new").alias("kind")).groupBy("kind").agg(F.count("*").alias("words")).toArrow()  # at most _KINDS rows
    tokens, distinct = before.sum(1), np.zeros(_KINDS, np.int64)
    distinct[found["kind"].to_numpy()] = found["words"].to_numpy()
    trained, size = int(tokens.sum()), int(tokens.sum() + distinct.sum() + 1)
    coded = counts.where("kind = 2")
    some = coded.select("some", F.xxhash64("block").alias("order")).orderBy("order").limit(first_blocks).collect()
    some = np.frombuffer(b"".join(r.some for r in some), "<i4").reshape(-1, 3 * _STEP).astype(np.int64)
    group = token_classes(before.astype(np.float32))
    often = 1 + np.bincount(group, tokens + distinct, _SIDE * _SIDE)
    steps = min(1000, 1 + len(some) // 25)  # about ten times over each window: more would learn a small corpus by heart
    model = fit_on_all(fit(some[:, : 2 * _STEP], some[:, 2 * _STEP :], group, steps=steps, often=often), coded.select("block", "docs", "places", "kinds"))
    # A word's probability within its class is its base probability over that of the class.
    within = (size / often)[group]
    shared = spark.sparkContext.broadcast((model, within))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table, places, kinds in _tables(batches):
            yield _batch({"block": [block]}, gains=[_gains(*shared.value, _texts(table, places, kinds)).tobytes()])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, coded, gains, places, totals in _tables(batches):
            words = _texts(table, coded)
            times = np.zeros(1 + max(int(w.max()) for w in words), np.int64)
            if places is not None:
                times[places.values.to_numpy()] = totals.values.to_numpy()
            n, share = len(words), np.log10((times + 1) / size)
            base = np.array([float(share[w].sum()) for w in words])
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("key").combine_chunks(), pc.invert(table.column("learn").combine_chunks()), pa.array(list(map(len, words)), pa.int64()),
                    pa.array([int((times[w] > 0).sum()) for w in words], pa.int64()), pa.array([trained] * n, pa.int64()),
                    pa.array(base), pa.array(base + np.frombuffer(gains.as_py())),
                ],
                ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    scored = coded.select("block", "docs", "places", "kinds").mapInArrow(score, "block bigint, gains binary")
    known = coded.select("block", "docs", F.col("places").alias("coded")).join(scored, "block").join(listed.drop("new"), "block", "left").select("block", "docs", "coded", "gains", "places", "totals")
    schema = "key bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return known.mapInArrow(finish, schema).withColumnRenamed("key", key)


def _gains(model: Model, within: np.ndarray, texts: list[np.ndarray], most: int = 256) -> np.ndarray:
    """By how much the model's log10 probability of each text is above that of its words'
    frequencies; many windows at a time."""
    owner, (before, after) = np.repeat(np.arange(len(texts)), [-(-len(t) // _STEP) for t in texts]), all_windows(texts)
    total = np.zeros(len(texts))
    for at in range(0, len(before), most):
        ids = after[at : at + most]
        chosen = model.forward(before[at : at + most], np.where(ids >= 0, model.group[ids], -1))[0]
        times = _FREQUENCY + (1 - _FREQUENCY) * np.exp(chosen) * within[ids]
        total += np.bincount(owner[at : at + most], (np.log10(times) * (ids >= 0)).sum(1), len(texts))
    return total


def _texts(table: pa.Table, places: pa.Scalar | bytes, kinds: pa.Scalar | bytes | None = None) -> list[np.ndarray]:
    """The numbers that the words of each text have in their block, or the words' kinds."""
    words = _unpacked(places)
    return np.split(words if kinds is None else _unpacked(kinds)[words], np.cumsum(table.column("length").to_numpy())[:-1])


def _chosen(texts: list[np.ndarray], which: np.ndarray) -> list[np.ndarray]:
    return [t for t, own in zip(texts, which, strict=True) if own]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: the last bytes of all stand together, then those before
    them, which are much alike."""
    raw = np.ascontiguousarray(numbers.astype("<i8", copy=False)).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar | bytes) -> np.ndarray:
    raw = packed if isinstance(packed, (bytes, bytearray)) else packed.as_py()
    numbers = pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(numbers, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """A block's number, its packed table and what else its row has."""
    for batch in batches:
        for i in range(batch.num_rows):
            more = [c[i] if c[i].is_valid else None for c in batch.columns[2:]]
            yield batch.column(0)[i].as_py(), pa.ipc.open_stream(batch.column(1)[i].as_py()).read_all(), *more


def _batch(numbers: dict[str, np.ndarray | list[int]], **raw: list[bytes] | None) -> pa.RecordBatch:
    arrays = [pa.array(np.asarray(c).astype(np.int64)) for c in numbers.values()]
    arrays += [pa.array(x or [None] * len(arrays[0]), pa.binary()) for x in raw.values()]
    return pa.RecordBatch.from_arrays(arrays, [*numbers, *raw])
