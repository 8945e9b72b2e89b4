"""Resampling, conversation repair and paragraph sketches against plain computations."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from roadflow.llm import conversation_repair, paragraph_sketches, radix_sort, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text: str | None) -> tuple[int, list[int]]:
    own = WORD.findall((text or "").translate(LOWER))
    return len(own), [zlib.crc32(" ".join(own[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def words(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(["Road", "car", "ünder", "7", "x-y", "É", "w" * 80, "bus"], k=count))


def test_resampling_equals_its_formula(spark):
    texts = [None, "", "one", "a b", *(words(i % 90, 5 + i) for i in range(200)), words(1, 50_000)]
    target = [None, "", words(3, 40), "bus bus bus"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)] + [(7, "same id", 0, 0), (None, "no id", 0, 0)], "doc_id bigint, text string, rank int, row int").repartition(5)
    found = {r.doc_id: r for r in resampling.resample(docs.where("text is null or text not in ('same id', 'no id')"), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    corpus, wanted = [runs(t) for t in texts], [runs(t) for t in target]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, rows in ((s, corpus), (t, wanted)):
        for _, own in rows:
            for bucket in own:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t, strict=True)]
    score = {}
    for i, (_, own) in enumerate(corpus):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        score[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(own), weight, score[i])
    order = sorted((i for i, (n, _) in enumerate(corpus) if n >= 20), key=lambda i: (-score[i], i))
    drawn = order[: 5 * len(order) // 100]
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}
    assert resampling.resample(docs, docs.limit(0)).count() == len(texts) + 2
    assert resampling.resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("spread", [1, 3, 1 << 62])
def test_radix_ranks_equal_a_sort(spark, monkeypatch, spread):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 64)  # several blocks, also for few rows
    rng = random.Random(spread)
    rows = [(i, rng.randint(-spread, spread), rng.randint(-5, 70_000)) for i in range(1000)]
    ranked = radix_sort.ranks(spark.createDataFrame(rows, "row bigint, a bigint, b bigint").repartition(7), "row", ["a", "b"]).collect()
    key = {r[0]: r[1:] for r in rows}
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert [key[r["row"]] for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(r[1:] for r in rows)


def plain_repair(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost and first audit over all edits, row by row; ``rows``: initial and fault."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    def best(found: dict, state: int | None, value: tuple[int, str]) -> None:
        if state is not None and value < found.get(state, (1 << 30, "")):
            found[state] = value

    def inserted(found: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit) in list(found.items()):
                for role in "ua":
                    best(found, after.get((state, role)), (cost + 5, audit + "I"))
        return found

    now = inserted({0: (0, "")})
    for role, fault in rows:
        new: dict = {}
        for state, (cost, audit) in now.items():
            best(new, state, (cost + 2, audit + "D"))
            if fault not in (1, 2):
                cost += 5 * (fault == 3)
                best(new, after.get((state, role)), (cost, audit + "K"))
                for other in "ua":
                    best(new, after.get((state, other)), (cost + 1, audit + "R"))
        now = inserted(new)
    return min(now[state] for state in (0, 3) if state in now)


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        rows = [(rng.choice("suao"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 7)) for _ in range(rng.randint(1, 5))]
        assert conversation_repair.cheapest_edits(["suao".index(r) * 4 + f for r, f in rows]) == plain_repair(rows)
    cost, audit = conversation_repair.cheapest_edits([4] * 100_001)  # user rows only
    assert cost == 50_000 + 2 and len(audit) == 100_001


# Made-up chat turns for the test.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut off"), (2, 4, "user", "Two."), (2, 5, "assistant", " \t"),
    (3, None, None, None), (3, None, "tool", "Result."), (3, 9, "user", "Thanks!"),
    (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
]


def test_conversations_are_repaired(spark):
    turns = spark.createDataFrame([(*c, "x") for c in CHATS], "conv_id bigint, turn bigint, role string, text string, at string").repartition(4)
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id bigint")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, every).collect()}
    assert len(found) == 5

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi."))
    assert found[2][1:6] == (2, 1, 1, 1, 1)
    assert (found[2].cost, found[2].audit) == plain_repair([("u", 0), ("u", 2), ("a", 3), ("u", 0), ("a", 1)])
    assert (found[3].gaps, found[3].blank, found[3].audit) == (0, 1, plain_repair([("o", 1), ("o", 0), ("u", 0)])[1])
    assert found[None].repaired_sha256 == sha("user:No id.\nassistant:None.")
    assert found[4][1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0
    rows = conversation_repair.in_order(turns)
    repaired = conversation_repair.repaired_rows(rows, conversation_repair.repair_plans(rows)).where("conv_id = 1").orderBy("position").collect()
    assert [r.role for r in repaired] == ["system", "user", "assistant"]


def test_sketches_recover_what_differs(spark):
    def text(seed: int, sentences: int) -> str:
        return " ".join(f"Sentence {random.Random(seed + i).random()}." for i in range(sentences)).replace(". ", ".\n", 2)

    long = text(0, 3000)
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("...", "..."), (long, long), (long, text(0, 2990)), (long, text(9000, 2000)), (text(0, 40), text(5, 40)), ("x" * 5000, "x" * 4900 + "y"), ("Same. Same. Same.", "Same.")]
    docs = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "doc_id int, a string, b string, cells string")
    found = paragraph_sketches.with_likeness(paragraph_sketches.with_fingerprint(paragraph_sketches.with_fingerprint(docs, "a", "fa"), "b", "fb"), "fa", "fb", "near")
    union, shared = F.size(F.array_union("_fa", "_fb")), F.size(F.array_intersect("_fa", "_fb"))
    for r in found.select("*", F.when(union == 0, 1.0).otherwise(shared / union).alias("true")).collect():
        assert r.near == pytest.approx(r.true) and (r.fa == r.fb or (r.a or "") != (r.b or "")) and len(r.fa) < 600
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
    assert found.limit(0).count() == 0
