"""Each operator on small made-up rows against a plain computation of the same result."""

import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadflow.llm import attention_lm, block_names, factorization, kmeans_tree, nb_svm, packing, page_templates, pair_tree_bpe, repeated_phrases, signature_trees
from roadflow.llm.word_hashes import WordHashes
from roadflow.sources.tables import path_exists

COLUMNS = "doc_id bigint, text string, block string, slot int"  # the last two clash with names used inside


def words(seed: int, count: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = words(1, 300)
    changed = long.replace("w1", "v1", 2)
    passage = words(2, 70)
    return [
        None, "", "a", "a", "  ", long, long, changed, long + " end", passage, f"{words(3, 40)} {passage} {words(4, 9)}",
        f"{passage}\n{words(5, 200)}", "x " * 400, "Ünïcode 漢字 😀 <|endoftext|> it's  two\n\n spaces ", words(6, 30000),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", i) for i, t in enumerate(texts)], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_exact_duplicates(docs, empty, texts):
    plain = [t or "" for t in texts]
    found = {r.doc_id: r for r in block_names.exact_duplicates(docs).collect()}
    for i, t in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == t]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    assert block_names.exact_duplicates(empty).count() == 0


def test_packing_places_every_token_once(docs, empty, texts):
    path, reference = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).toPandas()
    for i, t in enumerate(texts):
        ids = np.array([*reference.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(pieces[pieces.doc_id == i].sort_values("start").ids) == ids
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 4096 and own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_respects_all_limits():
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=60)
    packer, rng, placed = packing.Packer(limits, pool=8), np.random.default_rng(1), 0
    sizes = rng.integers(1, 250, 200)
    done = []
    for i, n in enumerate(sizes.tolist()):
        done += packer.add(packing.Piece(i, 0, n, np.maximum(np.arange(n + 1) - n // 2, 0)))
    for sequence in [*done, *packer.finish()]:
        assert sum(p.length for p in sequence) <= 100 and len(sequence) <= 3 and sum(p.loss_tokens() for p in sequence) <= 60
        placed += sum(p.length for p in sequence)
    assert placed == sizes.sum()


def test_subword_ids_equal_the_tokenizers_library(docs, empty, texts):
    path, reference = tokenizer("byte_bpe_50k.json")
    found = {r.doc_id: r for r in pair_tree_bpe.round_trip_digests(docs, path).collect()}
    for i, t in enumerate(texts):
        ids = reference.encode(t or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert pair_tree_bpe.round_trip_digests(empty, path).count() == 0


def test_repeated_passages(docs, empty, texts):
    seen, found = set(), {r.doc_id: r for r in repeated_phrases.remove_repeats(docs).collect()}
    for i, t in enumerate(texts):
        own = (t or "").encode().split()
        windows = [tuple(own[j : j + 50]) for j in range(len(own) - 49)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
        assert found[i].text == b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
    assert repeated_phrases.remove_repeats(empty).count() == 0


def test_similar_documents(docs, empty, texts):
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[j : j + 4]) for j in range(max(1, len(own) - 3))} if own else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    found = {r.doc_id: r for r in signature_trees.similar_documents(docs).collect()}
    for i, own in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id) == (len(own), min(j for j, r in enumerate(root) if r == root[i]))
    assert signature_trees.similar_documents(empty).count() == 0


def test_nearest_vectors_reach_recall(spark):
    x = np.random.default_rng(5).normal(size=(600, 16))
    x[100:140] = x[100]  # many equal vectors
    rows = [(i, v.tolist(), "l") for i, v in enumerate(x)] + [(900, None, "l"), (920, [0.0] * 16, "l"), (940, [float("nan")] * 16, "l")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, leaf string")
    found = kmeans_tree.search(vectors, "vec_id % 20 = 0", k=10).toPandas()
    hits = sum(len(set(own.vec_id) & set([j for j in np.argsort(-(x @ x[q]), kind="stable") if j != q][:10])) for q, own in found.groupby("query_id"))
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300
    assert kmeans_tree.search(vectors.limit(0), "true").count() == 0


def test_articles_are_taken_from_the_template(spark):
    page = "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy {0}</div><article><h1>Title {0}</h1><p>One &amp;  two<p>Three</article><footer>end</footer></body></html>"
    rows = [(i, f"http://h.example.com/{i}", page.format(i)) for i in range(5)] + [(5, None, None), (6, "x", "")]
    found = {r.page_id: r for r in page_templates.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3].text == "Title 3\n\nOne & two\n\nThree" and found[3].n_chars == len(found[3].text)
    assert found[5].text == found[6].text == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title></head><body class='sidebar-first'>{}</body></html>",
    "<html class='no-js social'><body><form action='/'>{}</form></body></html>",
    "<html><body><div class='banner-page'>{}</div></body></html>",
    "<html><head><title>t</title><script>var t = '<p>';</script><body>{}</body></html>",
    "<html><head><title>t</title><meta charset='utf-8'>{}",
])
def test_no_name_or_open_head_empties_a_page(page):
    body = "<nav>Home</nav><div class='ad'>Buy</div><div id='x'><p>Some text of the page</p><p>and more</p></div>"
    assert page_templates.article_text(page.format(body), None) == "Some text of the page\n\nand more"


def test_template_text_goes_and_every_slot_stays(spark):
    page = "<html><body><div class='page' id='p{0}'><h1>Title {0}</h1><div class='tools'>Print this page</div><div class='text'><p>{1}</p></div><p>Written by {0}</p></div></body></html>"
    rows = [(i, f"http://h.example.com/{i}", page.format(i, words(i, 30))) for i in range(20)]
    found = page_templates.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n\n{words(i, 30)}\n\nWritten by {i}" for i in range(20)}


@pytest.mark.parametrize("page", [
    "<body><article><p>{}</p><div class='comments'>{}</div></article></body>",
    "<body><div class='post'><p>{}</p></div><div id='user-comments'><article class='comment'><p>{}</p></article></div></body>",
    "<body><article class='post with-comments'><p>{}</p></article><div class='comments_list'><p>{}</p></div></body>",
])
def test_comments_longer_than_the_article_are_left_out(page):
    # Both texts are made up for the test.
    assert page_templates.article_text(page.format("A short article.", "I do not agree at all. " * 50), None) == "A short article."


def test_headings_that_all_articles_of_a_host_have_stay(spark):
    page = "<html><body><article><h1>Title {0}</h1><h2>Summary</h2><p>{1}</p><div class='tools'>Print this page</div><h2>Sources</h2><p>Book {0}</p></article></body></html>"
    rows = [(i, f"http://h.example.com/{i}", page.format(i, words(i, 30))) for i in range(20)]
    found = page_templates.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n\nSummary\n\n{words(i, 30)}\n\nSources\n\nBook {i}" for i in range(20)}


def test_pages_need_no_rows(spark):
    assert page_templates.extract_articles(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_pairs_of_neutral_terms_decide_the_label():
    # Either term is as frequent in both classes; only both together or neither make a text toxic.
    rng = np.random.default_rng(5)
    has = rng.random((4000, 2)) < 0.5
    texts = [" ".join([*(f"w{x}" for x in rng.integers(0, 300, 20)), *np.array(["these", "people"])[h]]) for h in has]
    labels, terms = (has[:, 0] == has[:, 1]).astype(int), factorization.Terms()
    rows = [terms.of(t) for t in texts]
    model = factorization.fit(rows[:3000], labels[:3000])
    found = np.array([model.probability(r) for r in rows[3000:]]) >= 0.5
    assert (found == labels[3000:]).mean() > 0.9


@pytest.mark.parametrize("score", [nb_svm.score_quality, factorization.score_toxicity])
def test_classifiers_on_held_out_rows(spark, score):
    # Made-up texts: label 1 goes with the words "good sign" among random ones.
    rows = [(i, words(i, 30) + (" good sign" if i % 3 == 0 else " other mark"), int(i % 3 == 0)) for i in range(600)] + [(700, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    found = score(frame.select("doc_id", "text"), frame.select("doc_id", "label"), label="label").toPandas().set_index("doc_id")
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert found.held_out[held].all() and found.score.between(0, 1).all()
    assert np.mean([(found.score[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.95


def test_attention_model_gradients():
    rng = np.random.default_rng(3)
    texts = [rng.zipf(1.5, 50) % 400 for _ in range(20)]
    counts = np.bincount(attention_lm.pairs(texts), minlength=400 * attention_lm._BEFORE).reshape(400, -1)
    before, after = attention_lm.all_windows(texts)
    model = attention_lm.fit(before, after, attention_lm.token_classes(counts.astype(np.float32)), steps=3)
    target = np.where(after >= 0, model.group[after], -1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss() -> float:
        return -float(model.forward(before, target)[0].sum() / (target >= 0).sum())

    tokens, gradients = model.gradients(before, target)
    assert gradients.keys() == model.weights.keys()
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        own = (tokens[at[0]], *at[1:]) if name == "embed" else at
        model.weights[name][own] += 1e-5
        up = loss()
        model.weights[name][own] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, gradient[at], rtol=1e-2, atol=1e-5)
        model.weights[name][own] += 1e-5


def test_attention_model_probabilities_of_all_classes_add_up_to_one():
    rng = np.random.default_rng(4)
    before, after = attention_lm.windows(rng.integers(0, 300, 16))
    model = attention_lm.fit(before, after, np.arange(300) % 256, steps=5)
    total = sum(np.exp(model.forward(before, np.full_like(after, c))[0]) for c in range(256))
    assert np.allclose(total, 1, atol=1e-4)


def test_language_model_counts_follow_the_formula_and_runs_agree(docs, texts):
    path, _ = tokenizer("word_bpe_49k.json")
    found = attention_lm.score_documents(docs, path).toPandas().set_index("doc_id").sort_index()
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens = [[*re.findall("[^\\x20\\x09-\\x0D]+", (t or "").translate(lower)), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for own, h in zip(tokens, held, strict=True) if not h for w in own)
    total = sum(counts.values())
    assert found.held_out.tolist() == held and set(found.train_tokens) == {total}
    assert found.n_tokens.tolist() == list(map(len, tokens))
    assert found.n_known.tolist() == [sum(w in counts for w in own) for own in tokens]
    base = [sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own) for own in tokens]
    assert np.allclose(found.base_score, base, rtol=1e-9)
    assert (found.score < 0).all()
    again = attention_lm.score_documents(docs, path).toPandas().set_index("doc_id").sort_index()
    assert found.equals(again)


def test_language_model_with_no_documents_and_with_none_to_learn_from(spark):
    path, _ = tokenizer("word_bpe_49k.json")
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    docs = spark.createDataFrame([(held, "a b", "x")], "doc_id bigint, text string, score string")
    assert attention_lm.score_documents(docs.limit(0), path).count() == 0
    row = attention_lm.score_documents(docs, path).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (True, 3, 0, 0) and row.score < 0


def test_attention_model_learns_from_texts_outside_the_first_fit(spark):
    path, _ = tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, "the of and to " * 100) for i in range(600)], "doc_id bigint, text string")
    found = attention_lm.score_documents(docs, path, first_blocks=0).toPandas()
    assert (found.score / found.n_tokens).mean() > 0.9 * np.log10(1 / 256)


def test_language_model_reads_words_not_their_parts(spark):
    path, _ = tokenizer("word_bpe_49k.json")
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    unknown = "".join(np.random.default_rng(5).choice(list(string.ascii_lowercase), 80))  # made up for the test
    docs = spark.createDataFrame([(i, unknown if i == held else "the of and to " * 20) for i in range(200)], "doc_id bigint, text string")
    found = attention_lm.score_documents(docs, path).toPandas().set_index("doc_id")
    assert found.n_known[held] == 1 and found.score[held] > 4 * found.base_score[held]
    assert (found.score.drop(held) > 0.5 * found.base_score.drop(held)).all()


def test_frequent_words_and_the_end_have_kinds_of_their_own():
    path, _ = tokenizer("word_bpe_49k.json")
    hashes = np.append(WordHashes().of(b"the of and to " + words(7, 20000).encode()), attention_lm._END_WORD)
    numbers = attention_lm.WordKinds(path).number(hashes)
    kinds = numbers % attention_lm._KINDS
    assert len(set(numbers.tolist())) == len(set(hashes.tolist()))
    assert all((hashes[kinds == kinds[i]] == hashes[i]).all() for i in (0, 1, 2, 3, -1))


def test_sequences_closed_by_the_segment_limit_need_no_padding():
    packer = packing.Packer(packing.Limits(tokens=4096, segments=64))
    done = [s for i in range(1000) for s in packer.add(packing.Piece(i, 0, 20))]
    lengths = [sum(p.length for p in s) for s in [*done, *packer.finish()]]
    assert sum(lengths) == 20_000 and all(n & (n - 1) == 0 for n in lengths)


def test_queries_go_on_until_enough_vectors_are_found(spark):
    # Tight groups of ten: the wanted recall needs few leaves, each with fewer than k vectors.
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(60, 16)), 10, axis=0) + rng.normal(size=(600, 16)) * 1e-3
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = kmeans_tree.search(vectors, "vec_id % 20 = 0", k=20, recall=0.3, leaf_size=8).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == 30


def test_pipeline_removes_passages_shared_by_rows_with_equal_ids(spark):
    import corpus_pipeline

    rows = [(key, f"{words(s, 20)} {words(2, 70)}", 0) for s, key in enumerate([1, 1, None, None], 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint").coalesce(1)
    left = corpus_pipeline.unrepeated_text(spark, docs, "").collect()
    assert sum(words(2, 70) in r.text for r in left) == 1 and len(left) == 4


def test_pipeline_stages_in_order(spark, tmp_path):
    import corpus_pipeline

    def good(seed: int, count: int = 80) -> str:
        return f"{words(seed, count)} good sign"

    # Made-up documents: the words "good sign" tell good ones from the rest.
    schema = "doc_id bigint, text string, n_chars int, score string, row_id string, n_words string, text_ string"
    long = good(1, 400)
    texts = [good(2), good(2), long, long.replace("w1", "v1", 1), f"{good(3)} {words(4, 60)}", f"{good(5)} {words(4, 60)}", f"{words(6, 80)} other mark", good(7)]
    rows = [(i % 7, t, len(t), "s", "r", "n", "x") for i, t in enumerate(texts)] + [(None, None, None, None, None, None, None), (3, "", 0, "s", "r", "n", "x")]
    labelled = [(1000 + i, words(50 + i, 30) + (" good sign" if i % 2 else " other mark"), 0, "s", "r", "n", "x") for i in range(400)]
    spark.createDataFrame([(r[0], int("good" in r[1])) for r in labelled], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows + labelled, schema).coalesce(2)
    sizes, planted, made = [], set(texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        made_before, made = made, list(corpus_pipeline._made_before)
        assert not any(path_exists(spark, path) for path in made_before)
        found = [r for r in docs.collect() if r.text in planted or r.text and r.text.startswith(good(5)[:300])]
        assert all((r.score, r.row_id, r.n_words, r.n_chars) == ("s", "r", "n", len(r.text)) for r in found)
        sizes.append(len(found))
    assert sizes == [7, 6, 5, 5]
    assert sum(words(4, 60) in r.text for r in found) == 1
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    nothing = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
    assert "n_chars" not in corpus_pipeline.unrepeated_text(spark, docs.drop("n_chars"), str(tmp_path)).columns


def test_unrelated_long_texts_are_no_candidates_because_of_a_shorter_one():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in [1000] + [2000] * 12]
    for few in (3, len(sets)):  # compared pair by pair, and as a tree
        rows = pd.DataFrame({"gram": 1, "i": 0, "j": 0, "node": range(few), "size": [len(x) for x in sets[:few]], "bits": [signature_trees.signature(x) for x in sets[:few]]})
        assert signature_trees.possible_links(rows, 85).empty
        twin = rows.iloc[[1]].assign(node=99)
        assert signature_trees.possible_links(pd.concat([rows, twin]), 85).to_numpy().tolist() == [[1, 99]]


def test_vectors_meet_queries_in_parts_of_bounded_size(spark, monkeypatch):
    sizes = np.array([3, 4, 25, 0, 5, 6, 10])
    first, number = kmeans_tree.parts_of(sizes, 10)
    held = Counter()
    for leaf, size in enumerate(sizes.tolist()):
        held.update({int(first[leaf]) + i: size / int(number[leaf]) for i in range(number[leaf])})
    assert max(held.values()) <= 10 and sorted(held) == list(range(7))

    monkeypatch.setattr(kmeans_tree, "PART_BYTES", 8 * 16 * 50)
    x = np.random.default_rng(8).normal(size=(700, 16))
    x[200:400] = x[200]  # one leaf larger than a part
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>").repartition(5)
    found = kmeans_tree.search(vectors, "vec_id % 20 = 0", k=10, recall=1.0, leaf_size=16).toPandas()
    assert len(found) == 350
    nearest = {q: np.sort(np.delete(x @ x[q], q))[::-1][:10] for q in range(0, 700, 20)}
    assert all(np.allclose(own.sort_values("rank").score, nearest[q]) for q, own in found.groupby("query_id"))


def test_phrase_automata_stay_small_and_phrases_spelt_alike_share_their_keys():
    spans, words = repeated_phrases.Spans(), np.random.default_rng(4).integers(0, 2**63, 60).astype(np.uint64)
    alike = words ^ np.uint64(1 << 40)  # differs in a bit that is not spelt
    confirmed = {int(p): keys for text, keys in ((words, (3, 5)), (alike, (1, 4))) for p in repeated_phrases.phrase_hashes(text, spans)}
    automaton = repeated_phrases._automaton([(3, words), (4, alike)], confirmed, spans, repeated_phrases.PHRASE)
    assert set(automaton.values()) == {(1, 5)} and len(automaton) == 53
    assert automaton.get_stats()["nodes_count"] <= 1 + 53 * 2 * repeated_phrases.PHRASE
