"""Filters, groups and scores of documents against brute force and held-out accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from monthline.llm import decontamination, language_id, language_model, near_duplicates, sharding, toxicity
from monthline.llm.text import utf8_blocks

# Made-up word lists; the insults stand for toxic wording in these tests.
ENGLISH = "the river town house slowly carried every morning across winter market people garden bridge letter".split()
GERMAN = "der fluss stadt haus langsam jeden morgen durch winter markt leute garten zwischen brief schön".split()
INSULTS = ["idiotic", "moronic", "trashy"]


def prose(rng, words, n):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) * (rng.random() < 0.5) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_brute_force(documents, odd_rows):
    rng = random.Random(4)
    base = [prose(rng, ENGLISH, 60).split() for _ in range(3)]
    rows = [(100 + i, " ".join(w if rng.random() > i % 10 / 100 else f"new{rng.random()}" for w in base[i % 3])) for i in range(60)]
    rows += odd_rows
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_leaks_are_found_inside_long_texts_and_clean_texts_stay(spark, documents, odd_rows):
    rng = random.Random(5)
    items = [(i, prose(rng, ENGLISH, 30)) for i in range(20)] + [(98, None), (99, "")]
    around = [prose(rng, GERMAN, 500) for _ in range(20)]
    rows = [(100 + i, f"{around[i]} {items[i][1].upper()} {around[-i]}") for i in range(20)]
    rows += [(200 + i, f"{around[i]} {' '.join(items[i][1].split()[:7])}") for i in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(documents(rows + odd_rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + i, i) for i in range(20)}
    assert decontamination.leaked_items(documents(rows), bench.limit(0)).count() == 0


def test_leaks_do_not_depend_on_the_parts_of_the_index(spark, documents):
    rng = np.random.default_rng(9)
    word = lambda: f"w{int(rng.zipf(1.3)) % 3000}"
    items = [" ".join(word() for _ in range(rng.integers(6, 60))) for _ in range(200)] + ["", None, twice := "a b c d e f g h", twice]
    texts = []
    for i in range(120):
        copy = (items[i] or "").split()
        if i % 3 == 0:
            copy[len(copy) // 2] = "changed"
        texts.append(" ".join([*(word() for _ in range(rng.integers(0, 400))), *copy, *(word() for _ in range(80))]))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(900, twice), (901, None)])
    found = {size: sorted(tuple(r) for r in decontamination.leaked_items(docs, tests, index_bytes=size).collect()) for size in (1 << 22, 4000)}
    assert found[1 << 22] == found[4000]
    assert {(r[0], r[1]) for r in found[4000]} >= {(i, i) for i in range(120) if i % 3} | {(900, 202), (900, 203)}


def test_retrieval_equals_exhaustive_scores(monkeypatch):
    monkeypatch.setattr(decontamination, "BOUND_CELLS", 64)
    rng = np.random.default_rng(2)
    items = [" ".join(f"w{x}" for x in rng.zipf(1.4, rng.integers(3, 90)) % 500) for _ in range(60)]
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.4, 700) % 500), "", *items[:20]]
    words = [i.split() for i in items]
    holders = {w: sum(w in i for i in words) for i in words for w in i}
    block = next(iter(utf8_blocks(pa.array(items), lower=True)))
    names = dict(zip(block.word_hashes.tolist(), [w for i in words for w in i]))
    hashes = np.array(sorted(names), np.uint64)
    mean = sum(map(len, words)) / len(words)
    index = decontamination.ItemIndex(list(range(60)), items, decontamination.Statistics(
        60, mean, hashes, np.array([holders[names[h]] for h in hashes.tolist()])))

    def score(item, present):
        parts = 0.0
        for w in set(item) & present:
            tf, idf = item.count(w), np.log1p((60 - holders[w] + 0.5) / (holders[w] + 0.5))
            parts += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(item) / mean))
        return parts

    for block in utf8_blocks(pa.array(texts), lower=True):
        terms, first = index.term_numbers(block.word_hashes), block.word_offsets
        for t, text in enumerate(texts):
            tokens = text.split()
            for at in range(0, max(1, len(tokens) - 64), 64):
                own = np.unique(terms[first[t] + at : min(first[t] + at + 128, first[t + 1])])
                found = {i for b in range(8) for i in index.search(own[own < len(index.terms)], b)}
                margin = [score(i, set(tokens[at : at + 128])) / (0.6 * score(i, set(i)) * min(1, 64 / len(i))) for i in words]
                assert {i for i, m in enumerate(margin) if m > 1 + 1e-6} <= found <= {i for i, m in enumerate(margin) if m > 1 - 1e-6}
                begins, ends = np.array([first[t] + at]), np.array([min(first[t] + at + 128, first[t + 1])])
                assert {i // 8 for i in found} <= {b for _, b in index._promising(terms, begins, ends)}


def test_toxic_segments(documents, odd_rows):
    rng = random.Random(6)
    rows = [(i, prose(rng, ENGLISH, 80) + f" {' '.join(rng.sample(INSULTS, 2))} " * (i % 4 == 0) + prose(rng, ENGLISH, 30)) for i in range(800)]
    from pyspark.sql import functions as F
    docs = documents(rows)
    model = toxicity.fit(docs.where("doc_id < 600").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")))
    found = toxicity.find_passages(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in found]) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in toxicity.find_passages(documents(odd_rows), model).collect())


def test_insults_far_apart_count_together(documents):
    from pyspark.sql import functions as F
    rng = random.Random(9)
    # A third of the clean texts quote one insult; a toxic one has six, each alone among 40 other words.
    insults = [6, 1, 0, 0]
    rows = [(i, " ".join(f"{prose(rng, ENGLISH, 40)} {rng.choice(INSULTS) if k < insults[i % 4] else 'door'}" for k in range(6)))
            for i in range(800)]
    docs = documents(rows)
    model = toxicity.fit(docs.where("doc_id < 600").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")))
    found = toxicity.find_passages(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in found]) > 0.97


@pytest.mark.parametrize("seed", range(5))
def test_best_maximal_segment_is_the_best_of_all(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 60)
    best = max(scores[a:b].sum() for a in range(60) for b in range(a + 1, 61))
    found = toxicity.maximal_segments(scores)
    assert math.isclose(max(s[2] for s in found), best)
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_languages(documents, odd_rows):
    rng = random.Random(7)
    rows = [(i, prose(rng, (ENGLISH, GERMAN)[i % 2], 40), ("en", "de")[i % 2]) for i in range(300)]
    model = language_id.fit(documents(rows[:200]))
    found = language_id.identify(documents(rows[200:]), model).collect()
    assert all(r.language == ("en", "de")[r.doc_id % 2] and r.accepted for r in found)
    odd = {r.doc_id: r for r in language_id.identify(documents(odd_rows), model).collect()}
    assert [odd[i].language for i in range(3)] == ["und"] * 3 and not odd[0].accepted


def test_model_scores(documents, odd_rows):
    from pyspark.sql import functions as F
    rng = random.Random(8)
    rows = [(100 + i, prose(rng, (ENGLISH, GERMAN)[i % 2], 200)) for i in range(300)] + odd_rows
    scored = language_model.score_texts(documents(rows).withColumn("learn", F.col("doc_id") < 350), "learn").collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i < 350 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in scored if r.doc_id >= 350]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_words_are_told_apart_by_context(documents):
    from pyspark.sql import functions as F
    rng = random.Random(10)
    # Made-up words: 400 frequent ones, then two topics of 60 rarer words that all begin alike.
    frequent = " ".join(f"w{i}" for i in range(400))
    topics = [[f"zz{t}{i}" for i in range(60)] for t in "ab"]
    rows = [(i, frequent) for i in range(900)]
    rows += [(1000 + i, " ".join(rng.choices(topics[i % 2], k=600))) for i in range(160)]
    mixed = []
    for i in range(40):
        a, b = (rng.choices(t, k=60) for t in topics)
        rows += [(2000 + i, " ".join(a + b))]
        mixed += [(3000 + i, " ".join(w for pair in zip(a, b) for w in pair))]
    scored = language_model.score_texts(documents(rows + mixed).withColumn("learn", F.col("doc_id") < 2000), "learn").collect()
    score = {r.doc_id: r.score for r in scored}
    # The same words, once by topic and once in turns: a word of the other topic is less likely.
    assert all(score[2000 + i] > score[3000 + i] + 0.1 for i in range(40))


def test_word_probabilities_sum_to_one_after_any_context():
    rng = np.random.default_rng(3)
    counts = np.concatenate([[90, 70, 40], rng.integers(2, 9, 200), np.ones(30, int), [0]])  # the last: all words never seen
    symbols = np.concatenate([np.arange(3), rng.integers(language_model.FREQUENT_SYMBOLS, language_model.RARE, 200), np.full(31, language_model.RARE)])
    sizes = np.bincount(symbols, counts, language_model.SYMBOLS)
    model = language_model.Model.start((sizes + 1) / (sizes + 1).sum())
    model.learn(rng.choice(symbols, (2, 5000)), rng.choice(symbols, 5000), (sizes + 1) / (sizes + 1).sum(), rng)
    normalisers = model.normalisers()
    share = language_model.word_shares(counts, symbols, sizes)
    for symbol in np.unique(symbols):
        assert math.isclose(share[symbols == symbol].sum(), 1, rel_tol=1e-9)
    every = np.arange(language_model.SYMBOLS)
    for context in [(0, 0), (2, 600), (language_model.RARE, 1)]:
        contexts = np.repeat(np.array(context)[:, None], len(every), axis=1)
        assert math.isclose(np.exp(model.token_scores(contexts, every, normalisers)).sum(), 1, rel_tol=1e-4)


def test_shards_are_contiguous_balanced_and_gapless(documents, odd_rows):
    rows = [(i, "x" * (i * 37 % 101)) for i in range(500)]
    found = sorted(sharding.shard_by_bytes(documents(rows), 7).collect())
    sizes = Counter()
    for r in found:
        assert r.slot == sum(1 for o in found if o.shard == r.shard and o.doc_id < r.doc_id)
        sizes[r.shard] += r.size
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 101
    assert sharding.shard_by_bytes(documents(odd_rows + odd_rows), 3).count() == 2 * len(odd_rows)


def test_empty_tables(documents):
    none = documents([])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert language_model.score_texts(none.selectExpr("*", "true AS learn"), "learn").count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
