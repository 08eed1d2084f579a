"""Document operations against brute-force versions on small tables built here."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import hmm, neighbours, quality, rules, simhash, substrings
from shelfcast.llm.chat import conversation_digests, format_conversations, formatted_text
from shelfcast.llm.components import connected_components

# Made-up words; texts with passages, copies and odd white space are built from them.
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo")]


def texts_with_copies() -> list[tuple[int, str | None]]:
    pick = random.Random(5)
    fresh = lambda n: " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))
    passage, long = fresh(40), fresh(300)
    rows: list[str | None] = [None, "", " \n ", "one", "one two", fresh(34), fresh(35), passage, long, long, long]
    rows += [fresh(20) + " " + passage + "\n" + fresh(20) for _ in range(5)]
    rows += [" ".join(WORDS[:10] * 5), "same " * 36, "same " * 35, "other " * 80, passage.replace(" ", "  ", 3)]
    changed = long.split()
    changed[150] = "changed"
    rows += [" ".join(changed), "Ünïcode word " * 3, fresh(2000)]
    return list(enumerate(rows, start=3))


@pytest.fixture(scope="module")
def texts():
    return texts_with_copies()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("kept", F.lit("clash")).repartition(3)


@pytest.mark.parametrize("window", [35, 5])
def test_passages(docs, texts, window):
    words = {i: (t or "").encode().split() for i, t in texts}
    times = Counter(tuple(w[a : a + window]) for w in words.values() for a in range(len(w) - window + 1))
    for row in substrings.remove_duplicate_passages(docs, window).collect():
        own = words[row.doc_id]
        gone = {a + j for a in range(len(own) - window + 1) if times[tuple(own[a : a + window])] > 1 for j in range(window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone)), row.doc_id
        assert row.kept.encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)


def test_passages_stitched_from_several_texts(spark):
    """Factors end where the reference differs, while runs across their ends repeat in other texts."""
    pick = random.Random(11)
    pieces = [[f"w{pick.randrange(400)}" for _ in range(pick.randrange(4, 30))] for _ in range(12)]
    texts = [sum((pick.choice(pieces) for _ in range(pick.randrange(1, 9))), []) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    window = 12
    times = Counter(tuple(t[a : a + window]) for t in texts for a in range(len(t) - window + 1))
    for row in substrings.remove_duplicate_passages(docs, window).collect():
        own = texts[row.doc_id]
        gone = {a + j for a in range(len(own) - window + 1) if times[tuple(own[a : a + window])] > 1 for j in range(window)}
        assert row.kept == " ".join(w for i, w in enumerate(own) if i not in gone), row.doc_id


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts}
    expected = {i: i for i in prints}
    for _ in prints:
        for a, b in product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                expected[a] = expected[b] = min(expected[a], expected[b])
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected


def test_tree_links_finds_every_link():
    pick = random.Random(1)
    values = [pick.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(1, 5))) for v in values * 3]
    pick.shuffle(values)
    group = list(range(len(values)))
    for _ in range(4):
        for a, b in product(range(len(values)), repeat=2):
            if (values[a] ^ values[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert simhash.tree_links(np.array(values, np.uint64), 3).tolist() == group


def test_bit_shards_keep_every_link():
    masks = simhash._masks(3)
    pick = random.Random(2)
    for _ in range(2000):
        flipped = sum(1 << b for b in pick.sample(range(64), 3))
        assert any(not flipped & m for m in masks)


def test_components(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, 50), (50, 70), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 100: 50, 50: 50, 70: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_rule_measures_and_cascade(docs, texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    made = [*texts]
    for row in rules.judge_texts(docs, measures=names).collect():
        text = dict(made)[row.doc_id] or ""
        words = text.encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.kept == (not any(r.rejects(rules.Measures(text)) for r in rules.BASE_RULES + rules.FURTHER_RULES))
        assert row.kept == (row.rejected_by is None)
    lines = rules.Measures("a b\n\n \na b\nc #1\nc #1\nc #1 |")
    assert (lines.n_dup_lines, lines.n_symbols) == (2, 4)


def test_rules_with_most_rejections_per_cost_run_first():
    slow = rules.Rule("slow", lambda m: sum(range(200_000)) < 0 or m.n_words < 3)
    never, fast = rules.Rule("never", lambda m: False), rules.Rule("fast", lambda m: m.n_words < 3)
    ordered = rules.order_rules(["a b", "a b c d"] * 10, (slow, never, fast))
    assert ordered[0] is fast and set(ordered) == {slow, never, fast}


def test_latent_model_is_exact():
    """Forward recursion and Baum-Welch counts equal sums over every path of states."""
    pick = np.random.default_rng(3)
    share = lambda *n: (lambda x: x / x.sum(axis=-1, keepdims=True))(pick.random(n))
    model = hmm.Chain(share(2), share(2, 2), share(2, 5).T)
    sequences = [np.array(s) for s in ([0], [1, 2, 3, 4], [4, 4], [3, 0, 1])]
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for found, symbols in zip(hmm.log10_likelihood(model, sequences), sequences):
        paths = {}
        for path in product(range(2), repeat=len(symbols)):
            p = model.start[path[0]] * model.emit[symbols[0], path[0]]
            for a, b, s in zip(path, path[1:], symbols[1:]):
                p *= model.move[a, b] * model.emit[s, b]
            paths[path] = p
        total = sum(paths.values())
        assert math.isclose(found, math.log10(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for state, s in zip(path, symbols):
                emit[s, state] += p / total
    counts = hmm.expected_counts(model, sequences)
    assert np.allclose(counts.start, start) and np.allclose(counts.move, move) and np.allclose(counts.emit, emit)


@pytest.mark.parametrize("shipped", [1 << 20, 20])
def test_text_scores(docs, texts, monkeypatch, shipped):
    monkeypatch.setattr(hmm, "SHIPPED_WORDS", shipped)
    monkeypatch.setattr(hmm, "OWN_SYMBOLS", 10)
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in texts}
    counts = Counter(w for i, own in split.items() if i % 4 for w in own)
    total, distinct = counts.total(), len(counts)
    for row in hmm.score_texts(docs, F.col("doc_id") % 4 == 0, rounds=2).collect():
        own = split[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0


def test_latent_model_beats_counts_on_held_out_texts(spark):
    pick = random.Random(8)  # two invented languages that a text never mixes
    words = [[f"{c}{i}" for i in range(200)] for c in "ab"]
    rows = [(i, " ".join(pick.choice(words[i % 2]) for _ in range(60))) for i in range(400)]
    scores = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0, states=3, rounds=6)
    gain = scores.where("held_out").agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    assert gain > 0.2  # knowing the language is worth log10(2)


def test_states_know_words_without_a_symbol(spark, monkeypatch):
    monkeypatch.setattr(hmm, "OWN_SYMBOLS", 20)
    pick = random.Random(9)  # two invented languages whose words share their endings
    often, seldom = ([[f"{c}{n}{i}end" for i in range(m)] for c in "ab"] for n, m in (("x", 10), ("y", 200)))
    text = lambda i, j: " ".join(f"{pick.choice(often[i])} {pick.choice(often[i])} {pick.choice(seldom[j])}" for _ in range(20))
    rows = [(i, text(i % 2, i % 2)) for i in range(400)] + [(1000 + i, text(i % 2, 1 - i % 2)) for i in range(40)]
    held_out = (F.col("doc_id") % 5 == 0) | (F.col("doc_id") >= 1000)
    scores = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out, states=2, rounds=8)
    pure, mixed = (scores.where("held_out").where(w).agg(F.avg(F.col("score") - F.col("base_score"))).first()[0] for w in ("doc_id < 1000", "doc_id >= 1000"))
    assert pure > mixed + 2


def exact_neighbours(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {q: sorted(((-float(v @ usable[q]), i) for i, v in usable.items() if i != q))[:k] for q in usable if q % 20 == 0}


def test_neighbours(spark):
    pick = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in pick.normal(size=48)]) for i in range(600)]
    rows += [(600 + i, rows[40][1]) for i in range(400)]  # one vector holds two fifths of the rows
    rows += [(2000, None), (2020, [0.0] * 48), (2040, [float("nan")] * 48), (2060, [None] * 48), (2080, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    expected = exact_neighbours(rows, 20)
    found = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    hits = sum(len({i for _, i in own} & {i for _, i in expected[q]}) for q, own in found.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))
    all_lists = neighbours.nearest(frame, F.col("vec_id") == 40, probed_share=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in all_lists] == [i for _, i in expected[40]]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3.0)]
    assert neighbours.nearest(frame.where("vec_id < 0"), F.lit(True)).collect() == []
    nameless = frame.unionByName(spark.createDataFrame([(None, [9.0, 9.0])], frame.schema))
    assert {tuple(r) for r in neighbours.nearest(nameless, F.lit(True)).collect()} == {(0, 1, 1, 3.0), (1, 1, 0, 3.0)}


def test_quality_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    model = quality.train(docs, labels.where(~unseen), good)
    judged = quality.score(docs, model).select("doc_id", "kept").join(labels.where(unseen), "doc_id").select("kept", good.alias("good")).toPandas()
    good_rows = quality.keep_good(docs.select("text", "lang", "source", "n_chars", "doc_id"), model)
    assert good_rows.count() == quality.score(docs, model).where("kept").count()
    assert judged["kept"][judged["good"]].mean() > 0.95
    assert judged["kept"][~judged["good"]].mean() < 0.25


def test_quality_views_teach_each_other(spark):
    """Bad wording and bad sources that no labelled document has are learnt from the other view's verdicts."""
    pick = random.Random(6)  # made-up texts and sources
    rows = []
    for i in range(4000):
        labelled, bad = i % 2 == 0, pick.random() < 0.3
        words = pick.sample(WORDS, 8)
        source = pick.choice(["farm", "mill"] if bad or pick.random() < 0.1 else ["shop", "school"])
        if bad and (labelled or i % 4 == 1):
            words.append("grubby")
            source = source if labelled else "cellar"
        elif bad:
            words.append("shoddy")
        rows.append((i, " ".join(words) + f" {i}", source, not bad if labelled else None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    alone, taught = (quality.train(frame.drop("good"), frame.select("doc_id", "good"), F.col("good"), ("source",), rounds=n) for n in (1, 3))
    word, source = quality._hashed({b"shoddy"}), quality.metadata_features({"source": "cellar"})
    assert alone.text.weights[word] == 0 and taught.text.weights[word] < -quality.STRONG
    assert alone.metadata.weights[source] == 0 and taught.metadata.weights[source] < -1


def test_quality_learns_from_every_unlabelled_document(spark, monkeypatch):
    handed = []
    whole = quality._handed_over
    monkeypatch.setattr(quality, "_handed_over", lambda *a: handed.append(whole(*a)) or handed[-1])
    kind = lambda i: "grubby" if i % 3 == 0 else "clean"
    # Made-up texts, each with words of its own.
    rows = [(i, " ".join([kind(i), *(f"{k}-{i}" for k in range(8))]), kind(i), i % 3 > 0 if i < 1000 else None) for i in range(13_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    quality.train(frame.drop("good"), frame.select("doc_id", "good"), F.col("good"), ("source",), labelled_rows=1000)
    assert handed[0][:, :, -1].sum(axis=1).min() > 11_900  # features may share a hash


def test_quality_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([(3, None)], "doc_id long, good boolean")
    model = quality.train(docs, labels, F.col("good"), metadata_cols=("kept",))
    assert quality.score(docs, model).where("kept").count() == docs.count()


def test_chat_round_trip(spark):
    import hashlib

    # Made-up turns that imitate the format's own marks.
    rows = [(1, 2, "assistant", "b <next/> &amp;"), (1, 1, "user", "</turn><assistant>"), (1, 3, "assistant", None), (1, 4, "us>er", "x\n"),
            (2, 1, None, "hé"), (2, None, "assistant", "first"), (3, 1, "assistant", "again"), (3, 1, "assistant", "again")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(frame).collect()}
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        own[conv].append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in own.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), digest(learnt))
    text = format_conversations(frame).where("conv_id = 3").select(formatted_text(F.col("segments"))).first()[0]
    assert text == "<assistant>again<next/>again</turn>" and found[3].formatted_chars == len(text)
    assert conversation_digests(frame.limit(0)).collect() == []


def test_empty_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_duplicate_passages(none).collect() == []
    assert simhash.near_duplicates(none).collect() == []
    assert rules.judge_texts(none).collect() == []
    assert hmm.score_texts(none, F.lit(False)).collect() == []


def test_few_distinct_words_at_any_length(spark):
    """Junk from fifty made-up words is rejected however long it is; long texts of many words stay."""
    pick = random.Random(3)
    fifty = [w + mark for w in WORDS for mark in ("", "s", "d")][:50]
    few = [" ".join(pick.choice(fifty) for _ in range(n)) for n in (2000, 4999, 5000, 50_000)]
    ordinary = [" ".join(f"{pick.choice(WORDS)}{int(pick.expovariate(0.002))}" for _ in range(n)) for n in (4999, 5000, 200_000)]
    docs = spark.createDataFrame(list(enumerate(few + ordinary)), "doc_id long, text string")
    rule = tuple(r for r in rules.FURTHER_RULES if r.name == "few_distinct_words")
    assert {r.doc_id: r.kept for r in rules.judge_texts(docs, rule).collect()} == {i: i >= len(few) for i in range(7)}


@pytest.mark.parametrize("shipped", [1 << 20, 60])
def test_scores_equal_a_plain_forward_recursion(spark, monkeypatch, shipped):
    """Word by word and state by state, for words of every frequency; only some go to every task."""
    monkeypatch.setattr(hmm, "SHIPPED_WORDS", shipped)
    monkeypatch.setattr(hmm, "OWN_SYMBOLS", 20)
    monkeypatch.setattr(hmm, "SEGMENT", 16)
    monkeypatch.setattr(hmm, "HELD_WORDS", 100)
    kept = {}
    build, train = hmm.build_vocabulary, hmm.train_chain
    monkeypatch.setattr(hmm, "build_vocabulary", lambda *a: kept.setdefault("vocabulary", build(*a)))
    monkeypatch.setattr(hmm, "train_chain", lambda *a: kept.setdefault("trained", train(*a)))
    pick = random.Random(8)
    texts = [" ".join(f"{pick.choice(WORDS)}{int(pick.expovariate(0.1))}" for _ in range(pick.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in hmm.score_texts(docs, F.col("doc_id") % 5 == 0, states=3, rounds=2).collect()}

    model, word_states = kept["trained"]
    v = kept["vocabulary"]
    in_states = {r[0]: (r[1], np.array(r[2:])) for r in word_states.collect()}
    own = {w: s for w, s in zip(v.words.tolist(), v.symbols.tolist()) if s <= v.own}
    shared = defaultdict(lambda: np.zeros(3))
    for symbol, counts in in_states.values():
        shared[symbol] += counts

    def emission(word: bytes) -> np.ndarray:
        key = xxhash.xxh3_64_intdigest(word)
        key -= (key >> 63) << 64
        if key in own:
            return model.emit[own[key]]
        ending = xxhash.xxh3_64_intdigest(word[-3:]) % hmm.ENDINGS
        symbol = 1 + v.own + ending
        all_, counts = shared[symbol], in_states.get(key, (0, np.zeros(3)))[1]
        times = np.array([c * all_.sum() / a if a else 0 for c, a in zip(counts, all_)])
        return model.emit[symbol] * (times + 1) / v.ending_total[ending]

    assert len(own) <= 20 and len(v.words) <= shipped and len(in_states) > 100
    for i, text in enumerate(texts):
        state = model.start
        total = 0.0
        for t, emitted in enumerate([*map(emission, text.encode().split()), model.emit[0]]):
            state = (state @ model.move if t else state) * emitted
            total += math.log10(state.sum())
            state = state / state.sum()
        assert found[i].score == pytest.approx(total, rel=1e-5), i
    seen = Counter(w for i, text in enumerate(texts) if i % 5 for w in [*text.split(), "end"])
    for i, text in enumerate(texts):
        words = [*text.split(), "end"]
        assert found[i].n_known == sum(w in seen for w in words)
        assert found[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words))
