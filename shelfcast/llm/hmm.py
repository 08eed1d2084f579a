"""Score texts with a hidden Markov language model trained by Baum-Welch.

A text is a sequence of words and one end token. The most frequent words are
symbols of their own; every other word shares the symbol of its ending while
the latent states are fitted. The last round then counts for every word how
often each state emits it, so each state draws every word of the corpus with a
probability of its own. Within an ending that is the word's count in the state
plus one, as for one unseen word. The counts of a bounded number of words, the
most frequent ones, go to every task; a join brings those of rarer words to
the texts that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of
from shelfcast.session import materialize

ENDINGS = 1024
OWN_SYMBOLS = 16_384  # words with a symbol of their own, at most
SHIPPED_WORDS = 1 << 20  # words whose counts go to every task, at most; a join serves the others
SEGMENT = 256  # tokens that training takes at once from a text; scoring never cuts
HELD_WORDS = 1 << 18  # words whose counts a task adds up before it hands them on
SCORE_BYTES = 4 << 20
TRAIN_BYTES = 1 << 19


def _word_table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' hashes and endings; each token's place among them; the number of words of each text."""
    words = [t.encode().lower().split() for t in texts]
    place = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, place), np.uint64, len(place)).view(np.int64)
    endings = np.fromiter((xxhash.xxh3_64_intdigest(w[-3:]) for w in place), np.uint64, len(place)) % np.uint64(ENDINGS)
    return hashes, endings.astype(np.int32), np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum())), sizes


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """``word`` (its hash), ``ending`` and ``times`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            hashes, endings, tokens, _ = _word_table(texts_of(batch, text_col))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(endings), pa.array(np.bincount(tokens, minlength=len(hashes)))], names=["word", "ending", "times"])

    counted = texts.select(text_col).mapInArrow(count, "word long, ending int, times long")
    return counted.groupBy("word", "ending").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """Bounded part of the word counts, sorted by hash, and the totals of all."""

    words: np.ndarray
    times: np.ndarray
    symbols: np.ndarray  # of each word
    own: int  # symbols are 0 for the end, 1..own for single words, then one per ending
    ending_total: np.ndarray  # of words without a symbol: count plus one each, and one for the unseen word
    least: int  # words found less often are not shipped
    texts: int
    tokens: int
    distinct: int


def _threshold(levels: list, most: int) -> int:
    """Smallest count whose words, and all more frequent ones, are at most ``most``."""
    total, least = 0, 1 << 62
    for level in sorted(levels, key=lambda r: -r["low"]):
        total += level["words"]
        if total > most:
            break
        least = level["low"]
    return least


def build_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    level = F.floor(F.log2("times") * 16)  # a few hundred levels whatever the counts
    levels = counts.groupBy(level).agg(F.min("times").alias("low"), F.count("*").alias("words"), F.sum("times").alias("tokens")).collect()
    least, own_least = _threshold(levels, SHIPPED_WORDS), _threshold(levels, OWN_SYMBOLS)
    shipped = counts.where(F.col("times") >= least).toArrow()
    order = np.argsort(shipped["word"].to_numpy())
    words, endings, times = (shipped[c].to_numpy()[order] for c in ("word", "ending", "times"))
    own = times >= own_least
    symbols = np.where(own, np.cumsum(own), 1 + own.sum() + endings).astype(np.int32)
    totals = np.ones(ENDINGS)
    for row in counts.where(F.col("times") < own_least).groupBy("ending").agg(F.sum(F.col("times") + 1).alias("n")).collect():
        totals[row["ending"]] += row["n"]
    return Vocabulary(
        words, times, symbols, int(own.sum()), totals, least, n_texts,
        sum(r["tokens"] for r in levels) + n_texts, sum(r["words"] for r in levels) + (n_texts > 0))


def _encoded(docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Each text as symbols, with the parts of its scores that need no state, its words that were not shipped and those that share a symbol."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)  # SHIPPED_WORDS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shipped.value
        for batch in text_slices(batches, text_col):
            hashes, endings, tokens, sizes = _word_table(texts_of(batch, text_col))
            at = np.minimum(np.searchsorted(v.words, hashes), max(0, len(v.words) - 1))
            found = v.words[at] == hashes if len(v.words) else np.zeros(len(hashes), bool)
            times = np.where(found, v.times[at], 0) if len(v.words) else np.zeros(len(hashes), np.int64)
            symbol = np.where(found, v.symbols[at], 1 + v.own + endings) if len(v.words) else 1 + v.own + endings
            log_times = np.log10(times + 1.0)
            ends = np.cumsum(sizes)

            def per_text(values: np.ndarray) -> np.ndarray:
                totals = np.concatenate([[0], np.cumsum(values[tokens])])
                return totals[ends] - totals[ends - sizes]

            codes = np.insert(symbol[tokens], ends, 0).astype("<u2").tobytes()
            cuts = (2 * np.cumsum(sizes + 1)).tolist()

            def listed(chosen: np.ndarray) -> pa.ListArray:
                at = np.flatnonzero(chosen[tokens])
                cuts = np.searchsorted(at, np.concatenate([[0], ends]))
                return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[tokens[at]]))

            yield pa.RecordBatch.from_arrays([
                batch.column(id_col), batch.column("held_out"), pa.array(sizes + 1),
                pa.array(per_text(found.astype(np.int64)) + (v.texts > 0)),
                pa.array(per_text(log_times) + math.log10(v.texts + 1)),
                pa.array([codes[a:b] for a, b in zip([0, *cuts], cuts)], pa.binary()),
                listed(~found), listed(symbol > v.own),
            ], names=["doc_id", "held_out", "n_tokens", "n_known", "log_times", "codes", "rare", "shared"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_times double, codes binary, rare array<long>, shared array<long>"
    return docs.select(F.col(id_col).cast("long").alias(id_col), held_out.alias("held_out"), text_col).mapInArrow(encode, schema)


@dataclass
class Chain:
    """Latent states: first-state, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbols x states


def _by_length(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest first: symbols step by step, where each step begins, and the order taken."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    step = np.concatenate([[0], np.cumsum(active)])
    flat = np.concatenate([sequences[i] for i in order])
    within = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.empty(len(flat), flat.dtype)
    out[step[within] + np.repeat(np.arange(len(lengths)), lengths)] = flat
    return out, step, order


def log10_likelihood(chain_: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each whole sequence: forward recursion, scaled to 1 at each step."""
    symbols, step, order = _by_length(sequences)
    total = np.zeros(len(sequences))
    state = np.broadcast_to(chain_.start, (len(sequences), len(chain_.start)))
    for t in range(len(step) - 1):
        n = step[t + 1] - step[t]
        state = (state[:n] @ chain_.move if t else state) * chain_.emit[symbols[step[t] : step[t + 1]]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(sequences))
    out[order] = total
    return out


def steady_states(move: np.ndarray) -> np.ndarray:
    """How often each state occurs far from a text's start."""
    return np.linalg.matrix_power(move, 1 << 12).mean(axis=0)


def expected_counts(chain_: Chain, sequences: list[np.ndarray], opens: np.ndarray | None = None) -> Chain:
    """Baum-Welch counts of the sequences: first states, moves and emissions.

    Where ``opens`` is false, a sequence goes on inside a text: it begins in any
    state as often as that occurs, and its first state doesn't count as a text's.
    """
    symbols, step, order = _by_length(sequences)
    opens = np.ones(len(sequences), bool) if opens is None else opens[order]
    first = np.where(opens[:, None], chain_.start, steady_states(chain_.move))
    emit = chain_.emit[symbols]
    states = len(chain_.start)
    ahead, scales = np.empty_like(emit), np.empty(len(symbols))
    for t in range(len(step) - 1):
        a, b = step[t], step[t + 1]
        now = (ahead[step[t - 1] : step[t - 1] + b - a] @ chain_.move if t else first) * emit[a:b]
        scales[a:b] = now.sum(axis=1)
        ahead[a:b] = now / scales[a:b, None]
    back = np.ones((step[-1] - step[-2], states))
    moves = np.zeros((states, states))
    for t in range(len(step) - 2, 0, -1):
        a, b = step[t], step[t + 1]
        seen = back * emit[a:b] / scales[a:b, None]
        before = ahead[step[t - 1] : a]
        moves += before[: b - a].T @ seen
        ahead[a:b] *= back
        back = np.concatenate([seen @ chain_.move.T, np.ones((len(before) - (b - a), states))])
    ahead[: step[1]] *= back
    emitted = np.stack([np.bincount(symbols, ahead[:, k], len(chain_.emit)) for k in range(states)], axis=1)
    return Chain(ahead[: step[1]][opens].sum(axis=0), moves * chain_.move, emitted)


class _WordCounts:
    """Adds up rows of counts by word, so that a task hands on each of its words once, or rarely more often."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, words: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Returns the sums so far, and starts anew, once there are too many words to hold."""
        self.parts.append((words, symbols, counts))
        self.held += len(words)
        if self.held <= HELD_WORDS:
            return None
        whole = self.sums()
        full = len(whole[0]) > HELD_WORDS // 2
        self.parts, self.held = ([], 0) if full else ([whole], len(whole[0]))
        return whole if full else None

    def sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, symbols, counts = (np.concatenate(c) for c in zip(*self.parts))
        words, index, place = np.unique(words, return_index=True, return_inverse=True)
        total = np.stack([np.bincount(place, column, len(words)) for column in counts.T], axis=1)
        return words, symbols[index], total


def _by_word(batch: pa.RecordBatch, own: int, first: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The texts with a number from ``first`` on for each word that shares a symbol; these words and their symbols."""
    codes = [np.frombuffer(c, "<u2") for c in batch.column("codes").to_pylist()]
    flat = np.concatenate(codes).astype(np.int32)
    at = np.flatnonzero(flat > own)
    words, index, place = np.unique(batch.column("shared").flatten().to_numpy(), return_index=True, return_inverse=True)
    symbols = flat[at[index]]
    flat[at] = first + place
    return np.split(flat, np.cumsum([len(c) for c in codes])[:-1]), words, symbols


def train_chain(encoded: DataFrame, vocabulary: Vocabulary, states: int = 6, rounds: int = 4, seed: int = 7) -> tuple[Chain, DataFrame]:
    """Fit by Baum-Welch over all texts that are not held out; counts add up across tasks.

    Also returns the last round's counts in each state for every ``word`` that shares a ``symbol``.
    """
    spark = encoded.sparkSession
    times = np.ones(1 + vocabulary.own + ENDINGS)
    times[0] += vocabulary.texts
    own, own_symbols = vocabulary.symbols <= vocabulary.own, vocabulary.own
    times[vocabulary.symbols[own]] += vocabulary.times[own]
    times[1 + vocabulary.own :] = vocabulary.ending_total
    prior = times / times.sum()
    random = np.random.default_rng(seed)
    emit = prior[:, None] * np.exp(random.normal(size=(len(prior), states)))
    chain_ = Chain(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    columns = [f"s{k}" for k in range(states)]
    schema = "word long, symbol int, " + ", ".join(f"{c} float" for c in columns)
    sums = [F.sum(c).alias(c) for c in columns]
    for step in range(rounds):
        last = step == rounds - 1
        shipped = spark.sparkContext.broadcast(chain_)  # at most OWN_SYMBOLS + ENDINGS + 1 rows

        def count(batches: Iterator[pa.RecordBatch], shipped=shipped, last=last) -> Iterator[pa.RecordBatch]:
            model, total, by_word = shipped.value, None, _WordCounts()

            def table(words: np.ndarray | None, symbols: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
                keys = pa.nulls(len(rows), pa.int64()) if words is None else pa.array(words)
                return pa.RecordBatch.from_arrays([keys, pa.array(symbols, pa.int32()), *map(pa.array, rows.T.astype(np.float32))], names=["word", "symbol", *columns])

            for batch in text_slices(batches, "codes", TRAIN_BYTES):
                if last:
                    codes, words, symbols = _by_word(batch, own_symbols, len(model.emit))
                    wide = Chain(model.start, model.move, np.concatenate([model.emit, model.emit[symbols]]))
                else:
                    codes, wide = [np.frombuffer(c, "<u2") for c in batch.column("codes").to_pylist()], model
                cuts = [(c, i) for c in codes for i in range(0, len(c), SEGMENT)]
                new = expected_counts(wide, [c[i : i + SEGMENT] for c, i in cuts], np.array([i == 0 for _, i in cuts]))
                if last:
                    if full := by_word.add(words, symbols, new.emit[len(model.emit) :]):
                        yield table(*full)
                    new.emit = new.emit[: len(model.emit)]
                total = new if total is None else Chain(total.start + new.start, total.move + new.move, total.emit + new.emit)
            if by_word.held:
                yield table(*by_word.sums())
            if total is not None:
                rows = np.concatenate([total.emit, total.move, total.start[None]])
                yield table(None, np.arange(len(rows)), rows)

        counts = encoded.where("not held_out").select("codes", "shared").mapInArrow(count, schema)
        if last:
            counts = materialize(counts.groupBy("word", "symbol").agg(*sums), "word-states")
        found = counts.groupBy("symbol").agg(*sums).toArrow()
        if not found.num_rows:
            break
        rows = np.empty((len(prior) + states + 1, states))
        rows[found["symbol"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], axis=1)
        emit = rows[: len(prior)] + prior[:, None]  # a symbol unseen in some state keeps a little of its overall share
        move, start = rows[len(prior) : -1] + 0.01, rows[-1] + 0.01
        chain_ = Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return chain_, counts.where("word is not null")


def score_texts(docs: DataFrame, held_out: Column, states: int = 6, rounds: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigram model) and ``score``, the latent model's log10 probability
    of the whole text. Words are case-folded for A-Z. A null text is just its
    end; a null ``held_out`` counts as false. Without training texts all words
    are unseen.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = materialize(count_words(training, "text"), "word-counts")
    vocabulary = build_vocabulary(counts, training.count())
    encoded = _encoded(docs, vocabulary, "doc_id", "text", F.col("held_out")).withColumn("row", F.monotonically_increasing_id())
    encoded = materialize(encoded, "encoded-texts")
    chain_, word_states = train_chain(encoded, vocabulary, states, rounds)
    columns = [f"s{k}" for k in range(states)]
    shared = np.zeros((len(chain_.emit), states))
    for row in word_states.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in columns]).collect():  # at most ENDINGS
        shared[row["symbol"]] = row[1:]
    lift = np.divide(shared.sum(axis=1, keepdims=True), shared, out=np.zeros_like(shared), where=shared > 0)
    # The shared words among those that every task knows already, with their counts in each state.
    known = np.flatnonzero(vocabulary.symbols > vocabulary.own)
    frequent = counts.where((F.col("times") >= vocabulary.least)).select("word")
    table = word_states.join(frequent, "word", "left_semi").select("word", *[F.col(c).cast("float") for c in columns]).toArrow()
    in_states = np.zeros((len(known), states), np.float32)
    in_states[np.searchsorted(vocabulary.words[known], table["word"].to_numpy())] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    shipped = docs.sparkSession.sparkContext.broadcast(  # SHIPPED_WORDS
        (chain_, lift, vocabulary.own, vocabulary.ending_total, vocabulary.words[known], in_states))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lift, own, ending_total, known, in_states = shipped.value
        for batch in text_slices(batches, "codes", SCORE_BYTES):
            codes, words, symbols = _by_word(batch, own, len(model.emit))
            found = [c.to_numpy() for c in batch.column("found").flatten().flatten()]
            counts = np.zeros((len(words), states))
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                counts = np.where((known[at] == words)[:, None], in_states[at], 0).astype(np.float64)
            place = np.searchsorted(words, found[0])
            counts[place] = np.stack(found[2:], axis=1)
            # Rare words were left out of the base score until now.
            log_times, is_rare = np.zeros(len(words)), np.zeros(len(words), np.int64)
            log_times[place], is_rare[place] = np.log10(found[1] + 1.0), 1
            tokens, texts = np.searchsorted(words, batch.column("shared").flatten().to_numpy()), pc.list_parent_indices(batch.column("shared")).to_numpy()
            more_times, more_known = (np.bincount(texts, values[tokens], batch.num_rows) for values in (log_times, is_rare))
            drawn = (counts * lift[symbols] + 1) / ending_total[symbols - own - 1][:, None]
            wide = Chain(model.start, model.move, np.concatenate([model.emit, model.emit[symbols] * drawn]))
            yield pa.RecordBatch.from_arrays([
                *map(batch.column, ("doc_id", "held_out", "n_tokens")),
                pa.array(batch.column("n_known").to_numpy() + more_known.astype(np.int64)),
                pa.array(batch.column("log_times").to_numpy() + more_times), pa.array(log10_likelihood(wide, codes)),
            ], names=["doc_id", "held_out", "n_tokens", "n_known", "log_times", "score"])

    # Of rarer words, one row for each text and word meets the table of all words; the counts found return to their text.
    seldom = counts.where(F.col("times") < vocabulary.least).select("word", "times").join(word_states, "word")
    pairs = encoded.select("row", F.explode(F.array_distinct("rare")).alias("word")).join(seldom, "word")
    found = pairs.groupBy("row").agg(F.collect_list(F.struct("word", "times", *[F.col(c).cast("float") for c in columns])).alias("found"))
    kept = ["doc_id", "held_out", "n_tokens", "n_known", "log_times", "codes", "shared", "found"]
    names = "doc_id long, held_out boolean, n_tokens long, n_known long, log_times double, score double"
    scored = encoded.drop("rare").join(found, "row", "left").select(kept).mapInArrow(score, names)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_times") - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)).alias("base_score"), "score")
