"""Quality rules as a short-circuit cascade.

A text is kept if no rule rejects it. The rules' cost and the share of texts
that each rejects are measured on a sample, and they then run in order of
rejections per cost: most bad texts leave at the first cheap rule, and a text's
measures are taken only when a rule asks for them. The order changes the work,
never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of

SYMBOLS = "#*$%&|<>"
STRETCH = 2000
SAMPLED_CHARS = 100_000  # longer texts are judged like all others, but don't help to order the rules


class Measures:
    """What rules may ask about a text; each measure is taken once, when first used."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters between ASCII white space."""
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.encode().split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a run of three words found at least twice."""
        runs = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(runs)) == len(runs):
            return 0
        counts = Counter(runs)
        covered, total = 0, 0  # words before `covered` are counted
        for i, run in enumerate(runs):
            if counts[run] > 1:
                total += i + 3 - max(covered, i)
                covered = i + 3
        return total

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_distinct_words(self) -> int:
        """Distinct words of each stretch of ``STRETCH`` words, added up: long texts repeat words without being junk."""
        return sum(len(set(self.words[i : i + STRETCH])) for i in range(0, self.n_words, STRETCH))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_runs", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
FURTHER_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * (m.text.count("\n") + 1)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", lambda m: 10 * m.n_capitals > 4 * m.n_words),
    Rule("few_distinct_words", lambda m: 20 * m.n_distinct_words < m.n_words),
)


def order_rules(texts: list[str], rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """Rules by rejections per second on the sampled texts, each judged on what the rules before it leave."""
    left, open_, ordered = [Measures(t) for t in texts], list(rules), []
    while open_ and left:
        trials = []
        for rule in open_:
            fresh = [Measures(m.text) for m in left]
            began = time.perf_counter()
            stays = [not rule.rejects(m) for m in fresh]
            cost = time.perf_counter() - began
            trials.append(((len(stays) - sum(stays)) / max(cost, 1e-9), -cost, rule, stays))
        *_, rule, stays = max(trials, key=lambda t: t[:2])
        ordered.append(rule)
        open_.remove(rule)
        left = [m for m, s in zip(left, stays) if s]
    return (*ordered, *open_)


def _sampled_order(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int, text_col: str) -> tuple[Rule, ...]:
    """The cascade, from about ``sample_rows`` texts spread over the whole table by a hash, at most twice as many."""
    share = max(1, docs.count() // sample_rows)
    spread = (F.pmod(F.xxhash64(text_col), F.lit(share)) == 0) & (F.length(text_col) <= SAMPLED_CHARS)
    sample = docs.select(text_col).where(spread).limit(2 * sample_rows).collect()
    return order_rules([r[0] or "" for r in sample], rules)


def judge_texts(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES, measures: tuple[str, ...] = (),
    sample_rows: int = 500, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``kept`` and ``rejected_by``, the first rule in the cascade to reject the text.

    The cascade's order depends on measured times, so where several rules reject a
    text, ``rejected_by`` may name another of them in the next run; ``kept`` is always
    the same. ``measures`` names columns (bigint) to report for every text, rejected or
    not. A null text reads as empty.
    """
    cascade = _sampled_order(docs, rules, sample_rows, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            rejected, reported = [], [[] for _ in measures]
            for text in texts_of(batch, text_col):
                taken = Measures(text)
                rejected.append(next((r.name for r in cascade if r.rejects(taken)), None))
                for column, name in zip(reported, measures):
                    column.append(getattr(taken, name))
            rejected_by = pa.array(rejected, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), rejected_by.is_null(), rejected_by, *[pa.array(c, pa.int64()) for c in reported]],
                names=["doc_id", "kept", "rejected_by", *measures])

    schema = ", ".join(["doc_id long, kept boolean, rejected_by string", *[f"{m} long" for m in measures]])
    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(judge, schema)


def keep_passing(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES, sample_rows: int = 500, text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    cascade = _sampled_order(docs, rules, sample_rows, text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            measured = map(Measures, texts_of(batch, text_col))
            yield batch.filter(pa.array([not any(r.rejects(m) for r in cascade) for m in measured], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
