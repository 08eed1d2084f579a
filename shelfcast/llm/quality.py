"""Quality classifier trained by co-training on two views of a document.

One view is the text, the other the page's metadata. Each has a naive Bayes
classifier of its own, calibrated on labelled documents kept aside. In every
round each classifier hands the documents it is surest about, with its verdict,
to the other one's training set. They weigh as much there as such verdicts
prove better than chance on the documents kept aside, so that a view that knows
nothing cannot spoil the other one. The calibrated odds of both add up to the
score of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices

FEATURES = 1 << 20
EVIDENCE = 25.0  # log-likelihood ratio from which a feature counts
STRONG = 3.0  # log-odds against a document from which a feature counts
SUREST = 0.1  # share of the documents of each class that a view is surest about
EDGE = b".,;:!?\"'()[]"


def text_features(text: str) -> np.ndarray:
    """Distinct words without case and edge punctuation, their beginnings and odd endings, and how repetitive and loud the text is."""
    raw = text.encode().split()
    distinct = set(raw)
    found = {w.lower().strip(EDGE) for w in distinct}
    found |= {b"\0end " + w[-3:] for w in distinct if not w[-1:].isalnum() and w[-1] < 128}
    found |= {b"\0start " + w[:n] for w in found for n in (4, 6) if len(w) > n}
    n = max(1, len(raw))
    found.add(b"\0again %d" % (10 * sum(map(eq, raw, raw[1:])) // n))
    found.add(b"\0capitals %d" % (10 * sum(map(bytes.isupper, distinct)) // max(1, len(distinct))))
    return _hashed(found)


def metadata_features(row: dict) -> np.ndarray:
    """Each column with its value; numbers by order of magnitude."""
    found = {f"{k}={v.bit_length() if isinstance(v, int) else v}".encode() for k, v in row.items()}
    return _hashed(found)


def _hashed(found: set[bytes]) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class View:
    """Weights of a view's features and the line that turns their sum into log-odds of a document to keep."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, rows: list[np.ndarray]) -> np.ndarray:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        totals = np.append(0, np.cumsum(self.weights[np.concatenate([np.zeros(0, np.int32), *rows])], dtype=np.float64))
        ends = np.cumsum(sizes)
        sums = np.round(totals[ends] - totals[ends - sizes], 6)  # equal documents are equal in any batch
        return self.slope * sums + self.shift


def _first_copies(rows: list[np.ndarray]) -> np.ndarray:
    """True for one document of each group whose four smallest features agree.

    Copies with small changes would otherwise turn the words of one bad document into evidence.
    """
    seen: dict[bytes, int] = {}
    for i, row in enumerate(rows):
        seen.setdefault(np.sort(row)[:4].tobytes(), i)
    first = np.zeros(len(rows), bool)
    first[list(seen.values())] = True
    return first


def _counts(rows: list[np.ndarray], good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """How many good and how many bad documents have each feature, and in the last column how many there are."""
    none = np.zeros(0, np.int32)
    found = [np.bincount(np.concatenate([none, *[r for r, s in zip(rows, side) if s]]), minlength=FEATURES) for side in (good, bad)]
    return np.stack([np.append(f, side.sum()) for f, side in zip(found, (good, bad))])


def _text_view(known: np.ndarray) -> View:
    """Naive Bayes over the features whose presence marks bad documents beyond chance.

    Features of good documents weigh nothing: any long text has most common
    words, and together they would outvote the few words that make it toxic.
    """
    counts, totals = known[:, :-1], np.maximum(1, known[:, -1])
    share = counts.sum(axis=0) / totals.sum()
    ratio = np.zeros(FEATURES)
    for count, total in zip(counts, totals):
        for part, expected in ((count, share), (total - count, 1 - share)):
            ratio += 2 * part * np.log(np.where(part > 0, part / total, 1) / np.where((part > 0) & (expected > 0), expected, 1))
    weights = np.log((counts[0] + 0.5) / (totals[0] + 1)) - np.log((counts[1] + 0.5) / (totals[1] + 1))
    return View(np.where((ratio >= EVIDENCE) & (weights < -STRONG), weights, 0).astype(np.float32))


def _metadata_view(known: np.ndarray) -> View:
    """Naive Bayes over all features, smoothed so that one never seen weighs nothing."""
    totals = np.maximum(1, known[:, -1:])
    good, bad = np.log((known[:, :-1] + totals / totals.sum()) / totals)
    return View((good - bad).astype(np.float32))


def _calibrate(view: View, rows: list[np.ndarray], good: np.ndarray) -> View:
    """Logistic regression of the labels on the view's sum, slightly held back, by Newton steps."""
    x = np.stack([np.maximum(View(view.weights).odds(rows), -8), np.ones(len(rows))], axis=1)
    line = np.array([0.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.5, 0.01])
        line = line + np.linalg.solve(curve, x.T @ (good - p) - np.array([0.5, 0.01]) * line)
    return View(view.weights, float(line[0]), float(line[1]))


@dataclass
class Verdicts:
    """The odds from which a view is surest that documents are good or bad, and what such verdicts weigh."""

    good_from: float
    bad_to: float
    weights: np.ndarray  # of good and bad verdicts, 0 (no better than chance) to 1 (always right)

    def split(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (odds >= self.good_from) & (odds > self.bad_to), (odds <= self.bad_to) & (odds < self.good_from)


def _surest(odds: np.ndarray, good: np.ndarray) -> Verdicts:
    """Judge a view's surest verdicts by labelled documents it was not trained on."""
    share = good.mean()
    found = Verdicts(*np.quantile(odds, [1 - SUREST * share, SUREST * (1 - share)]), np.zeros(2))
    for side, (chosen, right, chance) in enumerate(zip(found.split(odds), (good, ~good), (share, 1 - share))):
        n = chosen.sum()
        if n and chance < 1:
            hit = right[chosen].mean()
            least = (hit + 2 / n - 2 * np.sqrt(hit * (1 - hit) / n + 1 / n**2)) / (1 + 4 / n)  # Wilson's bound, two deviations
            found.weights[side] = max(0.0, (least - chance) / (1 - chance))
    return found


def _handed_over(docs: DataFrame, models: list[View], verdicts: list[Verdicts], sampled: np.ndarray) -> np.ndarray:
    """Counts that each view's training set gains by the other one's verdicts on all documents outside the sample.

    Every document is judged where it lies; only counts of features travel.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((models, verdicts, sampled))  # FEATURES weights a view and a bounded sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (by_text, by_page), (text_sure, page_sure), known = shipped.value
        total = np.zeros((2, 2, FEATURES + 1), np.int64)
        for batch in text_slices(batches, "words"):
            batch = batch.filter(pa.array(~np.isin(batch.column("key").to_numpy(), known)))
            texts = [text_features(t or "") for t in batch.column("words").to_pylist()]
            pages = [metadata_features(r) for r in batch.column("page").to_pylist()]
            for view, rows, sides in ((0, texts, page_sure.split(by_page.odds(pages))), (1, pages, text_sure.split(by_text.odds(texts)))):
                total[view] += _counts(rows, *sides)
        for view, teacher in enumerate((page_sure, text_sure)):
            total[view][teacher.weights == 0] = 0  # verdicts that weigh nothing need not travel
            at = np.flatnonzero(total[view].any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), view, np.int32)), pa.array(at.astype(np.int32)), *map(pa.array, total[view][:, at])], names=["view", "feature", "good", "bad"])

    counted = docs.mapInArrow(count, "view int, feature int, good long, bad long")
    found = counted.groupBy("view", "feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    handed = np.zeros((2, 2, FEATURES + 1), np.int64)
    for side, name in enumerate(("good", "bad")):
        handed[found["view"].to_numpy(), side, found["feature"].to_numpy()] = found[name].to_numpy()
    return handed


def _joined(known: np.ndarray, handed: np.ndarray, verdicts: Verdicts) -> np.ndarray:
    """Labelled counts and handed ones, which together never outweigh the labelled documents of their class."""
    scale = verdicts.weights * np.minimum(1, known[:, -1] / np.maximum(1, handed[:, -1]))
    return known + scale[:, None] * handed


@dataclass
class QualityModel:
    text: View
    metadata: View
    prior: float  # log-odds that both views already contain
    metadata_cols: tuple[str, ...]

    def odds(self, texts: list[np.ndarray], pages: list[np.ndarray]) -> np.ndarray:
        return self.text.odds(texts) + self.metadata.odds(pages) - self.prior


def train(
    docs: DataFrame, labels: DataFrame, good: Column, metadata_cols: tuple[str, ...] = ("lang", "source", "n_chars"),
    labelled_rows: int = 10_000, rounds: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Co-train on at most ``labelled_rows`` labels, spread over all by a hash, and on all other documents without theirs.

    ``good`` is an expression over ``labels``; where it is null the document counts as unlabelled.
    """
    marked = labels.select(F.col(id_col), good.alias("good")).where("good is not null").dropDuplicates([id_col])
    everything = docs.select(F.col(id_col), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("words"), F.struct(*metadata_cols).alias("page"))
    rows = everything.join(marked, id_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "words"):
            texts = [text_features(t or "") for t in batch.column("words").to_pylist()]
            pages = [metadata_features(r) for r in batch.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), batch.column("key"), *[pa.array(x, pa.list_(pa.int32())) for x in (texts, pages)]], names=["good", "key", "text", "page"])

    fold = F.pmod("key", F.lit(1_000_003))
    share = labelled_rows / max(labelled_rows, rows.count())
    chosen = rows.where(fold < share * 1_000_003).limit(labelled_rows)
    table = chosen.mapInArrow(features, "good boolean, key long, text array<int>, page array<int>").toArrow()
    views = [[row.values.to_numpy() for row in table.column(c)] for c in ("text", "page")]
    good_ = np.array(table.column("good").to_pylist(), bool)
    keys = table.column("key").to_numpy()
    aside = keys % 1_000_003 % 5 == 0
    fit = ~aside & _first_copies(views[0])
    if not fit.any() or not aside.any():
        none = View(np.zeros(FEATURES, np.float32))
        return QualityModel(none, none, 0.0, tuple(metadata_cols))
    kept_share = np.clip(good_[aside].mean(), 0.01, 0.99)
    labelled = [_counts(rows, fit & good_, fit & ~good_) for rows in views]
    held = [[r for r, a in zip(rows, aside) if a] for rows in views]

    def fitted(counts: list[np.ndarray]) -> list[View]:
        return [_calibrate(fit_view(c), rows, good_[aside]) for fit_view, c, rows in zip((_text_view, _metadata_view), counts, held)]

    models, teachers = fitted(labelled), None
    for _ in range(rounds - 1):
        verdicts = [_surest(model.odds(rows), good_[aside]) for model, rows in zip(models, held)]
        before, teachers = teachers, [m.weights if v.weights.any() else None for m, v in zip(models, verdicts)]
        if before and all(map(np.array_equal, before, teachers)):
            break  # the same verdicts again would change nothing
        handed = _handed_over(everything.drop(id_col), models, verdicts, keys)
        models = fitted([_joined(*x) for x in zip(labelled, handed, reversed(verdicts))])
    return QualityModel(*models, float(np.log(kept_share / (1 - kept_share))), tuple(metadata_cols))


def _judged(batches: Iterator[pa.RecordBatch], model: QualityModel, text_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in text_slices(batches, text_col):
        texts = [text_features(t or "") for t in batch.column(text_col).to_pylist()]
        pages = [metadata_features(r) for r in batch.select(list(model.metadata_cols)).to_pylist()]
        yield batch, model.odds(texts, pages)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``quality`` (probability that the document is worth keeping) and ``kept`` (at least one half).

    Every whole text is read. Null texts and metadata are values like any other.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a view

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, odds in _judged(batches, shipped.value, text_col):
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500)))), pa.array(odds >= 0)], names=["doc_id", "quality", "kept"])

    columns = [F.col(id_col).cast("long").alias(id_col), text_col, *[c for c in model.metadata_cols if c not in (id_col, text_col)]]
    return docs.select(*columns).mapInArrow(judge, "doc_id long, quality double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score`` keeps, with all their columns."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a view

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, odds in _judged(batches, shipped.value, text_col):
            yield batch.filter(pa.array(odds >= 0))

    return docs.mapInArrow(keep, docs.schema)
