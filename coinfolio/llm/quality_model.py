"""Text quality as a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature and one for each of a
few pairs of features.  The tables are learned by boosting shallow trees in
cycles, one table at a time, so that each feature explains what the others
leave.  A text is scored by finding its bins and adding the entries.

Features are counts over the whole text, and how its characters follow each
other (see ``characters``), which tells texts apart that only look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from . import characters, words
from .measures import counts
from .storage import stored

BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 150
RATE = 0.15
#: Hessian weight below which no leaf is made.
LEAST_LEAF = 3.0
#: Values that ``features`` gives for each text.
FEATURES = 12


def features(texts: pa.Array, halves: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """One row of features for each text; ``halves`` and ``tables`` are those of ``characters``."""
    c = {name: column.astype(float) for name, column in counts(texts).items()}
    n, chars, lines = (np.maximum(c[x], 1) for x in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / n, c["n_symbols"] / n, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / n, n / lines, c["n_distinct_words"] / n, c["n_upper"] / chars,
                     c["n_digits"] / chars, c["n_stops"] / n, *characters.scores(texts, halves, tables)], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``pairs`` are the feature numbers of the tables in ``joint``."""

    edges: list[np.ndarray]
    wide_edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    joint: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row."""
        total = np.full(len(x), self.start)
        for table, bins in zip(self.single, _binned(x, self.edges)):
            total += table[bins]
        wide = _binned(x, self.wide_edges)
        for table, (a, b) in zip(self.joint, self.pairs):
            total += table[wide[a], wide[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.where(h >= LEAST_LEAF, g * g / (h + 1), -np.inf)


def _step(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The values that a tree of a few leaves gives to the bins of one feature."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-6, None, 0)
        for part in parts:
            low, high = part
            a, b = np.cumsum(g[low:high])[:-1], np.cumsum(h[low:high])[:-1]
            if len(a):
                whole_g, whole_h = g[low:high].sum(), h[low:high].sum()
                gains = _gain(a, b) + _gain(whole_g - a, whole_h - b) - whole_g**2 / (whole_h + 1)
                at = int(np.argmax(gains))
                if gains[at] > best[0]:
                    best = (gains[at], part, low + at + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(g))
    for low, high in parts:
        out[low:high] = g[low:high].sum() / (h[low:high].sum() + 1)
    return out


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once, and its gain."""
    best, out = 0.0, np.zeros(g.shape)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            cells = [(slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)), (slice(i, None), slice(0, j)),
                     (slice(i, None), slice(j, None))]
            sums = [(g[c].sum(), h[c].sum()) for c in cells]
            gain = sum(a * a / (b + 1) for a, b in sums)
            if gain > best:
                best, out = gain, np.zeros(g.shape)
                for c, (a, b) in zip(cells, sums):
                    out[c] = a / (b + 1)
    return best, out


def fit(x: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and labels (0 or 1); without both labels, all scores are alike."""
    edges, wide_edges = (_edges(x, n) if len(x) else [np.zeros(0)] * x.shape[1] for n in (BINS, PAIR_BINS))
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    single, total = np.zeros((x.shape[1], BINS)), np.full(len(x), start)
    bins, wide = _binned(x, edges), _binned(x, wide_edges)
    pairs: list[tuple[int, int]] = []
    joint = np.zeros((0, PAIR_BINS, PAIR_BINS))
    if not 0 < good.sum() < len(good):
        return AdditiveModel(edges, wide_edges, start, single, pairs, joint)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return np.bincount(at, good - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(CYCLES):
        for f, at in enumerate(bins):
            step = RATE * _step(*sums(at, BINS))
            single[f] += step
            total += step[at]
    both = {(a, b): wide[a] * PAIR_BINS + wide[b] for a, b in combinations(range(x.shape[1]), 2)}
    square = lambda at: [s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(at, PAIR_BINS**2)]
    pairs = sorted(both, key=lambda pair: -_quarters(*square(both[pair]))[0])[:PAIRS]
    joint = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 5):
        for table, pair in zip(joint, pairs):
            step = RATE * _quarters(*square(both[pair]))[1]
            table += step
            total += step.ravel()[both[pair]]
    return AdditiveModel(edges, wide_edges, start, single, pairs, joint)


def _measured(docs: DataFrame, tables: np.ndarray) -> DataFrame:
    """(doc_id, features) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            found = features(batch.column("text"), batch.column("half").to_numpy(), tables)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(found), pa.list_(pa.float64()))],
                                             ["doc_id", "features"])
    return docs.select("doc_id", "text", characters.half().alias("half")).mapInArrow(run, "doc_id long, features array<double>")


def _scored(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, len(model.edges))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])
    return measured.mapInArrow(run, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, most_training_rows: int = 50_000) -> DataFrame:
    """(doc_id, score) for each document: the probability that its text is good.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; others are ignored).  Only the text is an input.
    Character sequences are counted in all labelled documents.  The model is
    fitted on these, or on a sample of about ``most_training_rows`` of them,
    chosen by a hash of the ``doc_id``, where there are more.  Null and empty
    texts are scored as texts without words.
    """
    labelled = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    tables = characters.learn(docs.select("doc_id", "text").join(bounded_broadcast(labelled), "doc_id"))
    measured = stored(_measured(docs, tables), "features")
    parts = 1 << 20
    share = min(1.0, most_training_rows / max(labelled.count(), 1))
    rows = (measured.join(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share * parts), "doc_id")
            .orderBy("doc_id").toPandas())
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, FEATURES))
    return _scored(measured, fit(x, rows["quality"].to_numpy(float)))
