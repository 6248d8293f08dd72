"""How the characters of a text follow each other, compared with good and bad texts.

Each character is predicted from the two before it, by counts from labelled
texts.  Texts are parted in two halves by a hash, and each half is judged by the
counts of the other one.  So no text, nor a copy of it, vouches for itself, and
texts with and without a label are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

#: Kinds of bytes that are told apart; the later bytes of a character count like characters.
KINDS = 64
#: Weight of what all labelled texts say, in occurrences, where one label has few.
PRIOR = 16.0


def _kinds() -> np.ndarray:
    """The kind of each byte: letters in one case, white space, digits, stops, other ASCII, and 32 kinds beyond ASCII."""
    byte = np.arange(256)
    letter = words.bytes_in((0x41, 0x5A), (0x61, 0x7A))
    stop = np.isin(byte, np.frombuffer(b".,;:!?'\"()-", np.uint8))
    return np.select([byte >= 0x80, letter, words.WHITE_SPACE, words.bytes_in((0x30, 0x39)), stop],
                     [32 + byte % 32, byte % 32, 0, 27, 28], 29).astype(np.int32)


_KIND = _kinds()


def half() -> Column:
    """The half (0 or 1) of a row's ``text``."""
    return F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")


def _triples(data: np.ndarray) -> np.ndarray:
    """The kinds of each byte and the two after it, as one number."""
    kind = _KIND[data]
    return (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]


def count_triples(texts: pa.Array, group: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of texts has each triple, a row for each group."""
    data, offsets = words.text_bytes(texts)
    if len(data) < 3:
        return np.zeros((groups, KINDS**3), np.int64)
    inside = np.ones(len(data), bool)
    inside[offsets[1:] - 1] = inside[offsets[1:] - 2] = False  # a triple may not pass the end of a text
    cells = np.repeat(group, np.diff(offsets))[:-2] * KINDS**3 + _triples(data)
    return np.bincount(cells[inside[:-2]], minlength=groups * KINDS**3).reshape(groups, -1)


def _chances(counts: np.ndarray, prior: np.ndarray | float, weight: float) -> np.ndarray:
    """The chance of each third character after the first two."""
    counts = counts.reshape(KINDS, KINDS, KINDS)
    return (counts + weight * prior) / (counts.sum(axis=2, keepdims=True) + weight)


def tables(counts: np.ndarray) -> np.ndarray:
    """Scores of each triple by half: its surprise in good texts, and how much likelier good texts have it than bad ones.

    ``counts`` has the triples of half 0 (bad, good) and of half 1 (bad, good).
    """
    out = np.zeros((2, 2, KINDS**3), np.float32)
    for judged in (0, 1):
        bad, good = counts[2 - 2 * judged:4 - 2 * judged]
        both = _chances(bad + good, 1 / KINDS, KINDS)
        bad, good = (np.log(_chances(c, both, PRIOR)).ravel() for c in (bad, good))
        out[:, judged] = -good, good - bad
    return out


def learn(labelled: DataFrame) -> np.ndarray:
    """The ``tables`` of all rows of (text, quality); they have ``KINDS`` ** 3 cells each, however many texts there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, KINDS**3), np.int64)
        for batch in words.chunks(batches):
            total += count_triples(batch.column("text"), batch.column("part").to_numpy(), 4)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    parts = labelled.select("text", (2 * half() + F.col("quality").cast("int")).alias("part"))
    found = parts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(4 * KINDS**3)
    counts[found["cell"].to_numpy(int)] = found["n"]
    return tables(counts.reshape(4, -1))


def scores(texts: pa.Array, halves: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The mean of both scores over the triples of each text, 0 for texts without any; a row for each score."""
    data, offsets = words.text_bytes(texts)
    if len(data) < 3:
        return np.zeros((2, len(texts)))
    cells = np.repeat(halves, np.diff(offsets))[:-2] * KINDS**3 + _triples(data)
    first, last = np.minimum(offsets[:-1], len(cells)), np.maximum(offsets[1:] - 2, offsets[:-1])
    last = np.minimum(last, len(cells))
    sums = [np.concatenate([[0.0], np.cumsum(table.ravel()[cells], dtype=float)]) for table in tables]
    return np.stack([(s[last] - s[first]) / np.maximum(last - first, 1) for s in sums])
