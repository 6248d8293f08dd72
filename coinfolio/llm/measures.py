"""Counts over whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import words

#: Words of a window that counts as repeated when the same text has it twice.
REPEAT_WINDOW = 8

_CONTINUED = words.bytes_in((0x80, 0xBF))  # later bytes of a character
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = words.bytes_in((0x41, 0x5A))
_DIGITS = words.bytes_in((0x30, 0x39))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))

COUNTS = ("n_words", "n_chars", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_stops")


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more for the same owner."""
    keys = words.mix(hashes + words.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Number of different hashes of each owner."""
    keys = words.mix(hashes + words.mix(owner.astype(np.uint64) + np.uint64(1)))
    return np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=texts)


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text, in whole numbers; all are 0 for a null text.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words in windows of
    ``REPEAT_WINDOW`` words that the text has more than once.
    """
    split = words.split(texts)
    n, data, hashes, owner = len(texts), split.data, words.word_hashes(split), split.text_of_word()

    def within(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[split.offsets])

    # A line ends at a line feed or with its text.
    feeds = np.flatnonzero(data == 0x0A)
    begins = np.union1d(feeds + 1, split.offsets[:-1])
    begins = begins[begins < len(data)]
    of = np.searchsorted(split.offsets, begins, side="right") - 1
    ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, begins)], split.offsets[of + 1])
    filled = np.searchsorted(split.start, ends) > np.searchsorted(split.start, begins)
    begins, ends, of = begins[filled], ends[filled], of[filled]
    lines = np.bincount(of, minlength=n)

    windows, places = words.window_hashes(hashes, split.bounds, REPEAT_WINDOW)
    again = places[_repeated(owner[places], windows)]
    inside = words.covered(again, again + REPEAT_WINDOW, len(hashes))
    chars = ~_CONTINUED[data]
    return {
        "n_words": np.diff(split.bounds), "n_chars": within(chars), "word_chars": within(chars & ~words.WHITE_SPACE[data]),
        "n_symbols": within(_SYMBOLS[data]), "n_dup_lines": lines - _distinct(of, words.range_hashes(data, begins, ends), n),
        "n_repeat_words": np.bincount(owner[inside], minlength=n), "n_lines": lines,
        "n_distinct_words": _distinct(owner, hashes, n), "n_upper": within(_UPPER[data]), "n_digits": within(_DIGITS[data]),
        "n_stops": within(_STOPS[data]),
    }


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of its ``text``, a row for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            found = counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                                             [*keep, *COUNTS])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{c} long" for c in COUNTS)])
    return docs.select(*keep, "text").mapInArrow(run, schema)
