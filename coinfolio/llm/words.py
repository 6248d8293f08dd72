"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes outside a set of ASCII separators, so UTF-8 text can
be split and hashed without decoding it.  Null texts have no words.  Texts are
handled a few megabytes at a time, whatever the size of the Arrow batch; one
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BLOCK = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_MULTIPLIER = 0xD6E8FEB86659FD93


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes between words: white space, or everything in ASCII but digits and lower-case letters.
WHITE_SPACE = bytes_in((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = bytes_in((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``, ordered by text and place.

    The words of text ``i`` are ``bounds[i]:bounds[i + 1]``, its bytes are
    ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``most`` bytes; one text may hold more."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of each text; with ``lower``, A-Z are read as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket or order them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if base not in cache or len(cache[base][0]) < n:
        size = max(n, _BLOCK)
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        cache[base] = tuple(both)
    powers, inverses = cache[base]
    return powers[:n], inverses[:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``start:end`` of each range; the ranges are ascending."""
    out = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(start, start[first] + _BLOCK)), first + 1)
        low, high = int(start[first]), int(end[last - 1])
        powers, inverses = _powers(_MULTIPLIER, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        a, b = start[first:last] - low, end[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * inverses[a]
        first = last
    return mix(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes in every task."""
    return range_hashes(words.data, words.start, words.end)


def window_places(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which words begin a run of ``size`` words inside one text."""
    fits = np.ones(max(int(bounds[-1]) - size + 1, 0), bool)
    for edge in range(1, size):  # a run may not pass the end of a text
        late = bounds[1:] - edge
        fits[late[(late >= bounds[:-1]) & (late < len(fits))]] = False
    return fits


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and the place of its first word."""
    fits = window_places(bounds, size)
    places = np.flatnonzero(fits)
    out = np.zeros(len(fits), np.uint64)
    factor = 1
    if size <= 16:
        for i in range(size):
            out += hashes[i:i + len(fits)] * np.uint64(factor)
            factor = factor * _WORD_MULTIPLIER % 2**64
    else:
        for low in range(0, len(fits), _BLOCK):
            high = min(low + _BLOCK, len(fits))
            part = hashes[low:high + size - 1]
            powers, inverses = _powers(_WORD_MULTIPLIER, len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers[:-1], out=sums[1:])
            out[low:high] = (sums[size:] - sums[:high - low]) * inverses[:high - low]
    return mix(out[places]), places


def covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in some range ``begin:end``."""
    return np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0
