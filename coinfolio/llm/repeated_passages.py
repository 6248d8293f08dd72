"""Removal of passages that an earlier document already holds.

The search doubles its length level by level.  At the first length, some
windows of words are chosen by their content (the least hash among neighbours,
so that equal passages choose equal windows), and only those that occur in
several documents go on.  Where they stand, windows of twice the length are
formed, and again only repeated ones survive, until the wanted length is
reached.  Few windows of unrepeated text ever leave the task that read it.
Whole copies of an earlier document are found first and form no long windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .storage import stored

_KEY = ["doc_id", "digest"]
#: A window is common if it makes up one part in so many of all windows, or more; so there are this many at most.
PARTS = 1000
#: Tasks that the rows of a common window are dealt to.
SPREAD = 32


def _lengths(window: int) -> list[int]:
    """Window lengths of the levels, the last being ``window``; each at most twice the one before."""
    lengths = [window]
    while lengths[0] > 25:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every ``width`` neighbouring values."""
    out, span = values, 1
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return out if span == width else pick(out[:len(values) - width + 1], out[width - span:])


def _rows(batch: pa.RecordBatch, owner: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(rows), batch.column("digest").take(rows),
         pa.array(places.astype(np.int32)), batch.column("common").take(rows)], ["window", "doc_id", "digest", "place", "common"])


_WINDOWS = "window long, doc_id long, digest long, place int, common boolean"


def _chosen(length: int, reach: int):
    """Windows of ``length`` words, at least one in every ``reach`` words that one text has in a row."""
    width = reach - length + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            split = words.split(batch.column("text"))
            hashes = words.word_hashes(split)
            found, places = words.window_hashes(hashes, split.bounds, length)
            whole = np.flatnonzero(words.window_places(split.bounds, reach))
            if not len(whole):
                continue
            dense = np.full(len(hashes), 2**64 - 1, np.uint64)
            dense[places] = found
            least = np.zeros(len(hashes) + width - 1, np.uint64)
            least[whole + width - 1] = _sliding(dense, width, np.minimum)[whole]
            chosen = places[_sliding(least, width, np.maximum)[places] == found]
            owner = np.searchsorted(split.bounds, chosen, side="right") - 1
            yield _rows(batch, owner, dense[chosen], chosen - split.bounds[owner])
    return run


def _longer(length: int, before: int, first: bool):
    """Windows of ``length`` words at places where windows of ``before`` words were repeated.

    After the first level, whose windows are a choice, these are all windows
    that hold a repeated one; later, those that begin and end with one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(_with_places(batches)):
            split = words.split(batch.column("text"))
            marks = np.zeros(len(split.start) + 1, bool)
            places = _places(batch, split.bounds)
            step = length - before
            if first:
                near = words.covered(np.maximum(places - step, 0), places + 1, len(marks))
            else:
                marks[places] = True
                near = np.append(marks[:-step] & marks[step:], np.zeros(step, bool))
            found, starts = words.window_hashes(words.word_hashes(split), split.bounds, length)
            keep = near[starts]
            found, starts = found[keep], starts[keep]
            owner = np.searchsorted(split.bounds, starts, side="right") - 1
            yield _rows(batch, owner, found, starts - split.bounds[owner])
    return run


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch.column("places").is_valid())


def _places(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """The places of all texts as word numbers of the whole batch."""
    lists = batch.column("places")
    counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    return lists.flatten().to_numpy() + np.repeat(bounds[:-1], counts)


def _without(length: int):
    """Each text without the words that windows at its places cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            split = words.split(batch.column("text"))
            total = np.diff(split.bounds)
            copies = batch.column("copy").to_numpy(zero_copy_only=False) & (total >= length)
            places = _places(batch, split.bounds)
            kept = ~(words.covered(places, places + length, len(split.start)) | np.repeat(copies, total))
            left = np.concatenate([[0], np.cumsum(kept)])[split.bounds]
            texts = _joined(split, kept, left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total), pa.array(total - np.diff(left)), texts],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def _joined(split: words.Words, kept: np.ndarray, left: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end = split.start[kept], split.end[kept]
    last = np.zeros(len(start), bool)
    last[left[1:][np.diff(left) > 0] - 1] = True
    data = np.append(split.data, np.uint8(0))
    data[end[~last]] = 0x20  # a separator stands there
    marks = np.zeros(len(data) + 1, np.int8)
    marks[start] += 1
    marks[end + ~last] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(end - start + ~last)])[left]
    return pa.StringArray.from_buffers(len(left) - 1, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[inside]))


def _found_earlier(windows: DataFrame, begins: bool) -> DataFrame:
    """The windows that several documents have, with the ``first`` of these.

    Where the search ``begins``, counts tell which windows are common; longer ones may be if they stand in a document
    that has a common one.  Their rows are dealt to ``SPREAD`` tasks, each of which gets a copy of the window's first document.
    """
    repeated = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("common").alias("common"),
                                              *([F.count("*").alias("n")] if begins else [])).where("first < last"))
    if begins:
        repeated = stored(repeated, "repeated").withColumn("common", F.col("n") >= windows.count() / PARTS)
        common = repeated.where("common").select("window", "common")
        windows = windows.drop("common").join(F.broadcast(common), "window", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    repeated = repeated.select("window", "first", F.explode(F.sequence(
        F.lit(0), F.when(F.col("common"), SPREAD - 1).otherwise(0))).alias("part"))
    part = F.when(F.col("common"), F.pmod(F.hash("doc_id", "place"), F.lit(SPREAD))).otherwise(0)
    return windows.withColumn("part", part).join(repeated, ["window", "part"])


def _copies(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of documents whose whole text an earlier one has."""
    same = ["digest", "check", "size"]
    texts = docs.where("doc_id is not null").select(
        "doc_id", "digest", F.crc32(F.col("text").cast("binary")).alias("check"), F.length("text").alias("size"))
    first = texts.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(first, same).where("first < doc_id").select(*_KEY).distinct()


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text): texts without passages that documents of smaller id hold.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A word is
    a run without white space.  It is removed if it lies in ``window``
    consecutive words that also stand in a document with a smaller ``doc_id``,
    whatever is removed there.  The words left are joined by single spaces.
    A null text has no words and becomes empty.  Rows with the same ``doc_id``
    remove nothing from each other, and nothing is removed from a document
    without ``doc_id``.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    lengths = _lengths(window)
    windows = docs.withColumn("common", F.lit(False)).mapInArrow(_chosen(lengths[0], lengths[1] if len(lengths) > 1 else lengths[0]), _WINDOWS)
    copies = stored(_copies(docs), "copies")
    for level, length in enumerate(lengths):
        last = length == window
        windows = windows if level else stored(windows, "windows")
        found = _found_earlier(windows, level == 0)
        found = found.where("first < doc_id") if last else found
        near = found.groupBy(*_KEY).agg(F.collect_set("place").alias("places"), F.max("common").alias("common"))
        if level == 0:
            near = near.join(copies, _KEY, "left_anti")
        near = near.withColumn("copy", F.lit(False))
        if last:
            near = near.unionByName(copies.select("*", F.array().cast("array<int>").alias("places"), F.lit(False).alias("common"),
                                                   F.lit(True).alias("copy")))
        # Left joins keep both uses of the texts alike, so that they are shuffled once.
        placed = docs.join(near, _KEY, "left").select("doc_id", "digest", "text", "places", "common", F.coalesce("copy", F.lit(False)).alias("copy"))
        if not last:
            windows = placed.mapInArrow(_longer(lengths[level + 1], length, level == 0), _WINDOWS)
    return placed.mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, text string")
