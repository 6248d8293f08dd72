"""Benchmark passages in documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of words and every window into
shingles.  A window can only stand where all its shingles do, so it is enough
to join its rarest shingle: that is the whole prefix that exact containment
needs.  Documents send only runs of words in which enough known shingles follow
each other to hold a window.  What the join finds is bound to the place of the
shingle in its window and then compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .storage import stored

SHINGLE = 3
#: Bits of the table that tells tasks which shingles the items have; its size is fixed (2 MB) and a
#: fuller table only lets more runs pass to the join.
BITS = 1 << 24

_RUNS = "array<struct<length:int,start:long,words:array<long>>>"


def _size(length: int) -> int:
    """Words of a shingle in windows of ``length`` words."""
    return min(SHINGLE, length)


def _spot(shingles: np.ndarray, length: int) -> np.ndarray:
    return words.mix(shingles + np.uint64(length)) % np.uint64(BITS)


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            split = words.split(batch.column("text"), words.NOT_ALPHANUMERIC, lower=True)
            hashes, ids, length, held, shingles, spots = words.word_hashes(split), [], [], [], [], []
            for i, (low, high) in enumerate(zip(split.bounds[:-1], split.bounds[1:])):
                size = min(window, high - low)
                for at in range(low, high - size + 1) if size else ():
                    own = hashes[at:at + size]
                    found, _ = words.window_hashes(own, np.array([0, size]), _size(size))
                    ids.append(i)
                    length.append(size)
                    held.append(own.view(np.int64))
                    shingles.append(found.view(np.int64))
                    spots.append(_spot(found, size).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(ids, pa.int64())), pa.array(length, pa.int32()),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (held, shingles, spots))],
                ["item_id", "length", "words", "shingles", "spots"])
    return run


def _runs(known: np.ndarray, lengths: list[int]):
    """Of each document, its word count and the runs of words that may hold a window."""
    kind = pa.list_(pa.struct([("length", pa.int32()), ("start", pa.int64()), ("words", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            split = words.split(batch.column("text"), words.NOT_ALPHANUMERIC, lower=True)
            hashes, runs = words.word_hashes(split), [[] for _ in range(batch.num_rows)]
            for length in lengths:
                size = _size(length)
                shingles, places = words.window_hashes(hashes, split.bounds, size)
                spot = _spot(shingles, length)
                places = places[(known[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1]
                owner = np.searchsorted(split.bounds, places, side="right") - 1
                cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(owner) != 0)) + 1
                edges = np.concatenate([[0], cuts, [len(places)]])
                enough = length - size + 1
                for low, high in zip(edges[:-1], edges[1:]):
                    # Long runs go in parts, each window in one of them.
                    for at in range(low, high - enough + 1, 4 * length):
                        until = min(at + 4 * length, high - enough + 1) + length - 1 - at
                        first = places[at]
                        runs[owner[at]].append({"length": length, "start": first - split.bounds[owner[at]],
                                                "words": hashes[first:first + until].view(np.int64)})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(split.bounds)),
                                              pa.array(runs, kind)], ["doc_id", "n_words", "runs"])
    return run


def _known(windows: DataFrame) -> np.ndarray:
    """The table of shingles: ``BITS`` bits, whatever the number of items."""
    spots = windows.select(F.explode("spots").alias("spot"))
    parts = (spots.groupBy(F.shiftright("spot", 6).alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits"))).toPandas()
    known = np.zeros(BITS // 64, np.uint64)
    known[parts["part"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)
    return known


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_hit, items): the words of each document that benchmark windows cover.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters and digits
    (ASCII, lower-cased) and of any characters beyond ASCII.  A window is
    ``window`` consecutive words of an item, or all words of a shorter one.
    ``n_hit`` counts the document's words inside occurrences of windows and
    ``items`` lists the items they come from.  Null and empty texts have no
    words, and hit nothing.  Rows with one ``doc_id`` are one document to
    ``n_hit`` and ``items``, and are each returned; so are rows without one.
    """
    windows = stored(items.select("item_id", "text").mapInArrow(
        _item_windows(window), "item_id long, length int, words array<long>, shingles array<long>, spots array<long>"),
        "item-windows")
    lengths = [row.length for row in windows.select("length").distinct().orderBy("length").collect()]
    seen = stored(docs.select("doc_id", "text").mapInArrow(_runs(_known(windows), lengths),
                                                           f"doc_id long, n_words long, runs {_RUNS}"), "runs")
    runs = seen.where("size(runs) > 0").select("doc_id", F.inline("runs"))
    whole = windows.groupBy("length", "words").agg(F.first("shingles").alias("shingles"),
                                                   F.collect_set("item_id").alias("items"))
    # A shingle's place in a run, with the run's words around it.
    size = F.least(F.lit(SHINGLE), "length")
    placed = runs.select("*", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.xxhash64(F.slice("words", i, size)))).alias(
        "at", "shingle"))
    counts = placed.groupBy("length", "shingle").agg(F.count("*").alias("uses"))
    shingles = whole.select("length", "words", "items", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.xxhash64(F.slice("words", i, size)))).alias(
        "offset", "shingle"))
    rarest = (shingles.join(counts, ["length", "shingle"], "left").groupBy("length", "words", "items")
              .agg(F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("uses", F.lit(0)), "offset")).alias("key"))
              .select("length", "key.*", F.col("words").alias("wanted"), "items"))
    begin = F.col("at") - F.col("offset")
    hits = stored(placed.join(rarest, ["length", "shingle"])
                  .where((begin >= 0) & (begin + F.col("length") <= F.size("words")))
                  .where(F.slice("words", begin + 1, F.col("length")) == F.col("wanted"))
                  .select("doc_id", (F.col("start") + begin).alias("start"), "length", "items"), "hits")
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
               .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done")))
                                      .alias("n_hit")))
    named = hits.select(F.col("doc_id").alias("hit_id"), F.explode("items").alias("item")).groupBy("hit_id").agg(
        F.collect_set("item").alias("items"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id"))
    found = covered.join(named, same, "left").select("hit_id", "n_hit", "items")
    return seen.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def is_contaminated() -> Column:
    """Whether a row of ``contamination`` has any hit, on a twentieth of its words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
