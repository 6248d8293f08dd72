"""How the vocabulary of each source differs from its language and from other sources.

Tasks count terms by packing them into integers: a term of up to 8 bytes is one
64-bit number, one of up to 16 bytes two of them.  These are radix-sorted and
counted in runs.  Longer terms are sorted as bytes, those of one length
together.  Only counts leave a task, and Spark adds them up by source and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .storage import stored

#: Bytes between terms: everything in ASCII but letters.
NOT_LETTERS = words.bytes_in((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Shares count parts of this whole, and each count is raised by ``SMOOTHING``.
WHOLE = 1_000_000_000
SMOOTHING = 5
#: Shares that are compared with each other at once in a task.
_CELLS = 1 << 20

_ONES = np.uint64(2**64 - 1)


def pack(data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> list[np.ndarray]:
    """Byte ranges of at most ``8 * width`` bytes as ``width`` numbers each, which sort as the bytes do."""
    padded = np.concatenate([data, np.zeros(8 * width, np.uint8)])
    at = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    columns = []
    for i in range(width):
        left = np.clip(length - 8 * i, 0, 8).astype(np.uint64)
        drop = _ONES >> np.minimum(left * np.uint64(8), np.uint64(63))
        drop[left == 8] = 0
        columns.append(at[np.minimum(start + 8 * i, len(at) - 1)].astype(np.uint64) & ~drop)
    return columns


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit columns, the first of them the leading one; 16 bits are sorted at a time."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 64, 16):
            digit = (column >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(columns: list[np.ndarray], order: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first row of each run of equal columns, its length, and how many texts it comes from."""
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([column[order[1:]] != column[order[:-1]] for column in columns])
    text = text[order]
    other = new.copy()
    other[1:] |= text[1:] != text[:-1]
    begins = np.flatnonzero(new)
    return order[begins], np.diff(np.append(begins, len(order))), np.add.reduceat(other.astype(np.int64), begins)


def _strings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(length)])
    places = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.chunks(batches):
        split = words.split(batch.column("text"), NOT_LETTERS, lower=True)
        lang, source = (pc.dictionary_encode(batch.column(name)) for name in ("lang", "source"))
        text = split.text_of_word()
        group = (lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary))
                 + source.indices.to_numpy().astype(np.uint64))[text]
        length = split.end - split.start
        found = []
        for width, held in ((1, length <= 8), (2, (length > 8) & (length <= 16))):
            rows = np.flatnonzero(held)
            if len(rows):
                columns = [group[rows], *pack(split.data, split.start[rows], length[rows], width)]
                first, n, docs = _runs(columns, radix_order(columns), text[rows])
                found.append((rows[first], n, docs))
        for size in np.unique(length[length > 16]):
            rows = np.flatnonzero(length == size)
            terms = split.data[split.start[rows][:, None] + np.arange(size)].view(f"S{size}").ravel()
            order = np.argsort(terms, kind="stable")
            order = order[np.argsort(group[rows][order], kind="stable")]
            first, n, docs = _runs([group[rows], terms], order, text[rows])
            found.append((rows[first], n, docs))
        if found:
            first, n, docs = (np.concatenate(part) for part in zip(*found))
            owner = pa.array(text[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(owner), batch.column("source").take(owner),
                 _strings(split.data, split.start[first], length[first]), pa.array(n), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each source has each term, and in how many documents.

    Terms are runs of letters and of characters outside ASCII, with A-Z as a-z.
    Nulls in ``text``, ``lang`` and ``source`` are read as empty strings.
    """
    rows = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, size: Column) -> Column:
    """The smoothed share of a count in ``size``, in parts of ``WHOLE``, rounded down, and one part more; exact at any size."""
    parts = F.call_function("div", (n + SMOOTHING).cast("decimal(19,0)") * F.lit(WHOLE), size.cast("decimal(19,0)"))
    return parts + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, the summed differences of the shares in every two places of its rows."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            rows = batch.filter(pc.equal(batch.column("lang"), lang)).column("shares")
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            sources = shares.shape[1]
            sums = np.zeros((sources, sources), np.int64)
            step = max(_CELLS // sources, 1)
            for low in range(0, len(shares), step):
                part = shares[low:low + step]
                for i in range(sources - 1):
                    sums[i, i + 1:] += np.abs(part[:, i + 1:] - part[:, i:i + 1]).sum(axis=0)
            one, other = np.triu_indices(sources, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(one), pa.string()), pa.array(one.astype(np.int32)), pa.array(other.astype(np.int32)),
                 pa.array(sums[one, other])], ["lang", "one", "other", "value"])


def _between_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far the shares of every other source of the language are from those of ``source``."""
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sources"))
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.col("counts")[s["source"]], F.lit(0)), s["size"]))
    apart = (counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
             .join(sources, "lang").select("lang", shares.alias("shares"))
             .mapInArrow(_distances, "lang string, one int, other int, value long")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = apart.union(apart.select("lang", "other", "one", "value"))
    pairs = (sources.select("lang", F.posexplode("sources.source").alias("one", "source"), "sources")
             .select("lang", "one", "source", F.posexplode("sources.source").alias("other", "item")).where("one != other"))
    return (pairs.join(both, ["lang", "one", "other"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    A language keeps the terms that ``least_docs`` of its documents have.  The
    share of a kept term in a source is ``1 + floor(WHOLE * (n + 5) / (all + 5 *
    terms))``, where ``all`` counts the kept terms of the source.  Part ``pair``
    has, for every other source of the language, the sum of the differences of
    all shares; it is 0 if the language keeps no term.  Part ``term`` has the
    ``top_terms`` terms whose share in the source exceeds that in the language
    the most.  Ranks begin at 1 with the largest value; ties are in the order of
    ``item``.  Nulls are read as empty strings, so documents without a language or a
    source make groups of their own.  An empty table has no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "lang_n"))
    counts = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")
    languages = (counts.select("lang", "term", "lang_n").distinct().groupBy("lang")
                 .agg(F.sum("lang_n").alias("lang_size"), F.count("*").alias("terms")))
    groups = (docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
              .join(languages, "lang", "left")
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left"))
    added = F.coalesce(F.col("terms") * SMOOTHING, F.lit(0))
    groups = stored(groups.select("lang", "source", (F.coalesce("size", F.lit(0)) + added).alias("size"),
                                  (F.col("lang_size") + added).alias("lang_size")), "source-sizes")
    more = _share(F.col("n"), F.col("size")) - _share(F.col("lang_n"), F.col("lang_size"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (
        _between_sources(counts, groups),
        counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0"))]
    return (ranked[0].withColumn("part", F.lit("pair"))
            .union(ranked[1].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
