"""Ranked search over whole documents through bit-sliced Bloom signatures.

The index keeps, for blocks of documents, one bitmap for each place of their
signatures, so that a term's bitmaps say which documents of the block may have
it.  Signatures also tell how often a term may occur, in powers of two.  They
only err by promising too much: adding up the weights of a query's terms over
the bitmaps gives a score that no document exceeds.

A search first scores the most promising documents exactly.  The least score
that these need for a place in the result then excludes most others by their
bounds, and all that are left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from . import words
from .storage import stored

#: Signature places for each entry, at least, and how many of them one entry marks.
PLACES = 8
MARKS = 3
#: Entries say that a term occurs this often or more.
LEVELS = (1, 2, 4, 8)
#: Documents of one bitmap.
BLOCK = 512
#: About how many terms of queries are searched for at once; more queries go in several rounds.
QUERY_TERMS = 20_000
#: Documents that are scored first for each query, for each place in its result.
FIRST = 2


def _marks(terms: np.ndarray, level: int, places: int) -> np.ndarray:
    """The places that each term marks in signatures of a size."""
    seeds = words.mix(np.arange(level * MARKS + 1, (level + 1) * MARKS + 1, dtype=np.uint64))
    return (words.mix(terms + seeds[:, None]) % np.uint64(places)).astype(np.int64)


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms with their counts, as (text, term, count) by text and term, and the length of each text."""
    split = words.split(texts, words.NOT_ALPHANUMERIC, lower=True)
    terms, text = words.word_hashes(split), split.text_of_word()
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    return text[begins], terms[begins], np.diff(np.append(begins, len(terms))), np.diff(split.bounds)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.chunks(batches):
        text, terms, counts, lengths = _term_counts(batch.column("text"))
        entries = sum(np.bincount(text[counts >= level], minlength=len(lengths)) for level in LEVELS)
        size = np.ceil(np.log2(np.maximum(entries * PLACES, 64))).astype(np.int64)
        rows = []
        for power in np.unique(size[lengths > 0]):
            of_size = np.flatnonzero((size == power) & (lengths > 0))
            for low in range(0, len(of_size), BLOCK):
                docs = of_size[low:low + BLOCK]
                column = np.full(len(lengths), -1)
                column[docs] = np.arange(len(docs))
                bits = np.zeros((1 << power, len(docs)), bool)
                for level, least in enumerate(LEVELS):
                    held = np.flatnonzero((column[text] >= 0) & (counts >= least))
                    bits[_marks(terms[held], level, 1 << power), column[text[held]]] = True
                rows.append({"places": 1 << power, "doc_ids": batch.column("doc_id").take(pa.array(docs)).to_pylist(),
                             "lengths": lengths[docs], "slices": np.packbits(bits, axis=1).tobytes()})
        # Document counts of the chunk's terms go with its first block.
        found, docs_with = np.unique(terms, return_counts=True)
        for i, row in enumerate(rows):
            here = slice(None) if i == 0 else slice(0)
            yield pa.RecordBatch.from_pylist(
                [row | {"terms": found[here].view(np.int64), "term_docs": docs_with[here]}], _schema(batch.schema.field("doc_id").type))


def _schema(doc_id: pa.DataType) -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("terms", longs), ("term_docs", longs), ("places", pa.int64()), ("doc_ids", pa.list_(doc_id)), ("lengths", longs),
                      ("slices", pa.binary())])


def _arrow_type(docs: DataFrame) -> pa.DataType:
    return docs.select("doc_id").limit(0).toArrow().schema.field(0).type


def build_index(docs: DataFrame) -> DataFrame:
    """The signatures of all ``docs`` in blocks, with the number of documents for each term, written to the shared folder."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        _indexed, f"terms array<long>, term_docs array<long>, places long, doc_ids array<{doc_id}>, lengths array<long>, slices binary"),
        "signatures")


@dataclass
class Queries:
    """Terms of some queries with their weights, those of query ``i`` at ``bounds[i]:bounds[i + 1]``; sizes of the whole corpus."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    documents: int
    length: int
    doc_id: pa.DataType

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 25 + (75 * lengths * self.documents) // self.length


def _part(count: np.ndarray | int, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs ``count`` times adds to a score, for each unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _bounds(queries: Queries, row: dict) -> np.ndarray:
    """A score for each query and document of an index row that the document's own does not exceed."""
    terms, spread = np.unique(queries.terms, return_inverse=True)
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["places"], -1)
    lengths = np.array(row["lengths"], np.int64)
    norm, total, below = queries.norm(lengths), 0, 0
    for level, least in enumerate(LEVELS):
        marks = _marks(terms, level, row["places"])
        held = np.unpackbits(np.bitwise_and.reduce(slices[marks]), axis=1, count=len(lengths))
        summed = np.add.reduceat(queries.weights[:, None] * held[spread], queries.bounds[:-1], axis=0)
        # Without a next level, a term may be all that the document has.
        part = _part(LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.maximum(lengths, least), norm)
        total = total + summed * (part - below)
        below = part
    return total


def _promising(queries: Queries, most: int):
    """The documents of a task that have the highest bounds for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.bounds) - 1
        bounds, ids = np.zeros((size, 0), np.int64), np.zeros((size, 0), object)
        for batch in batches:
            for row in batch.to_pylist():
                own = np.empty(len(row["doc_ids"]), object)
                own[:] = row["doc_ids"]
                bounds = np.hstack([bounds, _bounds(queries, row)])
                ids = np.hstack([ids, np.broadcast_to(own, (size, len(own)))])
                if bounds.shape[1] > most:
                    top = np.argpartition(-bounds, most, axis=1)[:, :most]
                    bounds, ids = np.take_along_axis(bounds, top, 1), np.take_along_axis(ids, top, 1)
        query, place = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(ids[query, place].tolist(), queries.doc_id),
                                          pa.array(bounds[query, place])], ["query", "doc_id", "score"])
    return run


def _not_excluded(queries: Queries, least: np.ndarray):
    """Documents whose bound for some query is ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left = np.flatnonzero((_bounds(queries, row) >= least[:, None]).any(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][i] for i in left], queries.doc_id)], ["doc_id"])
    return run


def _exact(queries: Queries, least: np.ndarray):
    """The scores of whole texts for every query that are ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, spread = np.unique(queries.terms, return_inverse=True)
        for batch in words.chunks(batches):
            for low in range(0, batch.num_rows, BLOCK):
                docs = batch.slice(low, BLOCK)
                text, terms, counts, lengths = _term_counts(docs.column("text"))
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                own = known[at] == terms
                text, at, counts = text[own], at[own], counts[own]
                parts = np.zeros((len(lengths), len(known)), np.int64)
                parts[text, at] = _part(counts, queries.norm(lengths)[text])
                scores = np.add.reduceat(parts[:, spread] * queries.weights, queries.bounds[:-1], axis=1)
                doc, query = np.nonzero(scores >= least)
                yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), docs.column("doc_id").take(pa.array(doc)),
                                                  pa.array(scores[doc, query])], ["query", "doc_id", "score"])
    return run


def _best(scores: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    wanted = wanted.select(F.col("doc_id").alias("wanted"))
    return (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
            .mapInArrow(_exact(queries, least), f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.chunks(batches):
        text, terms, counts, _ = _term_counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("number").take(pa.array(text)), pa.array(terms.view(np.int64)), pa.array(counts)],
                                         ["number", "term", "repeats"])


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents that match the text of each item best.

    Terms are runs of digits, letters (A-Z as a-z) and characters outside ASCII.
    A term weighs the more the fewer of ``docs`` have it, and counts for less
    each further time that a document repeats it and the longer the document is;
    all scores are whole numbers.  Documents that share no weighty term with an item are
    not in its result.  Equal scores are ranked by ``doc_id``, null last.

    Rows with the same ``doc_id``, and items with the same ``item_id``, are each
    treated as they stand.  Null and empty texts have no terms; items without
    terms, and all items of an empty corpus, have no rows.
    """
    spark, doc_id = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    index = build_index(docs)
    numbered = stored(items.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()), "queries")
    asked = stored(numbered.select("number", "text").mapInArrow(_query_terms, "number long, term long, repeats long"), "query-terms")
    documents, length = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    known = bounded_broadcast(asked.select("term").distinct(), basis=asked)
    common = (index.select(F.explode(F.arrays_zip("terms", "term_docs")).alias("of")).select("of.terms", "of.term_docs")
              .join(known, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("term_docs").alias("n_docs")))
    weight = F.floor(1000 * F.log((F.lit(2.0) * (documents or 0) + 2) / (2 * F.col("n_docs") + 1)))
    weighed = stored(asked.join(common, "term").select("number", "term", (weight * F.col("repeats")).alias("weight")).where("weight > 0"), "weights")

    blocks = index.select("places", "doc_ids", "lengths", "slices")
    rounds, results = -(-weighed.count() // QUERY_TERMS), []
    for turn in range(rounds):
        own = weighed.where(F.pmod(F.xxhash64("number"), F.lit(rounds)) == turn).orderBy("number", "term").toArrow()
        if not own.num_rows:
            continue
        numbers, begins = np.unique(own.column("number").to_numpy(), return_index=True)
        queries = Queries(own.column("term").to_numpy().view(np.uint64), own.column("weight").to_numpy(), np.append(begins, own.num_rows),
                          documents, length, _arrow_type(docs))
        first = _best(blocks.mapInArrow(_promising(queries, FIRST * most), f"query int, doc_id {doc_id}, score long"), FIRST * most)
        tried = _scored(docs, F.broadcast(first.select("doc_id").distinct()), queries, np.ones(len(numbers), np.int64))
        least = np.ones(len(numbers), np.int64)
        for row in _best(tried, most).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == most).collect():
            least[row["query"]] = row["score"]
        left = stored(blocks.mapInArrow(_not_excluded(queries, least), f"doc_id {doc_id}").distinct(), "candidates")
        named = spark.createDataFrame(list(enumerate(numbers.tolist())), "query int, number long")
        results.append(_best(_scored(docs, bounded_broadcast(left), queries, least), most).join(F.broadcast(named), "query"))
    if not results:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {doc_id}, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.join(numbered, "number").select("item_id", "rank", "doc_id", "score")
