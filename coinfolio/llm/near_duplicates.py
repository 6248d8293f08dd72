"""Near-duplicate documents through an LSH forest.

Each document becomes a set of word shingles and a signature of minimum
hashes.  Every tree of the forest sorts the documents by their signatures, read
in an order of its own, so that those with the longest common prefixes are
neighbours.  A document is compared with its neighbours: in a sparse region they share
little of their prefixes, in a crowded one much, so the depth adapts itself.

Neighbours with similar signatures form clumps, whose texts are brought
together to compare the full sets.  The first rounds of trees take all
documents.  Later rounds take those of crowded regions only, where more similar documents
may stand between two close versions than they are compared with, and go on until
nothing new is linked.  Documents that are linked already aren't compared again, so
a large group of copies costs little after the first round.

Documents with equal sets are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from . import words
from .components import components
from .storage import stored

#: Values of a signature, a byte each.
SIGNATURE = 128
#: Trees of one round, and rounds that take all documents.
TREES = 4
ROUNDS = 2
#: Rounds in a row that must link nothing new before crowded regions are left.
QUIET = 2
#: Neighbours on either side that a document is compared with in one tree.
REACH = 64
#: A region is crowded if neighbours farther away still have so many first values in common; by chance
#: that takes more than a hundred billion documents.
DEEP = 4
#: Most documents whose texts are compared in one place.
TOGETHER = 256
#: Signatures of a pair agree by this much less than its true similarity in under 10 of a million pairs, for limits of 0.8 and more.
MARGIN = 0.17

_FACTORS = words.mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
#: Sets are compared on so many shingles at a time.
_COLUMNS = 1 << 13


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    A text of fewer words than ``size`` has one shingle, of all its words; one
    without words has none.
    """
    split = words.split(texts, lower=True)
    hashes = words.word_hashes(split)
    found, places = words.window_hashes(hashes, split.bounds, size)
    owner = np.searchsorted(split.bounds, places, side="right") - 1
    counts = np.diff(split.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [words.window_hashes(hashes[split.bounds[i]:split.bounds[i + 1]], np.array([0, counts[i]]), counts[i])[0]
                 for i in short]
        found, owner = np.concatenate([found, *whole]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[first], owner[first]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A byte of each minimum hash, a row for each text that has shingles."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(filled), SIGNATURE), np.uint8)
    for i, factor in enumerate(_FACTORS):
        value = shingles * factor
        value ^= value >> np.uint64(32)
        value *= np.uint64(0x9E3779B97F4A7C15)
        out[:, i] = np.minimum.reduceat(value, filled) >> np.uint64(16)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as binary values."""
    places = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(rows))])


def _signature_rows(values: pa.Array) -> np.ndarray:
    return words.text_bytes(values)[0].reshape(len(values), SIGNATURE)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            counts = np.diff(bounds)
            has = counts > 0
            digests, signatures = [np.zeros(len(counts), np.uint64) for _ in range(2)], np.zeros((len(counts), SIGNATURE), np.uint8)
            if has.any():
                begins = bounds[:-1][has]
                digests[0][has] = np.add.reduceat(words.mix(shingles), begins)
                digests[1][has] = np.add.reduceat(words.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), begins)
                signatures[has] = _signatures(shingles, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests),
                 _binary(signatures)], ["doc_id", "n_shingles", "digest", "digest2", "signature"])
    return run


def _trees(first: int):
    """The signature of each document as the trees from ``first`` on read it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _signature_rows(batch.column("signature"))
            for tree in range(first, first + TREES):
                order = np.random.default_rng(tree).permutation(SIGNATURE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree, np.int32)), _binary(rows[:, order]), batch.column("doc_id"),
                     batch.column("component")], ["tree", "signature", "doc_id", "component"])
    return run


def _similar_neighbours(rows: np.ndarray, tree: np.ndarray, component: np.ndarray, known: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sorted rows whose signatures are similar and whose documents are not linked yet; not both before ``known``."""
    begins = np.concatenate([[False], (tree[1:] != tree[:-1]) | (rows[1:, 0] != rows[:-1, 0])])
    region, one, other = np.cumsum(begins), [], []
    for shift in range(1, REACH + 1):
        at = np.flatnonzero((region[shift:] == region[:-shift]) & (component[shift:] != component[:-shift]))
        at = at[at + shift >= known]
        at = at[(rows[at] == rows[at + shift]).sum(axis=1) >= least * SIGNATURE]
        one.append(at)
        other.append(at + shift)
    return np.concatenate(one), np.concatenate(other)


def _clumps(one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """The least row that each of ``size`` rows is linked with, over any number of pairs."""
    label = np.arange(size)
    while True:
        least = label.copy()
        np.minimum.at(least, one, label[other])
        np.minimum.at(least, other, label[one])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _meetings(least: float):
    """(region, doc_id): which documents are to be compared on their texts, from rows sorted by tree and signature.

    A clump of more than ``TOGETHER`` documents is cut into runs that overlap, so
    that neighbours meet in one of them.  Rows without a region name the documents of crowded regions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            known = 0 if held is None else held.num_rows
            held = table.slice(max(table.num_rows - REACH, 0))
            if table.num_rows < 2:
                continue
            tree, ids, component = (table.column(name).to_numpy() for name in ("tree", "doc_id", "component"))
            rows = _signature_rows(table.column("signature").chunk(0))
            far = np.flatnonzero((tree[REACH:] == tree[:-REACH]) & (rows[REACH:, :DEEP] == rows[:-REACH, :DEEP]).all(axis=1))
            if len(far):
                crowded = np.unique(ids[np.concatenate([far, far + REACH])])
                yield pa.RecordBatch.from_arrays([pa.nulls(len(crowded), pa.int64()), pa.array(crowded)], ["region", "doc_id"])
            one, other = _similar_neighbours(rows, tree, component, known, least)
            if not len(one):
                continue
            member = np.unique(np.concatenate([one, other]))
            label = _clumps(one, other, len(rows))[member]
            member = member[np.argsort(label, kind="stable")]
            begins = np.flatnonzero(np.diff(np.sort(label), prepend=-1))
            ends = np.append(begins[1:], len(member))
            pieces = []
            for low, high in zip(begins, ends):
                pieces += [(at, min(at + TOGETHER, high)) for at in range(low, max(high - REACH, low + 1), TOGETHER - REACH)]
            low, high = np.array(pieces).T
            first = np.cumsum(high - low) - (high - low)
            doc = ids[member[np.repeat(low - first, high - low) + np.arange((high - low).sum())]]
            # Trees that find the same clump name it alike.
            region = np.add.reduceat(words.mix(doc.view(np.uint64)), first)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(region.view(np.int64), high - low)), pa.array(doc)], ["region", "doc_id"])
    return run


def _by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole regions from batches sorted by region; the last region of a batch may go on in the next."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        region = table.column("region").to_numpy()
        cut = int(np.searchsorted(region, region[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    order = np.argsort(values, kind="stable")
    owner = owner[order]
    column = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], np.unique(column[several], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        here = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[owner[here], column[here] - low] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _confirmed(size: int, similarity: float):
    """Links between the documents of each region whose full sets are similar, as links to the first of each group."""
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_region(batches):
            ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
            region, sets = table.column("region").to_numpy(), []
            for part in words.chunks(table.select(["text"]).to_batches()):
                shingles, at = shingle_sets(part.column("text"), size)
                sets += [shingles[a:b] for a, b in zip(at[:-1], at[1:])]
            edges = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1).tolist(), len(region)]
            large, small = [], []
            for low, high in zip(edges[:-1], edges[1:]):
                if high - low < 2:
                    continue
                shared, own = _shared(sets[low:high]), np.array([len(own) for own in sets[low:high]])
                linked = 100 * shared >= percent * (own[:, None] + own - shared)
                group = _clumps(*np.nonzero(linked & (own > 0)), high - low)
                for first in np.unique(group):
                    members = low + np.flatnonzero(group == first)
                    if len(set(component[members])) > 1:
                        large += ids[members].tolist()
                        small += [ids[members].min()] * len(members)
            yield pa.RecordBatch.from_arrays([pa.array(large, pa.int64()), pa.array(small, pa.int64())], ["a", "b"])
    return run


def _grouped(docs: DataFrame, documents: DataFrame, size: int, similarity: float) -> DataFrame | None:
    """(node, component) for ``documents`` that have similar ones; none if no document has."""
    grouped, searched, crowded, quiet = None, documents, None, 0
    for turn in count():
        rows = searched.withColumn("component", F.col("doc_id")) if grouped is None else (
            searched.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        meetings = stored(
            rows.mapInArrow(_trees(turn * TREES), "tree int, signature binary, doc_id long, component long")
            .repartitionByRange("tree", "signature", "doc_id").sortWithinPartitions("tree", "signature", "doc_id")
            .mapInArrow(_meetings(similarity - MARGIN), "region long, doc_id long").distinct(), "meetings")
        members = meetings.where("region is not null").join(rows.select("doc_id", "component"), "doc_id")
        links = stored(docs.join(bounded_broadcast(members, basis=meetings), "doc_id").select("region", "doc_id", "component", "text")
                       .repartition("region").sortWithinPartitions("region", "doc_id")
                       .mapInArrow(_confirmed(size, similarity), "a long, b long").distinct(), "links")
        quiet += 1
        if not links.isEmpty():
            grouped, quiet = components(links if grouped is None else links.union(grouped)), 0
        if turn < ROUNDS:
            here = meetings.where("region is null").select("doc_id")
            crowded = here if crowded is None else crowded.union(here)
        if turn == ROUNDS - 1:
            searched = stored(documents.join(crowded.distinct(), "doc_id", "left_semi"), "crowded")
        if turn >= ROUNDS - 1 and (quiet >= QUIET or searched.isEmpty()):
            return grouped


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked if their sets of shingles of ``shingle_words`` words
    (A-Z as a-z) have a Jaccard similarity of ``similarity`` or more.
    ``component_id`` is the least ``doc_id`` reachable through links and
    ``kept`` marks that document.  Documents without words, null texts
    included, are linked with none.

    Every link that is made is confirmed on the full sets, but the search may miss some: of pairs at the
    limit, about 3 in a million outside crowded regions, and more where thousands of texts
    are almost as similar as the limit asks.  Rows with the same ``doc_id`` are each
    reported; a null ``doc_id`` stays alone, with a null component, and is kept.
    """
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, digest long, digest2 long, signature binary"),
        "signatures")
    key = ["n_shingles", "digest", "digest2"]
    sets = (described.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
            .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")))
    sets = stored(sets, "sets")
    grouped = _grouped(docs.select("doc_id", "text"), sets.select(F.col("first_id").alias("doc_id"), "signature"), shingle_words, similarity)
    # Documents of equal sets take the component of the first of them.
    linked = sets.select(*key, "first_id")
    linked = linked.withColumn("component", F.lit(None).cast("long")) if grouped is None else (
        linked.join(grouped.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return (described.select("doc_id", *key).join(linked, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component.isNull() | (component == F.col("doc_id"))).alias("kept")))
