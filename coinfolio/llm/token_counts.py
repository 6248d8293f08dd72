"""Token counts through a cache of digests.

The cache is a Parquet table of token counts by tokenizer version and digest of
the text.  Only texts whose digest it lacks are encoded, each distinct one
once, and their counts are appended.  The tokenizer itself runs inside the
tasks, on pieces of text that it treats separately, so that a piece that occurs
again and again is encoded once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import committed_folders
from . import words

_CACHE = "version string, digest binary, n_tokens long"
_SPACE = np.zeros(256, bool)
_SPACE[0x20] = True
_MARK = "▁"  # how SentencePiece writes a space
_KNOWN_PIECES = 1 << 20


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@functools.cache
def _tokenizer(path: str):
    """The encoder of a .json (tokenizers) or .model (sentencepiece) file, and whether it encodes words alone."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)], False
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    # If no piece has a space after another character, merges never pass from one word to the next.
    apart = not any(_MARK in piece.lstrip(_MARK) for piece in pieces)
    # White space must also stay as it is, and one space must be put before a text.
    apart = apart and model.encode("a  b ", out_type=str) == model.encode("a", out_type=str) + model.encode(
        " b", out_type=str) + model.encode("", out_type=str) + [_MARK]
    return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], apart


@functools.cache
def _pieces(path: str) -> dict[bytes, int]:
    """Token counts of pieces that this worker has encoded."""
    return {}


def _count(path: str, texts: pa.Array) -> np.ndarray:
    """Tokens of each text."""
    encode, apart = _tokenizer(path)
    if not apart:
        return np.array(encode(texts.to_pylist()), np.int64)
    split = words.split(texts, _SPACE)
    data, counts = split.data.tobytes(), np.zeros(len(split.start), np.int64)
    # A piece is a word with the spaces before it, less the one that the tokenizer adds.
    begin = np.empty(len(split.start), np.int64)
    begin[1:] = split.end[:-1] + 1
    first = split.bounds[:-1][np.diff(split.bounds) > 0]
    begin[first] = split.offsets[:-1][np.diff(split.bounds) > 0]
    _, at, same = np.unique(words.range_hashes(split.data, begin, split.end), return_index=True, return_inverse=True)
    found = [data[a:b] for a, b in zip(begin[at].tolist(), split.end[at].tolist())]
    known = _pieces(path)
    if len(known) > _KNOWN_PIECES:
        known.clear()
    new = [piece for piece in found if piece not in known]
    known.update(zip(new, encode([piece.decode() for piece in new])))
    counts = np.array([known[piece] for piece in found], np.int64)[same]
    sums = np.concatenate([[0], np.cumsum(counts)])[split.bounds]
    total = np.diff(sums)
    # Texts that end in spaces, have nothing else or hold the tokenizer's own mark are encoded whole.
    filled = np.diff(split.offsets) > 0
    odd = np.zeros(len(total), bool)
    odd[filled] = split.data[split.offsets[1:][filled] - 1] == 0x20
    if _MARK.encode() in data:
        odd |= np.array([_MARK in text for text in texts.to_pylist()])
    if odd.any():
        total[odd] = encode(texts.filter(pa.array(odd)).to_pylist())
    return total


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each digest in a task."""
    seen: set[bytes] = set()
    for batch in batches:
        fresh = []
        for digest in batch.column("digest").to_pylist():
            fresh.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _encoded(tokenizer: str | None, name: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], name)
        for batch in words.chunks(_distinct(batches)):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * batch.num_rows), batch.column("digest"),
                     pa.array(_count(path, batch.column("text")))], ["version", "digest", "n_tokens"])
    return run


def token_counts(docs: DataFrame, cache: str, name: str, folder: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens): bytes and tokens of each text, without added special tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``cache``
    is the folder of the table of known counts, created when missing; this run
    adds what it lacks.  ``name`` is the tokenizer's file (``.json`` or
    ``.model``) in ``folder``, which by default is the one that the environment
    variable TOKENIZER_DIR names on each machine.  A null text counts as empty.
    Every row is returned, also those that repeat a ``doc_id``.
    """
    spark = docs.sparkSession
    version = tokenizer_version(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    sizes = docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))

    def known() -> DataFrame:
        counts = spark.read.schema(_CACHE).parquet(cache).where(F.col("version") == version)
        return counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    missing = docs.select("digest", "text").mapInArrow(_distinct, "digest binary, text string").repartition("digest")
    if committed_folders(spark, cache):
        missing = missing.join(known().select("digest"), "digest", "left_anti").select("digest", "text")
    missing.mapInArrow(_encoded(folder, name, version), _CACHE).write.mode("append").parquet(cache)
    return sizes.join(known(), "digest", "left").select("doc_id", "n_bytes", "n_tokens")
