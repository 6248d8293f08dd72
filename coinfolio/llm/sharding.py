"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a row's hash.  A directory of hash prefixes
holds the bytes of each; only prefixes that are over the limit are split on
another bit, until every shard fits.  The directory is built from sums, a few
bits at a time, and grows with the number of shards, not of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Bits that each further pass over the rows can split.
STEP = 3


def _prefix(value: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a 64-bit value."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function(
        "shiftrightunsigned", value, (64 - bits).cast("int")))


def _split(cells: DataFrame, low: int, high: int, most_bytes: int) -> DataFrame:
    """For each cell (a prefix of ``high`` bits) the shortest prefix, of ``low`` bits or more, that fits."""
    depths = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    shift = F.lit(high) - F.col("depth")
    depths = depths.withColumn("prefix", F.when(shift == 64, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("cell"), shift)))
    sums = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fits = (F.col("shard_bytes") <= most_bytes) | (F.col("depth") == 64)
    return (depths.join(sums, ["depth", "prefix"]).groupBy("cell")
            .agg(F.min(F.when(fits, F.struct("depth", "prefix", "shard_bytes"))).alias("leaf")))


def shard(docs: DataFrame, most_bytes: int = 128 << 20) -> DataFrame:
    """The columns of ``docs`` with ``shard`` and ``shard_bytes``.

    ``docs`` has ``doc_id`` and ``text``; columns of its own named ``shard`` or
    ``shard_bytes`` are replaced.  The texts of a shard have ``most_bytes``
    bytes (UTF-8) together at most.  ``shard`` is ``s`` and the bits of the hash
    of ``doc_id`` and ``text`` that its rows share, so the same rows always get the same
    shards.  Rows equal in both cannot be told apart and stay together: a shard is only larger if it
    holds a single text, or repeats of it.  A null text has no bytes.
    """
    bytes_of = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "shard_bytes")]).alias("row"),
                       F.xxhash64("doc_id", "text").alias("hash"))
    sizes = stored(docs.select(F.xxhash64("doc_id", "text").alias("hash"), bytes_of.alias("bytes"))
                   .groupBy("hash").agg(F.sum("bytes").alias("bytes")), "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    # The first pass splits so far that most shards fit; prefixes that fit earlier stay whole.
    low, high = 0, min(max(math.ceil(math.log2(max(total, 1) / most_bytes)), 0) + STEP, 64)
    rest, directory = sizes, []
    while True:
        leaves = stored(_split(rest.groupBy(_prefix(F.col("hash"), high).alias("cell")).agg(F.sum("bytes").alias("bytes")),
                               low, high, most_bytes), "directory")
        directory.append((high, leaves.where("leaf is not null")))
        full = leaves.where("leaf is null").select("cell")
        if full.isEmpty():
            break
        rest = stored(rest.join(full, _prefix(F.col("hash"), high) == F.col("cell"), "left_semi"), "rest")
        low, high = high, min(high + STEP, 64)
    leaf = []
    for i, (bits, leaves) in enumerate(directory):
        named = leaves.select(F.col("cell").alias(f"cell{i}"), F.col("leaf").alias(f"leaf{i}"))
        rows = rows.join(named, _prefix(F.col("hash"), bits) == F.col(f"cell{i}"), "left")
        leaf.append(F.col(f"leaf{i}"))
    found = F.coalesce(*leaf)
    bits = F.when(found["depth"] == 0, F.lit("")).otherwise(F.lpad(F.bin(found["prefix"]), found["depth"], F.lit("0")))
    return rows.select("row.*", F.concat(F.lit("s"), bits).alias("shard"), found["shard_bytes"].alias("shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own, ``shard=<name>``."""
    sharded.drop("shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)
