"""Mixing sources to target weights by systematic sampling.

Each source gets a target size.  Its documents all have the same expected
number of copies, the target over the source's size.  They are put in an order,
their expected copies are added up, a random offset between 0 and 1 is added
once, and a document is emitted once for each whole number that the running sum
crosses at it.  The order goes by size, so that what is taken stays near the
target however sizes vary.

No source is sorted in one task: its documents are dealt into cells by size
class and a hash, cells are numbered from their counts, and only the rows of
one cell are ranked together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from .storage import stored

#: Rows of a cell, on average, at most.
CELL_ROWS = 2000


def targets(sources: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times all sizes.  A target stops at ``most`` times its
    source's size and the rest is shared again by weight, until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    # Sources reach their limits in the order of limit / weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                      by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("total", share * F.sum("source_size").over(whole))
            .withColumn("full", rest * F.col("weight") >= F.col("limit") * F.sum("weight").over(later))
            .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(whole))
            .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole))
            .withColumn("target", F.when(F.col("full"), F.col("limit"))
                        .otherwise(F.col("left") * F.col("weight") / F.col("open")))
            .drop("weight", "limit", "total", "full", "left", "open"))


def mix_sources(docs: DataFrame, size: Column, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """(document, size, source_size, target, copies): how often the mix takes each document.

    ``docs`` has ``doc_id`` and ``source``; ``document`` is the whole row, so
    other columns pass through under any name.  ``size`` is the size of a row,
    null counting as 0.  ``share``, ``weights`` and ``most`` set the
    targets (see ``targets``).  ``copies`` is the source's target over its size,
    rounded up or down, so never above ``most`` rounded up.  A null source is a
    source of its own, and one of size 0 is not taken.  The same rows and ``seed`` give the same
    mix; of rows with equal ``doc_id`` and size, either may be taken.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumns({"source": F.col("document.source"), "order": F.xxhash64("document.doc_id", F.lit(seed)),
                             "class": F.floor(4 * F.log2(F.col("size") + 1))})
    classes = rows.groupBy("source", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    planned = targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most)
    planned = planned.withColumnRenamed("source", "of")
    # These tables are small, so that the documents are only dealt out once, for their places.
    classes = stored(classes.join(planned, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("class").alias("of_class"), "source_size", "target",
        F.ceil(F.col("n") / CELL_ROWS).alias("cells")), "classes")
    rows = rows.join(bounded_broadcast(classes), F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class")))
    rows = rows.drop("of", "of_class").withColumn("cell", F.pmod("order", "cells"))
    before = Window.partitionBy("source").orderBy("class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = stored(rows.groupBy("source", "class", "cell").agg(F.count("*").alias("n")).select(
        F.col("source").alias("of"), F.col("class").alias("of_class"), F.col("cell").alias("of_cell"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "cells")
    here = Window.partitionBy("source", "class", "cell").orderBy("size", "order", "document.doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The offset is a multiple of 1/1024 plus half of that, so that no sum is rounded onto a whole number.
    offset = (F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(1024)) + 0.5) / 1024
    place = F.col("before") + F.col("place")
    return (rows.join(bounded_broadcast(cells), F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class"))
                      & (F.col("cell") == F.col("of_cell")))
            .withColumn("place", F.row_number().over(here))
            .select("document", "size", "source_size", "target",
                    (F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)).alias("copies")))


def emitted(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken."""
    return (mixed.where("copies > 0").select("document", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
            .select("document.*"))
