"""Ranking within groups that may be very large.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` puts each group in one task,
so a group holding a third of all rows becomes one third of the job on one
core.  ``group_rank`` gives the same ranks without that: rows are range
partitioned on (group, value), so a large group spreads over many
partitions; ranks are taken within each partition, and each partition's rank
is offset by the number of the group's rows in earlier partitions, which a
small table of per-partition counts supplies.  Equal (group, value) keys
always land in the same partition, so ties keep one rank.  The input is
checkpointed once (it should be an aggregate, not raw trades).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage


def group_rank(df: DataFrame, group: list[str], value: str, name: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1 + number of rows in the group with a larger ``value``.

    A null value counts as larger than every number; nulls tie with each
    other.  ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_first()
    # The partition number is stored with each row (a reliable checkpoint in
    # the shared folder), so both uses below see the same assignment even if
    # the range partitioning were recomputed with other sample bounds.
    ranged = cut_lineage(spark, df.repartitionByRange(
        n, *[F.col(g).asc_nulls_first() for g in group], order)
        .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy(*group, "_part").orderBy(order)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*group, "_part").agg(F.count("*").alias("_rows"))
               .select(*group, "_part",
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    keys = [*group, "_part"]
    return (local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keys])
            .select(*[local[c] for c in df.columns],
                    (offsets["_offset"] + local["_local"]).cast("int").alias(name)))
