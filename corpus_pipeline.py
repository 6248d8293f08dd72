"""From raw documents to training shards.

``STAGES`` are applied in order; what a stage returns is written and read again
before the next, so that each starts from a table.  A stage takes ``(spark,
docs, data_dir)`` and all but the last return the columns of ``docs``.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

writes the shards of ``DATA_DIR/documents.parquet`` to ``OUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinfolio.functions.joins import bounded_broadcast
from coinfolio.llm.decontamination import contamination, is_contaminated
from coinfolio.llm.measures import measure
from coinfolio.llm.near_duplicates import near_duplicates
from coinfolio.llm.quality_rules import judge, learn_cutoffs, named_stratum
from coinfolio.llm.reports import WORD, read_table
from coinfolio.llm.sharding import shard, write_shards
from coinfolio.llm.source_mixing import emitted, mix_sources
from coinfolio.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", named_stratum("lang").alias("stratum"))
    labels = read_table(spark, data_dir, "labels")
    labelled = rows.join(bounded_broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    cutoffs = learn_cutoffs(stored(measure(labelled, "doc_id", "stratum"), "measures"), labels)
    return judge(measure(rows, "row", "stratum"), cutoffs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each repeated row.

    A document without ``doc_id`` is only compared with equal ones.
    """
    found = stored(near_duplicates(docs).groupBy(F.col("doc_id").alias("id"))
                   .agg(F.bool_and(~F.col("kept")).alias("dropped"), (F.count("*") > 1).alias("repeated"))
                   .where("dropped or repeated"), "dropped")
    rows = (docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text"))
            .join(bounded_broadcast(found), F.col("doc_id").eqNullSafe(F.col("id")), "left"))
    # Only rows that share their doc_id are brought together.
    same = Window.partitionBy("doc_id", "text").orderBy("text")
    again = rows.where("repeated and not dropped").withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return rows.where("dropped is null").select("row.*").union(again.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where(is_contaminated())
    found = stored(found.select("doc_id").distinct(), "contaminated")
    return docs.join(bounded_broadcast(found), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks for; some come twice."""
    return emitted(mix_sources(docs, F.regexp_count("text", F.lit(WORD))))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the shard of each document."""
    return shard(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that pass all stages, with their shards."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    write_shards(run(SparkSession.builder.getOrCreate(), sys.argv[1]), sys.argv[2])
