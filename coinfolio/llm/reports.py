"""The text operators applied to the tables of a data folder.

Every report takes ``(spark, data_dir)`` and covers the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import new_work_dir
from . import decontamination, lexical_search, license_notices, near_duplicates, personal_data, quality_model, quality_rules
from . import repeated_passages, sharding, source_divergence, source_mixing, token_counts
from .storage import stored

#: Runs without white space, for Java's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs proven on the labels of each language."""
    judged = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "failed_rules")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good; a third of the documents, chosen by a hash, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = quality_model.score_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes from each, with sources weighing 3, 1, 2 in turn."""
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")), "sizes")
    mixed = source_mixing.mix_sources(docs, F.col("size"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages; contaminated if these cover a twentieth of their words or more."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096; the cache of this run starts empty."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), new_work_dir(spark, "token-cache"),
                                       "piece_bpe_32k.model")
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document, as a digest, once passages of 50 words that earlier documents hold are removed."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document; a shard has 128 MB of text at most."""
    sharded = sharding.shard(read_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard", "shard_bytes")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has e-mail addresses, IP addresses, card numbers and phone numbers."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    kinds = F.transform("certain", lambda s: names[s["kind"]])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(told("certain"), 256).alias("base_sha256"), told("spans").alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), most=10)


#: Notices that are counted by place where they stand word for word.
PLAIN_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def documents_with_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, and where the plainest notices stand word for word."""
    found = license_notices.find_notices(read_table(spark, data_dir, "documents"))
    found = found.withColumn("plain", F.filter("notices", lambda n: (n["edits"] == 0) & n["words"].isin(*PLAIN_NOTICES)))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["words"]))
    return found.select("doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
                        F.array_min("plain.first_word").alias("first_word"), F.array_max("plain.first_word").alias("last_word"),
                        labels("plain").alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
