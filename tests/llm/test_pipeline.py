import os

import pytest
from pyspark.sql import functions as F

from coinfolio.llm.reports import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents_pass_all_stages(spark, data_root, tables):
    import corpus_pipeline

    folder = os.path.join(data_root, tables)
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "shard_bytes"]
    rows = result.collect()
    assert rows
    assert {(r.doc_id, r.text) for r in rows} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_stages_take_empty_tables(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_stages_pass_other_columns_and_odd_ids_through(spark, data_root, writer):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    text = [writer.text(90) for _ in range(5)]
    rows = [(1, text[0]), (2, text[0]), (3, text[1]), (3, text[1]), (None, text[2]), (None, text[3]), (None, text[3]), (7, text[4]), (8, None)]
    docs = spark.createDataFrame([(i, said, "en", None) for i, said in rows], "doc_id long, text string, lang string, source string")
    own = ["dropped", "repeated", "copy", "id", "row", "size", "target", "copies", "component", "region", "stratum"]
    docs = docs.withColumns({name: F.lit("own") for name in own})
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[:len(docs.columns)] == docs.columns
        found = result.collect()
        assert all(r[name] == "own" for r in found for name in own)
        kept[name] = sorted(((r.doc_id or 0, r.text or "") for r in found))
    whole = sorted((i or 0, said or "") for i, said in rows)
    assert kept["quality rules"] == [row for row in whole if row[1]]
    assert kept["near duplicates"] == sorted({row for row in whole if row[0] != 2})
    assert kept["benchmark decontamination"] == kept["sharding"] == whole
