import math
import random

import pytest
from pyspark.sql import functions as F

from coinfolio.llm import sharding, source_mixing


def shared_again(sizes, share, weights, most):
    """Targets by giving out the rest again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while rest > 1e-6:
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        whole = sum(weight[s] for s in open_)
        given = {s: min(rest * weight[s] / whole, most * sizes[s] - target[s]) for s in open_}
        for s in open_:
            target[s] += given[s]
        rest -= sum(given.values())
    return target


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "CELL_ROWS", 20)  # so that sources are ranked in parts
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "b", "B", "é", None, "b"]), draw.randint(0, 400), "x") for i in range(3000)]
    rows += [(9000, "tiny", 3, "x"), (9001, "empty", 0, "x"), (9002, "empty", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, size string")
    mixed = source_mixing.mix_sources(docs, F.col("n"))
    found = mixed.select("document.*", F.col("size").alias("counted"), "source_size", "target", "copies").collect()
    sizes = {}
    for _, source, n, _ in rows:
        sizes[source] = sizes.get(source, 0) + (n or 0)
    targets = shared_again(sizes, 1.5, (3, 1, 2), 2)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {(r.source_size, round(r.target, 3)) for r in own} == {(size, round(targets[source], 3))}
        assert sum(r.copies * r.counted for r in own) == pytest.approx(targets[source], rel=0.01, abs=400)
    assert max(r.copies for r in found) <= 2
    again = source_mixing.mix_sources(docs.repartition(7), F.col("n")).select("document.doc_id", "copies").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.copies) for r in found}
    assert source_mixing.emitted(mixed).count() == sum(r.copies for r in found)
    assert source_mixing.emitted(mixed).columns == docs.columns
    assert source_mixing.mix_sources(docs.limit(0), F.col("n")).count() == 0


@pytest.mark.parametrize("share,most", [(1.5, 2.0), (0.3, 1.0)])
def test_copies_are_the_whole_numbers_crossed(spark, monkeypatch, share, most):
    """For each source there is one offset at which its running sum gives every copy, up to the end of each size class."""
    monkeypatch.setattr(source_mixing, "CELL_ROWS", 10)
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), int(draw.paretovariate(0.7))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    found = source_mixing.mix_sources(docs, F.col("n"), share=share, most=most).select("document.*", "target", "source_size", "copies")
    by_source = {}
    for r in found.collect():
        by_source.setdefault(r.source, []).append(r)
    assert len(by_source) == 3
    for own in by_source.values():
        rate, low, high, seen, taken = own[0].target / own[0].source_size, 0.0, 1.0, 0, 0
        classes = {}
        for r in own:
            classes.setdefault(math.floor(4 * math.log2(r.n + 1)), []).append(r.copies)
        assert {c for copies in classes.values() for c in copies} <= {math.floor(rate), math.ceil(rate)}
        for _, copies in sorted(classes.items()):
            seen, taken = seen + len(copies), taken + sum(copies)
            low, high = max(low, taken - rate * seen), min(high, taken + 1 - rate * seen)
        assert low < high


def test_shards_fit(spark, table, writer, tmp_path):
    rows = [(i, "é" * (i % 50)) for i in range(400)] + [(1000, "a" * 5000), (1001, None), (1001, None), (1002, ""), (None, "b")]
    sharded = sharding.shard(table(rows).withColumn("shard", F.lit("old")), most_bytes=1000)
    found = sharded.collect()
    assert len(found) == len(rows)
    held = {}
    for r in found:
        held.setdefault(r.shard, []).append(r)
    for name, own in held.items():
        total = sum(len((r.text or "").encode()) for r in own)
        assert total == own[0].shard_bytes
        assert total <= 1000 or len([r for r in own if r.text]) == 1
        assert not any(other != name and other.startswith(name) for other in held)
    # No two shards could be one: a prefix is only split when it is over the limit.
    for name, own in held.items():
        sibling = name[:-1] + "10"[int(name[-1])]
        assert sibling not in held or own[0].shard_bytes + held[sibling][0].shard_bytes > 1000
    sharding.write_shards(sharded, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.doc_id or 0, r.shard) for r in back.collect()) == sorted((r.doc_id or 0, r.shard) for r in found)
    assert len(list((tmp_path / "out").glob("shard=*/*.parquet"))) == len(held)


def test_little_text_is_one_shard(table):
    assert {r.shard for r in sharding.shard(table([(1, "a"), (2, "b")])).collect()} == {"s"}
    assert sharding.shard(table([])).count() == 0
