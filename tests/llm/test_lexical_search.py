"""Ranked search against plain Python that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from coinfolio.llm import lexical_search
from coinfolio.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def every_score(rows, items, most):
    docs = [(i, Counter(terms(text))) for i, text in rows]
    docs = [(i, counts, sum(counts.values())) for i, counts in docs if counts]
    length, having = sum(n for _, _, n in docs), Counter(t for _, counts, _ in docs for t in counts)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in docs:
            norm = 25 + 75 * n * len(docs) // length
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * having[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm)) for t in terms(text) if t in counts)
            if score:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_terms", [20_000, 30])
def test_results_equal_the_scores_of_every_document(spark, table, writer, monkeypatch, query_terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    common = writer.words(300)
    text = lambda n: writer.random.choice([" ", ", ", "\n"]).join(writer.random.choices(common, weights=range(300, 0, -1), k=n))
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "..."), (22, "neverseen"), (3, "Only HERE only here"), (None, text(5))]
    rows = [(i, text(writer.random.choice([0, 1, 5, 40, 300]))) for i in range(1500)]
    rows += [(2000 + i, items[i % 5][1].upper()) for i in range(30)] + [(3000, None), (3001, "here only"), (3002, text(150_000)), (None, items[1][1]), *rows[:4]]
    found = search(table(rows).repartition(4), spark.createDataFrame(items, "item_id long, text string"), most=7)
    assert sorted((tuple(r) for r in found.collect()), key=str) == every_score(rows, items, 7)


def test_nothing_to_find(spark, table):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(table([(1, None)]), items).collect() == []
    assert search(table([(1, "word")]).where("false"), items).collect() == []
    assert search(table([(1, "word")]), items.where("false")).collect() == []
