"""Divergence of sources against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinfolio.llm.source_divergence import pack, radix_order, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least_docs, top):
    """Every part of the result, worked out document by document."""
    terms, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        terms[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {source: counts for (of, source), counts in terms.items() if of == lang}

        def shares(counts):
            size = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept}

        own = {source: shares(counts) for source, counts in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = {other: sum(abs(own[source][t] - own[other][t]) for t in kept) for other in groups if other != source}
            more = {t: own[source][t] - whole[t] for t in kept if groups[source][t] and own[source][t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", more, top)):
                for rank, item in enumerate(sorted(values, key=lambda i: (-values[i], i.encode()))[:most], 1):
                    out.add((lang, source, part, item, values[item], rank))
    return out


@pytest.mark.parametrize("least_docs", [1, 3, 1000])
def test_every_value_equals_plain_python(spark, writer, least_docs):
    common = writer.words(40) + ["donaudampfschifffahrt", "supercalifragilistic", "ÄÖÜäöü", "ab", "abcdefgh", "abcdefghi", "x" * 16, "y" * 17, "z" * 300]
    rows = []
    for i in range(120):
        said = writer.random.choices(common, k=writer.random.randint(0, 60))
        rows.append((writer.random.choice(["en", "de", None]), writer.random.choice(["a", "b", "ü", None]), " 1-".join(said).title()))
    rows += [("fr", "only", None), ("fr", "other", "..."), ("en", "empty", ""), ("en", "long", "abc donau " * 200_000), *rows[:5]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "n": F.lit(2), "size": F.lit(3)})
    found = source_divergence(docs.repartition(5), least_docs, top_terms=7).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, least_docs, 7)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_packed_terms_sort_as_their_bytes():
    said = [b"b", b"ab", b"a", b"abcdefgh", b"abcdefghi", "ü".encode(), b"abcdefghijklmnop", b"a"]
    data, length = np.frombuffer(b"".join(said), np.uint8), np.array([len(w) for w in said])
    order = radix_order(pack(data, np.cumsum(length) - length, length, 2))
    assert [said[i] for i in order] == sorted(said)
