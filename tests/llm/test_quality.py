import math
import random
import re
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from coinfolio.llm import characters, quality_model, quality_rules
from coinfolio.llm.measures import counts


def test_counts_of_a_text():
    eight = "a b c d e f g h"
    found = counts(pa.array([f"{eight}\n{eight}\n \n\nÉé #1 |", None, "", "x y\nx y\nz"]))
    assert {name: column.tolist() for name, column in found.items()} == {
        "n_words": [19, 0, 0, 5], "n_chars": [42, 0, 0, 9], "word_chars": [21, 0, 0, 5], "n_symbols": [2, 0, 0, 0],
        "n_dup_lines": [1, 0, 0, 1], "n_repeat_words": [16, 0, 0, 0], "n_lines": [3, 0, 0, 3], "n_distinct_words": [11, 0, 0, 3],
        "n_upper": [0, 0, 0, 0], "n_digits": [1, 0, 0, 0], "n_stops": [0, 0, 0, 0]}


def plain_counts(text):
    """The counts of one text by loops over its words, lines and characters."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    among = lambda marks: sum(c in marks for c in text)
    return {"n_words": len(words), "n_chars": len(text), "word_chars": sum(map(len, words)), "n_symbols": among("#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
            "n_distinct_words": len(set(words)), "n_upper": among(string.ascii_uppercase), "n_digits": among(string.digits),
            "n_stops": among(".,;:!?")}


def test_counts_equal_plain_loops():
    """Made-up texts of few different words, so that lines and windows recur; one has over a million characters."""
    draw = random.Random(11)
    pieces = ["a", "B1", "é", "\u3000", "x.", "|", "10%", "😀", "\x1f", "ab"]
    texts = ["".join(draw.choice(pieces[:draw.randint(2, 10)]) + draw.choice([" ", " ", " ", "\n", "\r\n", "\t", ""])
                     for _ in range(draw.randint(0, 120))) for _ in range(400)]
    texts += [None, "", " \n\n ", " ".join(str(draw.randrange(400)) for _ in range(300_000)), "a b c d e f g h i a b c d e f g h"]
    found = counts(pa.array(texts))
    for i, text in enumerate(texts):
        assert {name: int(column[i]) for name, column in found.items()} == plain_counts(text)


def test_binomial_bound_is_exact():
    for n, k, p in ((50, 1, 0.1), (2000, 5, 0.01), (400, 0, 0.005), (5, 0, 0.5)):
        exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert math.isclose(quality_rules.at_most(k, n, p), exact, rel_tol=1e-9)
    assert quality_rules.at_most(0, 0, 0.1) == 1


def test_cutoffs_stop_where_good_documents_would_go():
    most = len(quality_rules.CUTOFFS)
    rows = [("=en", "symbols", most, 0, 50), ("=en", "symbols", most - 3, 2, 40), ("=en", "symbols", most - 5, 500, 5),
            ("=en", "symbols", 0, 5000, 20), ("=xx", "symbols", most, 0, 50), ("=xx", "symbols", 0, 100, 0)]
    found = quality_rules.select_cutoffs(pd.DataFrame(rows, columns=["stratum", "rule", "level", "good", "bad"]), 0.02, 0.05)
    assert found == {("=en", "symbols"): quality_rules.CUTOFFS[3]}  # the second stratum has too few labels


def test_few_good_documents_are_rejected():
    """Over many made-up samples, the risk is exceeded no more often than allowed."""
    draw, exceeded = np.random.default_rng(3), 0
    rates = np.concatenate([[0.0], np.full(len(quality_rules.CUTOFFS), 0.004)])  # true share of good documents at each level
    rates[0] = 1 - rates.sum()
    for _ in range(200):
        good = draw.multinomial(3000, rates)
        frame = pd.DataFrame({"stratum": "=a", "rule": "r", "level": range(len(good)), "good": good, "bad": 1000})
        cutoff = quality_rules.select_cutoffs(frame, 0.02, 0.05).get(("=a", "r"))
        exceeded += cutoff is not None and 0.004 * (quality_rules.CUTOFFS.index(cutoff) + 1) > 0.02
    assert exceeded <= 20


def sample(writer, n):
    """Made-up prose (good) and prose between bars (bad)."""
    rows = []
    for i in range(n):
        text = writer.text(random.Random(i).randint(25, 60))
        rows.append((i, " | ".join(text.split()) if i % 5 == 0 else text, int(i % 5 > 0)))
    return rows


def test_rules_on_documents(spark, table, writer):
    rows = sample(writer, 6000)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, None), (-5, 0)], "doc_id long, quality long")
    odd = [(7000, None), (7001, ""), (7002, "few words"), (7003, "the same eight words come again and again " * 9)]
    docs = table([(i, t) for i, t, _ in rows] + odd + rows_of(rows[1]))
    found = quality_rules.apply_quality_rules(docs, labels).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert len(found) == len(rows) + 5
    assert all(kept[i] == bool(q) for i, _, q in rows)
    assert not any(kept[i] for i, _ in odd)
    assert {r.doc_id for r in found if r.base_failed} == {i for i, _ in odd}
    unlabelled = quality_rules.apply_quality_rules(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)


def rows_of(row):
    return [row[:2]]


def test_model_on_held_out_documents(spark, table, writer):
    rows = sample(writer, 900)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality long")
    docs = table([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")])
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    assert quality_model.score_quality(table([]), labels).count() == 0
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    good = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.fit(x[:3000], good[:3000])
    assert ((model.score(x[3000:]) > 0.5) == good[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_triples_stay_inside_their_texts():
    texts = pa.array(["", "abca", None, "é", "x", "ABC ab", ""])
    groups = np.array([0, 0, 1, 1, 0, 1, 1])
    kind, size = characters._KIND, characters.KINDS
    expected = np.zeros((2, size**3), int)
    for text, group in zip(texts.to_pylist(), groups):
        data = (text or "").encode()
        for a, b, c in zip(data, data[1:], data[2:]):
            expected[group, (kind[a] * size + kind[b]) * size + kind[c]] += 1
    assert (characters.count_triples(texts, groups, 2) == expected).all()
    score = np.random.default_rng(2).random((2, 2, size**3)).astype(np.float32)
    found = characters.scores(texts, groups, score)
    for i, (text, group) in enumerate(zip(texts.to_pylist(), groups)):
        own = characters.count_triples(pa.array([text], pa.string()), np.array([0]), 1)[0]
        assert np.allclose(found[:, i], score[:, group] @ own / max(own.sum(), 1))
    assert not characters.scores(pa.array([None, "ab"]), np.array([0, 1]), score).any()


def test_bad_texts_that_look_like_good_ones(spark, table):
    """Made-up words of syllables (good), and the same kind of words with their letters in any order (bad)."""
    draw, rows = random.Random(4), []
    for i in range(900):
        words = ["".join(draw.choices(["ba", "de", "ki", "lo", "mu", "ra", "te"], k=draw.randint(1, 4))) for _ in range(60)]
        if i % 4 == 0:
            words = ["".join(draw.sample(w, len(w))) for w in words]
        rows.append((i, " ".join(words), int(i % 4 > 0)))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality long")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(table([r[:2] for r in rows]), labels).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert sum(right) >= 0.97 * len(right)
