import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coinfolio.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text("aBé€ \n\t.7\x0b\x1f", max_size=30)), max_size=8)


@given(TEXTS)
def test_words_are_those_of_the_pattern(texts):
    for separators, lower, pattern in ((words.WHITE_SPACE, False, "[^\x20\x09-\x0D]+"),
                                       (words.NOT_ALPHANUMERIC, True, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        split = words.split(pa.array(texts, pa.string()), separators, lower)
        data = split.data.tobytes()
        found = [[data[a:b].decode() for a, b in zip(split.start[i:j], split.end[i:j])]
                 for i, j in zip(split.bounds[:-1], split.bounds[1:])]
        assert found == [re.findall(pattern, (t or "").replace("B", "b") if lower else t or "") for t in texts]


@given(TEXTS, st.sampled_from([1, 2, 3, 17]))
def test_equal_windows_have_equal_hashes(texts, size):
    split = words.split(pa.array(texts, pa.string()))
    found, places = words.window_hashes(words.word_hashes(split), split.bounds, size)
    expected, seen, at = [], {}, 0
    for text in texts:
        own = re.findall("[^\x20\x09-\x0D]+", text or "")
        expected += [(at + i, tuple(own[i:i + size])) for i in range(len(own) - size + 1)]
        at += len(own)
    assert places.tolist() == [i for i, _ in expected]
    assert all(seen.setdefault(window, h) == h for (_, window), h in zip(expected, found.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_chunks_hold_every_row_once():
    batch = pa.record_batch({"text": ["a" * n for n in (5, 0, 100, 3, 3)] + [None]})
    parts = list(words.chunks([batch.slice(1), batch.slice(0, 0)], most=6))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()[1:]
    assert max(len(p) for p in parts) == 3


def test_covered():
    assert words.covered(np.array([1, 2, 5]), np.array([3, 4, 6]), 7).tolist() == [False, True, True, True, False, True, False]
