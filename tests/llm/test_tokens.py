import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinfolio.llm import token_counts as tc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
PIECES = "piece_bpe_32k.model"


def library_counts(texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    return [len(model.encode(text or "")) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from([*"ab é\n\t▁.<>s/0", " ", "日", "🙂", " "]), max_size=15), max_size=6))
def test_counts_are_those_of_the_library(texts):
    assert tc._count(os.path.join(FOLDER, PIECES), pa.array(texts, pa.string())).tolist() == library_counts(texts)


def test_only_new_texts_are_encoded(spark, table, writer, tmp_path):
    cache = str(tmp_path / "cache")
    rows = [(1, writer.text(50)), (2, None), (3, ""), (4, "<s> a"), (5, writer.text(3000))]
    rows += [(6, rows[0][1]), (6, rows[0][1])]
    for more in ([], [(7, writer.text(20))]):
        found = tc.token_counts(table(rows + more), cache, PIECES).collect()
        expected = [(i, len((t or "").encode()), n) for (i, t), n in zip(rows + more, library_counts([t for _, t in rows + more]))]
        assert sorted(map(tuple, found)) == sorted(expected)
        assert spark.read.parquet(cache).count() == 4 + len(more)
    assert tc.token_counts(table([]), cache, PIECES).count() == 0


def test_other_tokenizers_have_counts_of_their_own(table, tmp_path):
    docs = table([(1, "Hello  there, hello"), (2, "<|endoftext|>")])
    cache = str(tmp_path / "cache")
    counts = [{r.doc_id: r.n_tokens for r in tc.token_counts(docs, cache, name).collect()} for name in (PIECES, "byte_bpe_50k.json")]
    assert counts[0] != counts[1]
    assert counts[1][2] == 1
