"""Made-up texts for the text operators, and the package path for Python workers."""

from __future__ import annotations

import os
import random

import pytest

_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


class Writer:
    """Random words of a made-up language, the same in every run."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, n: int) -> list[str]:
        return ["".join(self.random.choices("abdeiklmnoprstuéß", k=self.random.randint(2, 7))) for _ in range(n)]

    def text(self, n: int) -> str:
        return "".join(w + self.random.choice([" ", " ", " ", "\n", "  ", ". "]) for w in self.words(n)).strip()

    def changed(self, text: str, times: int) -> str:
        words = text.split(" ")
        for _ in range(times):
            words[self.random.randrange(len(words))] = self.words(1)[0]
        return " ".join(words)


@pytest.fixture
def writer() -> Writer:
    return Writer(7)


@pytest.fixture
def table(spark):
    """Documents from (doc_id, text) pairs, with a language, a source and columns that operators use inside."""
    def make(rows):
        from pyspark.sql import functions as F

        docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)
        return docs.withColumns({name: F.lit("own") for name in ("size", "hash", "digest", "region", "place")})
    return make
