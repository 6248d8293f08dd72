"""Short license notices in texts, misspelt ones included.

A notice in a text may differ from its pattern by a few letters.  Cut into one
piece more than letters may differ, the pattern keeps at least one piece
unchanged, so all pieces are looked up in one pass over the text.  Only the
words around a piece are compared with the whole notice, by a search that
allows errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .words import NOT_ALPHANUMERIC


class Notice(NamedTuple):
    """Words of a notice, the license that it names, and how many letters may differ."""

    words: str
    label: str
    edits: int


#: Wordings that public licenses ask for, or that are usual for naming them.
NOTICES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 1),
    Notice("cc by", "cc-by", 0),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 3),
    Notice("creative commons attribution sharealike", "cc-by-sa", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd", 6),
    Notice("permission to use copy modify and or distribute this software for any purpose with or without fee", "isc", 6),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 5),
)
#: Words of fewer letters must stand as they are in the notice.
LONG_WORD = 5

MATCHES = "array<struct<words:string,label:string,edits:int,first_word:long,start:long,end:long>>"
_MATCHES = pa.list_(pa.struct([("words", pa.string()), ("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()),
                               ("start", pa.int64()), ("end", pa.int64())]))

_LOWER = [byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)]
_CLEAN = bytes(32 if NOT_ALPHANUMERIC[byte] else byte for byte in _LOWER)
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Scanner:
    """Finds notices in one text after the other."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            cuts = [len(notice.words) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for low, high in zip(cuts, cuts[1:]):
                pieces.setdefault(notice.words[low:high], []).append((number, low))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()
        self.notices = [(notice, notice.words.split(" "), regex.compile(f"(?b)(?:{notice.words}){{e<={notice.edits}}}"))
                        for notice in notices]

    def _edits(self, number: int, run: list[str]) -> int | None:
        """How many letters of a run of words differ from the notice; none if it is another text."""
        notice, own, pattern = self.notices[number]
        if run == own:
            return 0
        if not notice.edits or len(run) != len(own) or any(a != b for a, b in zip(own, run) if len(a) < LONG_WORD):
            return None
        found = pattern.fullmatch(" ".join(run))
        return sum(found.fuzzy_counts) if found else None

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """The number of words and the notices of a text, by place and then by wording."""
        said = text.encode().translate(_CLEAN).split()
        clean = f" {b' '.join(said).decode()} "
        begins = set()
        for last, (length, places) in self.pieces.iter(clean):
            for number, offset in places:
                edits, at = self.notices[number][0].edits, last + 1 - length - offset
                for begin in range(max(at - edits, 1), at + edits + 1):
                    if clean[begin - 1:begin] == " ":
                        begins.add((begin, number))
        found, counted, word = [], 0, -1
        for begin, number in sorted(begins):
            word += clean.count(" ", counted, begin)
            counted = begin
            edits = self._edits(number, [part.decode() for part in said[word:word + len(self.notices[number][1])]])
            if edits is not None:
                found.append((word, number, edits))
        # Where the words stand in the text itself is only looked up for what was found.
        wanted = {word + i for word, number, _ in found for i in (0, len(self.notices[number][1]) - 1)}
        spans = {i: match.span() for i, match in enumerate(_WORD.finditer(text)) if i in wanted} if wanted else {}
        return len(said), [
            {"words": notice.words, "label": notice.label, "edits": edits, "first_word": word, "start": spans[word][0],
             "end": spans[word + len(own) - 1][1]}
            for word, (notice, own, _), edits in sorted((word, self.notices[number], edits) for word, number, edits in found)]


@cache
def _scanner(notices: tuple[Notice, ...]) -> Scanner:
    return Scanner(notices)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, notices): the license notices of every document.

    A notice is a run of as many words as its pattern has, with at most the
    pattern's number of letters inserted, lacking or replaced; short words are as in the pattern.
    Words are runs of digits, letters (A-Z as a-z) and characters outside ASCII.
    Each notice has the pattern's ``words`` and ``label``, the ``edits`` found, the place
    of its ``first_word`` and its ``start`` and ``end`` in characters of the text.
    Texts are read whole; null and empty ones have no words and no notices.
    Rows are reported as they come, with repeated and null ``doc_id`` too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(notices)
        for batch in batches:
            scanned = [scanner.scan(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in scanned], pa.int64()),
                 pa.array([found for _, found in scanned], _MATCHES)], ["doc_id", "n_words", "notices"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, n_words long, notices {MATCHES}")
