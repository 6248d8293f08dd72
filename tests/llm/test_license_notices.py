"""License notices against a search that tries every run of words."""

from __future__ import annotations

import re

from coinfolio.llm.license_notices import LONG_WORD, NOTICES, find_notices

# Made-up texts that quote, misspell and break up license notices.
TEXTS = [
    "Released under the MIT License.", "submit license forms", "MIT-Licence, see the mit license!", "mit  lisence and MIT licensed",
    "This work is licensed under the GNU General Public License, version 3.", "the gnu genral pubic license applies",
    "the gnu gneral pubc licens applies", "GNU Lesser General Public License; GNU General Public License", "cc by cc by-nc CC-BY-SA 4.0", "ccby cc  b",
    "Apache Licence 2.0 or apache\nlicense", "apachelicense", None, "", "...", "ß apache license ß", "日本 MIT License 日本", "\x00mit\x00license\x00",
    "Permission is hereby granted, free of charge, to any persn obtaining a copi of this", "license " * 50 + "mit license " * 40,
]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_run(text: str) -> list[tuple]:
    found = [(m.group().translate({i: i + 32 for i in range(65, 91)}), *m.span())
             for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    out = []
    for at in range(len(found)):
        for notice in NOTICES:
            own = notice.words.split(" ")
            run = [word for word, _, _ in found[at:at + len(own)]]
            if len(run) == len(own) and all(a == b for a, b in zip(own, run) if len(a) < LONG_WORD):
                edits = distance(notice.words, " ".join(run))
                if edits <= notice.edits:
                    out.append((notice.words, notice.label, edits, at, found[at][1], found[at + len(own) - 1][2]))
    return sorted(out, key=lambda n: (n[3], n[0]))


def test_notices_are_those_of_every_run_of_words(table, writer):
    long = writer.text(60_000) + " apache licence " + writer.text(60_000)
    rows = list(enumerate([*TEXTS, long])) + [(0, TEXTS[0]), (None, "mit license")]
    found = find_notices(table(rows)).collect()
    expected = [(i, every_run(text or "")) for i, text in rows]
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, [tuple(n) for n in r.notices]) for r in found), key=key) == sorted(expected, key=key)
    assert {r.doc_id: r.n_words for r in found}[12] == 0
    assert sum(len(n) for _, n in expected) > 60


def test_no_documents(table):
    assert find_notices(table([]).where("false")).count() == 0
