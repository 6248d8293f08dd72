import re

from pyspark.sql import functions as F

from coinfolio.llm import personal_data as pii

# The same patterns as plain regular expressions.
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
# Made-up addresses and numbers, also broken ones.
TEXTS = ["write to jo.doe+x@mail.example.com, or a@b.c%d@e.f now", "@ a@ a@b a@b. é@x.yy x@-.-", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255",
         "4111 1111 1111 1111, 4111-1111-1111-1112 0000000000000 1-2 3", "+1 (974) 555-3436. +12 +1 2 3 4 5 6 7 8 9) +49 30 1234567 8",
         None, "", "🙂é 10.0.0.1 🙂 a@b.cc", "7" * 3000, "a." * 3000 + "@b.c", "1 " * 2000]


def checked(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in twice) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_certain_spans_are_those_of_the_patterns(table):
    rows = pii.find_personal_data(table(list(enumerate(TEXTS)) + [(0, TEXTS[0])])).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        expected = [(kind, m.start(), m.end()) for kind, pattern in enumerate(PATTERNS)
                    for m in re.finditer(pattern, TEXTS[row.doc_id] or "") if checked(kind, m.group())]
        assert [tuple(s) for s in row.certain] == expected
        assert set(expected) <= {tuple(s) for s in row.spans}
    assert pii.find_personal_data(table([])).count() == 0


def test_looser_spellings_are_learned(table, writer):
    # Made-up phone numbers, most with and some without their country code, and plain numbers elsewhere.
    rows = []
    for i in range(1500):
        number = f"({200 + i % 700}) 555-{1000 + i}"
        said = [f"call +1 {number} now", f"order {10**7 + i * 7919} sent", f"call {number} now"][i % 3 if i % 30 == 2 else i % 2]
        rows.append((i, f"{writer.text(5)} {said} {writer.text(5)}"))
    found = {r.doc_id: r for r in pii.find_personal_data(table(rows), precision=0.8).collect()}
    assert all(len(found[i].spans) == len(found[i].certain) == 1 for i, t in rows if "+1" in t)
    assert not any(found[i].spans for i, t in rows if "order" in t)
    loose = [found[i].spans for i, t in rows if "call (" in t]
    assert loose and all(len(spans) == 1 and spans[0].kind == 3 for spans in loose)


def test_addresses_with_a_spelled_out_sign_are_learned(table, writer):
    # Made-up addresses, most of them plain and some with a spelled-out sign, among handles and lone signs.
    rows = []
    for i in range(1600):
        said = [f"write to jo{i}@mail{i % 7}.example.com please", f"thanks @reader{i} for this",
                f"write to jo{i} [at] mail{i % 7}.example.com please", f"meet {writer.words(1)[0]} (at) noon"][(i // 2 % 4) if i % 16 < 8 else i % 2]
        rows.append((i, f"{writer.text(5)} {said} {writer.text(5)}"))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(table(rows)).collect()}
    spelled, clean = ([i for i, t in rows if any(m in t for m in marks)] for marks in (["[at]"], ["@reader", "(at)"]))
    assert len(spelled) > 150 and sum(len(found[i]) == 1 and found[i][0].kind == 0 for i in spelled) >= 0.9 * len(spelled)
    assert sum(bool(found[i]) for i in clean) <= 0.02 * len(clean)


def test_other_at_signs_and_numbers_stay_beside_many_addresses(table, writer):
    # Made-up addresses and phone numbers, and texts without personal data.
    rows = [(i, f"{writer.text(4)} write to jo{i}@mail{i % 7}.example.com or call +1 (555) 555-{1000 + i} {writer.text(4)}") for i in range(600)]
    clean = ["thanks @reader{0} for this", "@Override{0} public void run", "{0} apples @ 3 each", "on 2024-05-{1} it rained",
             "version 10.15.7.{0}", "article 12-345-{0}", "order 5550{0} sent"]
    rows += [(1000 + i, f"{writer.text(4)} {clean[i % 7].format(1000 + i, 10 + i % 19)} {writer.text(4)}") for i in range(210)]
    found = {r.doc_id: r for r in pii.find_personal_data(table(rows)).collect()}
    assert all(len(found[i].certain) == 2 for i in range(600))
    assert {t: found[i].spans for i, t in rows if i >= 1000 and found[i].spans} == {}


def test_redaction(table):
    docs = table([(1, "é a@b.cc and 10.0.0.1"), (2, None), (3, "plain")])
    found = pii.find_personal_data(docs).join(docs, "doc_id").select("doc_id", pii.redact(F.col("text"), F.col("spans")))
    assert dict(map(tuple, found.collect())) == {1: "é [email] and [ip]", 2: None, 3: "plain"}
