import re
from itertools import combinations
from math import comb

from coinfolio.llm import near_duplicates as nd
from coinfolio.llm.components import components
from coinfolio.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, size, similarity):
    """Components over all pairs of documents."""
    sets = {}
    for i, text in rows:
        own = re.findall("[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(own[k:k + size]) for k in range(max(len(own) - size + 1, 1))} if own else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(docs, **options):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, **options).collect()}


def test_groups_equal_those_of_all_pairs(table, writer, monkeypatch):
    monkeypatch.setattr(nd, "TOGETHER", 12)  # so that the crowd below is cut
    monkeypatch.setattr(nd, "REACH", 4)
    rows = [(i, writer.text(40)) for i in range(30)]
    base = writer.text(150)
    rows += [(100 + i, writer.changed(base, i % 9)) for i in range(60)]  # around the limit, and exact copies
    rows += [(200, None), (201, ""), (202, " \n"), (203, "two words"), (204, "two  words"), (205, "words two")]
    assert found(table(rows), shingle_words=3, similarity=0.85) == brute_force(rows, 3, 0.85)


def test_close_versions_of_a_common_form_are_found(table, writer, monkeypatch):
    monkeypatch.setattr(nd, "TOGETHER", 100)
    form, rows = writer.text(120), []
    for i in range(400):  # forms alike but for their entries, every other one with a close version
        filled = f"{form} {writer.text(24)}"
        rows += [(2 * i, filled), (2 * i + 1, f"{filled} {writer.text(23)}")][:1 + i % 2]
    expected = brute_force(rows, 3, 0.85)
    assert sum(not kept for _, _, kept in expected.values()) == 200
    assert found(table(rows), shingle_words=3, similarity=0.85) == expected


def test_signatures_lose_ten_similar_pairs_in_a_million_at_most():
    n = nd.SIGNATURE
    for similarity in (0.8, 0.85):
        chances = [comb(n, k) * similarity**k * (1 - similarity)**(n - k) for k in range(n + 1)]
        assert sum(chance for k, chance in enumerate(chances) if k < (similarity - nd.MARGIN) * n) < 1e-5


def test_defaults_empty_tables_and_missing_ids(table, writer):
    text = writer.text(60)
    assert found(table([])) == {}
    docs = table([(2, text), (1, text.upper().replace("É", "é").replace("SS", "ß")), (None, text), (2, text)])
    rows = sorted(nd.near_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.kept) for r in rows][-1] == (None, True)
    assert len(rows) == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}
    assert components(links.where("a = 7 and b = 7")).collect() == []


def test_passages_of_earlier_documents_go(table, writer):
    passage, rows = writer.text(70), []
    for i in range(12):
        own = passage.split(" ")[i:]
        rows.append((i, " ".join([writer.text(30), *own, writer.text(i * 5 or 1)])))
    rows += [(20, rows[3][1]), (21, None), (22, ""), (23, writer.text(30)), (24, (writer.text(12) + " ") * 9)]
    for window in (50, 10, 60):
        first, expected = set(), {}
        for i, text in rows:
            own = re.findall("[^\x20\x09-\x0D]+", text or "")
            windows = [tuple(own[k:k + window]) for k in range(len(own) - window + 1)]
            gone = {k + j for k, w in enumerate(windows) if w in first for j in range(window)}
            first |= set(windows)
            expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
        result = remove_repeated_passages(table(rows), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in result} == expected


def test_rows_of_one_document_remove_nothing_from_each_other(table, writer):
    text = writer.text(80)
    result = remove_repeated_passages(table([(1, text), (1, text), (None, text)])).collect()
    assert [r.n_removed for r in result] == [0, 0, 0]
    assert remove_repeated_passages(table([])).count() == 0
