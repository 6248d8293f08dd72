import re

from coinfolio.llm.decontamination import contamination, is_contaminated


def words_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hits_equal_those_of_all_windows(spark, table, writer):
    items = [(i, writer.text(n)) for i, n in enumerate([30, 13, 14, 5, 2, 1, 12])] + [(7, None), (8, " . "), (9, None)]
    items[9] = (9, items[0][1])  # repeated under another id
    rows = [(0, writer.text(200)), (1, None), (2, "")]
    for i, text in items[:7]:
        own = text.split(" ")
        rows += [(10 + i, f"{writer.text(40)} {text.upper().replace('É', 'é').replace('SS', 'ß')}, {text}! {writer.text(9)}"),
                 (20 + i, f"{writer.text(20)} {' '.join(own[:-1])} {writer.text(20)}"), (30 + i, text), (40 + i, (text + "-") * 40)]
    rows.append((None, rows[3][1]))
    windows = {}
    for i, text in items:
        own = words_of(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(i)
    expected = {}
    for i, text in rows:
        own, hit, of = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if named := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    of |= named
        expected[i] = (len(own), len(hit), sorted(of), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(table(rows), benchmark).withColumn("contaminated", is_contaminated()).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in found} == expected


def test_empty_tables(spark, table):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(table([(1, "a b")]), nothing).collect()] == [(1, 2, 0, [])]
    assert contamination(table([]), nothing).count() == 0
