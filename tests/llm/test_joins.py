"""Joins of documents and lines against brute force, on small made-up texts."""

import random

import pytest

from starmart.llm import line_dedup, ngram_join
from starmart.llm.components import components
from starmart.llm.scratch import Scratch


def _groups(ids, linked):
    """Smallest id that links lead to, for every id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + k, 101 + k) for k in range(20)] + [(200, k) for k in range(201, 230)] + [(5, 5)]
    want = _groups({i for link in links for i in link}, links)
    got = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {r.id: r.component for r in got.collect()} == {i: c for i, c in want.items() if i != c}


def _edited(rng, words, vocabulary):
    words = list(words)
    for _ in range(rng.choice([0, 1, 2, 3, 4])):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[rng.choice(vocabulary)], [], [words[at], words[at]]]) if len(words) > 1 else words[at:at + 1]
    return words


@pytest.mark.parametrize("size, percent, many", [(3, 90, 64), (5, 80, 4)])
def test_similar_groups(spark, monkeypatch, size, percent, many):
    monkeypatch.setattr(ngram_join, "MANY", many)  # with 4, groups of near copies get hubs
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 6)
    rng, vocabulary = random.Random(size), [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "One", "one", "A b"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 40, 90]))]
        texts += [" ".join(_edited(rng, base, vocabulary)) for _ in range(rng.choice([1, 3, 20, 40]))]
    rows = [(k * 37 % 1009, t) for k, t in enumerate(texts)]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _groups(sets, linked)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    got = ngram_join.similar_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_documents_of_a_hub_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 6)
    rng, vocabulary = random.Random(3), [f"w{k}" for k in range(50)]
    base = [rng.choice(vocabulary) for _ in range(60)]
    texts = {k: " ".join(_edited(rng, _edited(rng, base, vocabulary), vocabulary)) for k in range(40)}
    sets = {k: {tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for k, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    crowd = spark.createDataFrame([(99, k, len(s), False) for k, s in sets.items()], "hub long, id long, n long, linked boolean")
    found = ngram_join._block_links(crowd, spark.createDataFrame(list(texts.items()), "id long, text string"), 3, 85).collect()
    groups = _groups(sets, linked)
    assert 1 < len(set(groups.values())) < 40 and _groups(sets, [(r.a, r.b) for r in found]) == groups


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _typos(rng, line):
    line = bytearray(line)
    for _ in range(rng.randint(0, 4)):
        at = rng.randint(0, len(line))
        line[at:at + rng.randint(0, 1)] = rng.choice([b"", b"x", b"y"])
    return bytes(line)


def test_edit_distance():
    rng = random.Random(4)
    a = ["".join(rng.choice("abé d") for _ in range(rng.randint(0, 14))).encode() for _ in range(1500)]
    b = [_typos(rng, x) for x in a]
    for most in (1, 2, 3):
        assert line_dedup.within_edits(a, b, most).tolist() == [_distance(x, y) <= most for x, y in zip(a, b)]
    a = ["".join(rng.choice("abé d") for _ in range(rng.randint(25, 90))).encode() for _ in range(300)]
    b = [_typos(rng, _typos(rng, _typos(rng, x))) for x in a]
    far = [_distance(x, y) for x, y in zip(a, b)]
    for most in (2, 5, 31, 33):
        assert line_dedup.within_edits(a, b, most).tolist() == [x <= most for x in far]
        assert [line_dedup._is_within(x, y, most) for x, y in zip(a, b)] == [x <= most for x in far]


def test_edit_distance_of_very_long_lines():
    rng = random.Random(5)
    line = bytes(rng.choices(b"abcdefgh ", k=320_000))
    near = bytearray(line)
    near[::1000] = b"#" * len(near[::1000])
    assert line_dedup.within_edits([line, line], [bytes(near), line[::-1]], 16_000).tolist() == [True, False]


def test_repeated_lines(spark):
    rng, percent, least = random.Random(6), 8, 14
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(20, 40))).encode() + b"." for _ in range(15)]
    texts = [None, "", "\n\n", "short\nshort"] + ["\n".join(rng.choice([_typos(rng, rng.choice(base)).decode(), "tiny", ""]) for _ in range(rng.randint(0, 6))) for _ in range(60)]
    rows = [(k * 13 % 509, t) for k, t in enumerate(texts)]
    lines = [(i, p, line.encode()) for i, t in sorted(rows, key=lambda r: r[0]) for p, line in enumerate((t or "").split("\n")) if line]
    kinds = sorted({line for *_, line in lines})
    group = _groups(kinds, [(a, b) for a in kinds for b in kinds if a < b and min(len(a), len(b)) >= least and _distance(a, b) <= max(len(a), len(b)) * percent // 100])
    seen, want = set(), {}
    for i, place, line in lines:
        if group[line] in seen:
            want.setdefault(i, []).append(place)
        seen.add(group[line])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    cleaned = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs, percent, least).collect()}
    assert len(cleaned) == len(rows) and want
    for i, text in rows:
        kept = None if text is None else "\n".join(line for p, line in enumerate(text.split("\n")) if p not in want.get(i, []))
        assert cleaned[i].text == kept and cleaned[i].n_removed_lines == len(want.get(i, []))


def test_lines_with_changed_words(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeilnorst") for _ in range(rng.randint(3, 7)))
    lines = []
    for size in (12, 20, 40, 150):
        for _ in range(6):
            line = [word() for _ in range(size)]
            lines.append(" ".join(line))
            for at in rng.sample(range(size), max(1, size // 30)):
                line[at] = word()
            lines.append(" ".join(line))
            spread = bytearray(lines[-2].encode())
            spread[10::21] = b"#" * len(spread[10::21])  # no stretch of more than 20 bytes stays
            lines.append(spread.decode())
    near = [(a, b) for a in range(len(lines)) for b in range(a) if a // 3 == b // 3
            and _distance(lines[a].encode(), lines[b].encode()) <= max(len(lines[a]), len(lines[b])) * 5 // 100]
    group = _groups(range(len(lines)), near)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    removed = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).collect() if r.n_removed_lines}
    assert len(near) > 40 and removed == {i for i, first in group.items() if i != first}


def test_short_lines_repeat(spark):
    docs = spark.createDataFrame([(2, "All rights reserved.\n---\nNew.\n\n\u8a31\u53ef"), (1, "---\nAll rights reserved.\n\n\u8a31\u53ef"), (3, "New.\n***\n***")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {
        1: "---\nAll rights reserved.\n\n\u8a31\u53ef", 2: "---\nNew.\n", 3: "***\n***"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_groups(empty).isEmpty() and line_dedup.remove_repeated_lines(empty).isEmpty()


def test_lines_of_one_word_repeated_take_few_rows(spark, monkeypatch):
    rows, table = {}, line_dedup.Scratch.table

    def counted(self, df, name):
        out = table(self, df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(line_dedup.Scratch, "table", counted)
    line = "Thor " * 2000
    docs = spark.createDataFrame([(1, line), (2, line[:4000] + "Odin " + line[4000:]), (3, "Freya " * 1500), (4, "Loki " * 1900 + "Odin " * 100)], "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in line_dedup.repeated_lines(docs).collect()} == {2: [0]}
    assert rows["probes"] < 2000  # the four lines have 37,000 substrings
