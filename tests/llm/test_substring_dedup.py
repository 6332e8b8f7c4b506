"""Removal of repeated passages against a plain search of all windows."""

import random

from starmart.llm.substring_dedup import remove_repeats


def expected(docs, size):
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[key] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return out


def check(spark, docs, size):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(df, size=size).collect()}
    assert got == expected(docs, size)
    return got


def test_equals_a_search_of_all_windows(spark):
    rng = random.Random(5)
    passage = lambda n, kinds: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)) if kinds else ""
    shared = [passage(rng.randint(15, 60), 1) for _ in range(6)]
    docs = []
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.4 else passage(rng.randint(0, 40), 1) for _ in range(rng.randint(0, 5))]
        docs.append((i * 7 % 120, rng.choice([" ", "\n", "\t ", "  "]).join(parts)))
    docs += [(200, None), (201, ""), (202, "same " * 500), (203, "same " * 30), (204, "x y " * 100), (205, docs[3][1]), (206, "one two")]
    for size in (4, 20):
        got = check(spark, docs, size)
        assert any(0 < removed < n for _, n, removed in got.values())


def test_odd_rows_and_tables(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(1, text, 5), (1, text, 6), (None, text, 7), (2, text + " more", 8), (2, "other", 9)], "doc_id long, text string, n_words int")
    got = sorted(((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeats(df).collect()))
    assert got == [(0, text, 0), (1, text, 0), (1, text, 0), (2, "more", 30), (2, "other", 0)]
    assert remove_repeats(df.limit(0)).collect() == []
    named = df.selectExpr("cast(doc_id as string) as place", "text as window", "n_words as length")
    assert {r.window for r in remove_repeats(named, "place", "window").collect()} == {text, "more", "other"}
