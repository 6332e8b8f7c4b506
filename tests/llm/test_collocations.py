"""Phrases against a plain count of all runs of words."""

import random
import re
from collections import Counter, defaultdict

from starmart.llm.collocations import collocations


def expected(docs, min_count, top, inside=80):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            within = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= inside * a for b in within):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["New", "york", "City", "é", "ß", "a\x1fb", "the", "of", "in", "and", *map(str, range(15))]
    docs = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randint(0, 60)))
             + rng.choice(["", "New York City ", "in the City of New york"]), rng.choice(["en", "de", None])) for _ in range(400)]
    docs += [(None, "en"), ("", "en"), ("word", "en"), ("only here", "xx"), (". , ;", "de")]
    df = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    for at_once in (1 << 20, 500):  # one index per task, or many
        for min_count, top in ((5, 50), (2, 2000)):
            assert sorted(tuple(r) for r in collocations(df, min_count=min_count, top=top, at_once=at_once).collect()) == expected(docs, min_count, top)


def test_words_that_are_names_of_languages(spark):
    docs = [("de campo", "es")] * 5 + [("es ist", "de")] * 7 + [("es de", "es"), ("es de", "de"), ("und so", None), ("es und", "de")] * 3
    df = spark.createDataFrame(docs, "text string, lang string").coalesce(1)
    assert sorted(tuple(r) for r in collocations(df, min_count=2).collect()) == expected(docs, 2, 2000)


def test_empty_tables_and_other_columns(spark):
    df = spark.createDataFrame([("a b " * 3, 1, "x")] * 2, "phrase string, lang int, words string")
    assert [tuple(r)[:4] for r in collocations(df, "phrase", min_count=6).collect()] == [("1", 1, "a b", 6)]
    assert collocations(df.limit(0), "phrase").collect() == []
