"""Operators that judge or change one text at a time, against plain Python."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import bpe, decontamination, language, page_text, personal_data, quality_rules, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n ", "a", "a b c a b c a b", "x | y | z | a | b | c\nOne two three.\nOne two three.\n", "Ü ñ 😀 <b> & $$$",
             "same same same same same same", "word " * 3000]


def _docs(spark, texts):
    # the extra columns have names that the operators use themselves
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, _words string")


def test_quality_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice(["a ", "b ", "c\n", "d# ", "\t"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    for row in quality_rules.clean_documents(_docs(spark, texts)).select("text", "_words", "quality.*").collect():
        text = row.text or ""
        words, windows = WORD.findall(text), {}
        for k in range(len(words) - 2):
            windows.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and row._words == "x"


def test_a_document_that_loses_most_lines_is_rejected(spark):
    prose = " ".join(f"word{k} runs on" for k in range(30)) + "."
    menu = "\n".join(f"home{k} | news{k} | shop{k} | blog{k} | help{k} | mail{k}" for k in range(30))
    kept = [r.kept for r in quality_rules.clean_documents(_docs(spark, [prose, menu, prose + "\n" + "Log in to read more"])).orderBy("doc_id").select("quality.kept").collect()]
    assert kept == [True, False, True]


def _spans(spark, texts):
    rows = _docs(spark, texts).select("doc_id", personal_data.personal_data(F.col("text")).alias("s")).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in r.s] for r in rows]


def test_personal_data(spark):
    # All numbers and addresses are made up for the test; the card and account numbers only pass their checksums.
    got = _spans(spark, [None, "", "é a.b@c.example_d@e.example", "4111 1111 1111 1111 and 4111 1111 1111 1112", "1.2.3.4 1.2.3.999 001.2.3.0255",
                         "+1 (555) 010-9999 +12", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "call 0555 123 4567", "size 0555 123 4567"])
    assert got[:2] == [[], []]
    assert got[2] == [("email", 2, 15), ("email", 15, 27)]
    assert got[3] == [("card", 0, 19)]
    assert got[4] == [("ip", 0, 7), ("ip", 18, 30)]
    assert got[5] == [("phone", 0, 17)]
    assert got[6] == [("iban", 0, 27)] and got[7] == []
    assert got[8] == [("local_phone", 5, 18)] and got[9] == []


def test_long_runs_take_linear_time(spark):
    assert _spans(spark, ["a" * 200_000, "1" * 200_000, "1 " * 50_000, "+" * 100_000, "1." * 50_000])[0] == []


def test_bpe_equals_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    library, rng = Tokenizer.from_file(tokenizer), random.Random(2)
    texts = ODD_TEXTS + ["a  b", "a \n b ", "<|endoftext|>x <|endoftext|>", "it's We'LL", "\x1c\x85 　x"] + [
        "".join(rng.choice("ab <|\n\t'sé½1 ,.") for _ in range(rng.randint(0, 40))) for _ in range(200)]
    docs = _docs(spark, texts).withColumn("ids", bpe.encode(F.col("text"), tokenizer)).withColumn("back", bpe.decode(F.col("ids"), tokenizer))
    for row in docs.collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.back == (row.text or "")


def test_token_counts_come_from_the_cache(spark, tokenizer, scratch, monkeypatch):
    docs = _docs(spark, ODD_TEXTS + ["a b", "a b"])
    first = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.cached_counts(docs, tokenizer, scratch).collect()}
    model = bpe.load(tokenizer)
    assert first == {k: (len((t or "").encode()), len(model.encode([t or ""])[0]) // 4) for k, t in enumerate(ODD_TEXTS + ["a b", "a b"])}
    stored = spark.read.parquet(f"{scratch}/*")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in ODD_TEXTS + ["a b"]})
    again = token_counts.cached_counts(docs, tokenizer, scratch)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in again.collect()} == first and spark.read.parquet(f"{scratch}/*").count() == stored.count()


def test_token_counts_of_repeated_and_missing_ids(spark, tokenizer, scratch):
    rows = [(1, "one"), (1, "one two three four"), (None, "one two"), (None, "five six seven"), (1, "one"), (2, None)]
    counts = token_counts.cached_counts(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, scratch).collect()
    key = lambda row: (row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.n_bytes, r.n_tokens) for r in counts], key=key) == [
        (None, 7, 2), (None, 14, 3), (1, 3, 1), (1, 3, 1), (1, 18, 4), (2, 0, 0)]


def test_short_and_unspaced_items_leak(spark):
    items = {"short": "The quick brown fox", "han": "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed", "mixed": "\u7b2c3\u7ae0", "none": "?!"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    texts = ["See: the quick, brown fox ran.", "the quick red fox", f"\u662f\u7684\uff0c{items['han']}\u73a9\u3002", items["han"][:6], "\u89c1\u7b2c3\u7ae0", "", None]
    rows = decontamination.find_leaks(_docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[m.item_id for m in r.leaks] for r in rows] == [["short"], [], ["han"], [], ["mixed"], [], []]


def test_leaks_are_found_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = [None, "", item, f"Before. {item.upper()}, after", "seven eight nine ten eleven twelve x one two three four five six", "one two three four five six only", "none"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    for item_bytes in (1 << 20, 10):
        rows = decontamination.find_leaks(_docs(spark, texts), benchmark, item_bytes=item_bytes).orderBy("doc_id").collect()
        assert [[(m.item_id, m.coverage) for m in r.leaks] for r in rows] == [[], [], [("1", 1.0)] * 2, [("1", 1.0)] * 2, [("1", 1.0)] * 2, [], []]
    assert decontamination.find_leaks(_docs(spark, texts), benchmark.limit(0)).where(F.size("leaks") > 0).isEmpty()


def test_ordinal_severity_orders_grades():
    rng = random.Random(3)
    plain = [f"w{k}" for k in range(300)]
    texts, grades = [], []
    for _ in range(1500):  # made-up insults: each adds one grade
        grade = rng.choice([0, 0, 1, 2, 3])
        texts.append(" ".join(rng.sample(plain, 20) + rng.sample(["badone", "badtwo", "badthree", "badfour", "badfive"], grade)))
        grades.append(grade)
    model = toxicity.fit(texts[:1000], grades[:1000])
    number, row = toxicity.features(__import__("pyarrow").array(texts[1000:]))
    score = np.bincount(row, model.weights[number], minlength=500)
    expected = (1 / (1 + np.exp(model.thresholds - score[:, None]))).sum(axis=1)
    assert (np.diff(model.thresholds) > 0).all() and np.abs(expected - grades[1000:]).mean() < 0.2


def test_severity_of_odd_texts_and_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(_docs(spark, ODD_TEXTS), labels, "toxic")
    assert {r[0] for r in _docs(spark, ODD_TEXTS).select(toxicity.expected_severity(F.col("text"), model)).collect()} == {0.0}


def test_languages_and_their_spans(spark):
    english, german = "the house and the river with that other thing", "der Fluss und das Haus mit einer schönen Brücke"
    model = language.learn([english] * 3 + [german] * 3, ["en"] * 3 + ["de"] * 3)
    texts = [None, "123 !", english, german, " ".join([english] * 3 + [german] * 2)]
    rows = [r.f for r in _docs(spark, texts).select("doc_id", language.identify(F.col("text"), model).alias("f")).orderBy("doc_id").collect()]
    assert [r.lang for r in rows] == ["und", "und", "en", "de", "en"] and [r.share for r in rows[:4]] == [0.0, 0.0, 1.0, 1.0]
    assert [s.lang for s in rows[4].spans] == ["en", "de"] and abs(rows[4].spans[1].first_word - 27) <= 2


@pytest.mark.parametrize("penalty", [1.0, 5.0])
def test_one_language_shortcut_equals_the_full_path(penalty):
    rng = np.random.default_rng(5)
    for _ in range(50):
        size = rng.integers(1, 30, 6)
        row, begin = np.repeat(np.arange(6), size), np.cumsum(size) - size
        scores = rng.normal(0, 1, (3, size.sum()))
        best = np.stack([np.bincount(row, s) for s in scores]).argmax(axis=0)
        alone = ~language._needs_switch(scores, row, best, 6, penalty)
        path = language._viterbi(scores, begin, size, penalty)
        assert (path[alone[row]] == best[row][alone[row]]).all()


def test_few_ids_are_sorted_to_pick_texts(spark):
    ids = spark.range(20_000).select("id", F.when(F.col("id") < 30, "de").otherwise("en").alias("lang"))
    first = lambda rows: {lang: sorted((r.hash, r.id) for r in rows if r.lang == lang)[:50] for lang in ("de", "en")}
    few = language._least_hashed(ids, 50).collect()
    assert len(few) < 150 and first(few) == first(ids.withColumn("hash", F.xxhash64("id")).collect())


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; more</h1>"
            "<p>One  <b>two</b>\nthree<br>four<p>Five{0}</article><div class=comments><p>Nice</p></div><footer>&copy;</footer>")
    plain = "<body><div>Site name</div><div id=menu>x</div><p>Text {0}</p></body>"
    pages = [(k, "http://a.example/x", page.format(k)) for k in range(3)] + [(k, "https://B.example", plain.format(k)) for k in range(3, 7)] + [(8, None, None), (9, None, ""), (10, "u", "<p>a < b")]
    rows = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[1] == "Head & more\nOne two three four\nFive1" and rows[5] == "Text 5" and rows[8] == rows[9] == "" and rows[10] == "a < b"


def _main_texts(spark, pages):
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)).collect()
    return {r.page_id: r.text for r in rows}


def test_notices_in_articles_are_left_out(spark):
    page = "<article><h1>Title {0}</h1><p>Story {0} begins.</p><p>Read <a>our terms</a> first.</p><p>It ends {0}.</p></article>"
    got = _main_texts(spark, [(k, f"http://a.example/{k}", page.format(k)) for k in range(5)])
    assert got == {k: f"Title {k}\nStory {k} begins.\nIt ends {k}." for k in range(5)}


def test_shared_subheadings_stay(spark):
    # Made-up recipes of one host, with a notice that every page has.
    dishes = [("Soup", "carrots", "Boil them."), ("Salad", "leaves", "Toss them."), ("Bread", "flour", "Bake it."), ("Tea", "herbs", "Steep them.")]
    page = ("<body><div class='content-sidebar-wrap'><article><h1>{0}</h1><h3>Offer</h3><p>Buy our book of recipes today.</p><h2>Ingredients</h2>"
            "<ul><li>salt</li><li>{1}</li></ul><h2>Method</h2><p>{2}</p></article><div class='sidebar'>Links</div></div>"
            "<div id='comments'><article>Lovely {0}!</article></div></body>")
    pages = [(k, "http://food.example/%d" % k, page.format(*dish), "x") for k, dish in enumerate(dishes)]
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, _host string"))
    assert rows.columns == ["page_id", "url", "html", "_host", "text"]
    assert {r.page_id: r.text for r in rows.collect()} == {k: f"{a}\nIngredients\nsalt\n{b}\nMethod\n{c}" for k, (a, b, c) in enumerate(dishes)}


def test_copies_of_a_page_keep_their_text(spark):
    plain, article = "<body><h1>Title</h1><p>Text.</p></body>", "<body><article><h1>Title</h1><p>Text.</p></article></body>"
    got = _main_texts(spark, [(k, f"http://{host}.example/{k}", page) for host, page, first in (("a", plain, 0), ("b", article, 4)) for k in range(first, first + 4)])
    assert got == dict.fromkeys(range(8), "Title\nText.")


