"""Line-first cleaning of documents, in SQL functions only.

Each line is judged by itself: signs instead of prose, navigation, boilerplate.
Lines that fail are removed, and a document that loses too much of its text that
way is rejected. Counts of words, signs and repetition of the whole text come
along; a text that is too short or mostly repeats itself is rejected at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"
_BOILERPLATE = (r"(?i)\b(?:all rights reserved|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|uses? cookies|enable javascript"
                r"|subscribe to|sign (?:in|up)|log ?in|read more|click here|licensed under|copyright (?:\(c\)|©|[0-9]{4}))\b|©")
_BOILERPLATE_WORDS = 30  # a longer line that mentions such a phrase is prose


def _length_of(text: Column, but: str) -> Column:
    """Characters that are left without those that match ``but``."""
    return F.length(F.regexp_replace(text, but, ""))


def line_fails(line: Column) -> Column:
    """Whether a line is something else than prose. Blank lines pass."""
    size = _length_of(line, _SPACE)
    signs = _length_of(line, r"[^#*$%&|<>{}\[\]\\^~=_@!?]+") * 10 > size  # more than a tenth are signs
    links = F.size(F.split(line, r"\s[|»›•·/]\s|\s[>-]\s", 5)) > 4  # four separators stand between short entries
    boiler = line.rlike(_BOILERPLATE) & (F.size(F.split(line, _SPACE, _BOILERPLATE_WORDS + 1)) <= _BOILERPLATE_WORDS)
    return (size > 0) & (signs | links | boiler)


def _text_counts(docs: DataFrame, text: Column) -> DataFrame:
    """Counts over whole texts. Columns that later ones use more than once are made first."""
    lines = F.split("_text", "\n", -1)
    docs = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    docs = docs.withColumn("_trimmed", F.btrim("_text", F.lit(_SPACES)))
    docs = docs.withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", _SPACE)))
    word = lambda i: F.get("_words", i)
    docs = docs.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _length_of(F.col("_text"), "[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        F.filter(lines, lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("_lines"),
        F.when(F.size("_words") > 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
        .otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    return docs.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """``n_repeat_words``: words in windows of three that occur again in the text.

    Windows are sorted as numbers, their hash above and their place below, so equal
    ones are neighbours; the places of those give the words that they cover.
    """
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    place_bits = F.length(F.bin(F.size("_windows").cast("long")))
    docs = docs.withColumn("_bits", F.when(repeats, place_bits))
    shift = lambda name, x: F.call_function(name, x, F.col("_bits"))
    packed = F.transform("_windows", lambda h, i: F.coalesce(shift("shiftleft", shift("shiftright", h)) + i, F.lit(0).cast("long")))
    docs = docs.withColumn("_sorted", F.when(F.col("_bits").isNotNull(), F.sort_array(packed)))
    same = lambda x, k: F.coalesce(shift("shiftright", F.get("_sorted", k)) == shift("shiftright", x), F.lit(False))
    twice = F.filter("_sorted", lambda x, k: same(x, k + 1) | same(x, k - 1))
    places = F.transform(twice, lambda x: F.coalesce(x - shift("shiftleft", shift("shiftright", x)), F.lit(0).cast("long")))
    docs = docs.withColumn("_places", F.sort_array(places))
    covered = F.transform("_places", lambda p, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_places", k + 1) - p, F.lit(3).cast("long"))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")))


def clean_documents(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                    max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """A struct column ``quality`` beside the columns of ``docs``.

    Its fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``base_failed``, for a text of fewer than ``min_words`` words
    or with more than ``max_repeated_percent`` of them in repeated windows;
    ``clean_text``, the lines that passed; ``lost_chars``, without white space;
    ``kept``, the verdict. A null text counts as an empty one, which is rejected.
    """
    row = F.struct([docs[f"`{c}`"].alias(c) for c in docs.columns])
    counted = _repeated_words(_text_counts(docs.select(row.alias("_row")), F.col(f"_row.`{text_col}`")))
    failed = F.filter("_lines", line_fails)
    passed = F.filter(F.split("_text", "\n", -1), lambda line: ~line_fails(line))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    judged = (counted.withColumn("lost_chars", _length_of(F.array_join(failed, ""), _SPACE).cast("long"))
              .withColumn("base_failed", base_failed).withColumn("clean_text", F.array_join(passed, "\n"))
              .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") * 100 <= F.col("word_chars") * max_lost_percent)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost_chars", "kept"]
    return judged.select("_row.*", F.struct(*names).alias("quality"))
