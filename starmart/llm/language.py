"""Language of whole texts and of the passages in them.

Each word gets a score for every language: the summed log-odds of its letter
trigrams, learned from labelled texts. The script of a word narrows its
candidates to languages seen in that script. The Viterbi path over a text's
words, with a penalty for every change of language, labels its passages; the
language of most letters is that of the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import textblocks as tb

TEXTS_PER_LANGUAGE = 2_000  # labelled texts that the scores are learned from
SWITCH_PENALTY = 12.0
_CODE_BITS = 16
_RANGE_BITS = 12  # of hashes that are counted by range
_BARRED = -50.0  # log-odds of a word in a script that the language isn't written in
RESULT_TYPE = "struct<lang: string, share: double, spans: array<struct<lang: string, first_word: int, words: int>>>"

# Scripts by the first byte of a letter in UTF-8; 0 belongs to no script of its own.
_SCRIPT = np.zeros(256, np.uint8)
for _number, _lead_bytes in enumerate([
        [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],  # Latin
        [0xCE, 0xCF],  # Greek
        [*range(0xD0, 0xD5)],  # Cyrillic
        [0xD6, 0xD7],  # Armenian and Hebrew
        [*range(0xD8, 0xDC)],  # Arabic
        [0xE0, 0xE1],  # Indic, Thai, Georgian, Ethiopic
        [0xE3], [*range(0xE4, 0xEA)], [*range(0xEA, 0xEE)]], start=1):  # Kana, Han, Hangul
    _SCRIPT[_lead_bytes] = _number
_SCRIPTS = int(_SCRIPT.max()) + 1
_NO_LETTER = tb.ASCII_SIGNS | np.array([48 <= b < 58 for b in range(256)])


class LanguageModel(NamedTuple):
    languages: list[str]
    log_odds: np.ndarray  # language, trigram code
    written_in: np.ndarray  # language, script


def _letters(block: tb.Block) -> tuple[np.ndarray, tb.Spans]:
    """Trigram code that ends at each byte, with signs and digits as spaces; the words."""
    data = np.where(_NO_LETTER[block.data], 32, tb.lower(block).data).astype(np.uint32)
    code = data * np.uint32(0x9E3779B1)
    code[1:] += data[:-1] * np.uint32(0x85EBCA77)
    code[2:] += data[:-2] * np.uint32(0xC2B2AE3D)
    code ^= code >> np.uint32(15)
    return (code * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - _CODE_BITS), tb.words(block, _NO_LETTER)


def _scripts(block: tb.Block, words: tb.Spans) -> np.ndarray:
    """Script of each word: the highest numbered of its letters, as Latin letters mix with others."""
    if not len(words.start):
        return np.empty(0, np.uint8)
    cuts = np.stack([words.start, words.end], axis=1).reshape(-1)
    return np.maximum.reduceat(np.append(_SCRIPT[block.data], np.uint8(0)), cuts)[::2]


def learn(texts: list[str], langs: list[str]) -> LanguageModel:
    """Learn the scores of every language in ``langs``, the label of each text."""
    languages = sorted(set(langs))
    counts = np.zeros((len(languages), 1 << _CODE_BITS))
    written = np.zeros((len(languages), _SCRIPTS))
    number = np.array([languages.index(lang) for lang in langs], np.int64)
    for i in range(len(languages)):
        for block in tb.blocks(pa.array([t for t, n in zip(texts, number) if n == i], pa.large_string())):
            code, words = _letters(block)
            counts[i] += np.bincount(code, minlength=1 << _CODE_BITS)
            written[i] += np.bincount(_scripts(block, words), minlength=_SCRIPTS)
    counts += 0.5
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    shares = written / np.maximum(written.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, (share - share.mean(axis=0)).astype(np.float32) if len(languages) else share, shares > 0.01)


def _least_hashed(ids: DataFrame, count: int) -> DataFrame:
    """``id``, ``lang`` and ``hash`` of somewhat more than ``count`` rows of each language, those of
    least hash among them. Hashes are counted by range first, so that no task sorts a whole language."""
    ids = ids.withColumn("hash", F.xxhash64("id")).withColumn("range", F.shiftright("hash", 64 - _RANGE_BITS))
    up_to = F.sum("rows").over(Window.partitionBy("lang").orderBy("range"))
    ranges = ids.groupBy("lang", "range").agg(F.count(F.lit(1)).alias("rows")).withColumn("before", up_to - F.col("rows")).where(F.col("before") < count)
    return ids.join(F.broadcast(ranges.select("lang", "range")), ["lang", "range"]).select("id", "lang", "hash")


def learn_from(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
               texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``texts_per_language`` texts of each label, chosen by a hash of their ids."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "id"))
    chosen = (_least_hashed(labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")), texts_per_language).withColumn("place", place)
              .where(F.col("place") <= texts_per_language).select("id"))
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id", "left_semi").orderBy("id").toPandas())
    return learn(rows["text"].tolist(), rows["lang"].tolist())


def _word_scores(block: tb.Block, model: LanguageModel) -> tuple[np.ndarray, tb.Spans]:
    code, words = _letters(block)
    scores = np.empty((len(model.languages), len(words.start)))
    script = _scripts(block, words)
    known = model.written_in.any(axis=0)[script]
    last = np.minimum(words.end, len(code) - 1)  # the trigram that ends just after the word
    for i in range(len(model.languages)):
        sums = np.concatenate([[0.0], np.cumsum(model.log_odds[i][code], dtype=np.float64)])
        scores[i] = sums[last + 1] - sums[words.start] if len(code) else 0
        scores[i][known & ~model.written_in[i][script]] = _BARRED
    return scores, words


def _needs_switch(scores: np.ndarray, row: np.ndarray, best: np.ndarray, rows: int, penalty: float) -> np.ndarray:
    """Rows where some run of words gains more than half the penalty in another language than
    the row's best one. In all others the best language alone is the Viterbi path: one of k
    other runs has k - 1 changes at least, and k changes if k is 1, as no language is better
    over the whole row."""
    out = np.zeros(rows, bool)
    begin = np.flatnonzero(np.r_[True, np.diff(row) != 0])
    for lang in scores:
        gain = lang - scores[best[row], np.arange(len(row))]
        total = np.cumsum(gain)
        before = np.concatenate([[0.0], total[:-1]])
        # Shifted far down from row to row, the running minimum starts afresh in each.
        shift = row * (np.abs(total).max(initial=0.0) * 2 + 1)
        low = np.minimum.accumulate(before - shift) + shift
        out[row[begin]] |= np.maximum.reduceat(total - low, begin) > penalty / 2
    return out


def _viterbi(scores: np.ndarray, begin: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word of some rows, which are followed side by side."""
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    longest, langs = int(size[0]), len(scores)
    stays = np.zeros((longest, len(size), langs), bool)
    prior = np.zeros((longest, len(size)), np.int16)
    total = np.zeros((len(size), langs))
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # rows longer than t
    for t in range(longest):
        n = active[t]
        top = total[:n].argmax(axis=1)
        switch = total[np.arange(n), top] - penalty
        prior[t, :n] = top
        stays[t, :n] = total[:n] >= switch[:, None]
        total[:n] = np.maximum(total[:n], switch[:, None]) + scores[:, begin[:n] + t].T
    path = np.zeros(scores.shape[1], np.int16)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        path[begin[:n] + t] = state[:n]
        state[:n] = np.where(stays[t, np.arange(n), state[:n]], state[:n], prior[t, :n])
    return path


def _label(column: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    langs = np.array([*model.languages, "und"], dtype=object)
    lang_out, share_out = np.full(len(column), len(langs) - 1), np.zeros(len(column))
    span_lang, span_first, span_words, span_row = [], [], [], []
    for block in tb.blocks(column) if model.languages else ():
        scores, words = _word_scores(block, model)
        if not len(words.start):
            continue
        rows, row = len(block.offsets) - 1, words.row
        begin = np.searchsorted(row, np.arange(rows))
        size = np.bincount(row, minlength=rows)
        best = np.stack([np.bincount(row, s, minlength=rows) for s in scores]).argmax(axis=0)
        path = best[row].astype(np.int16)
        mixed = np.flatnonzero(_needs_switch(scores, row, best, rows, penalty))
        if len(mixed):
            inside = np.isin(row, mixed)
            path[inside] = _viterbi(scores, begin[mixed], size[mixed], penalty)[inside]
        letters = words.end - words.start
        by_lang = np.bincount(row * len(scores) + path, letters, minlength=rows * len(scores)).reshape(rows, -1)
        filled = np.flatnonzero(size)
        lang_out[block.first + filled] = by_lang[filled].argmax(axis=1)
        share_out[block.first + filled] = by_lang[filled].max(axis=1) / by_lang[filled].sum(axis=1)
        cut = np.flatnonzero(np.r_[True, (np.diff(path) != 0) | (np.diff(row) != 0)])
        span_lang.append(path[cut])
        span_first.append(cut - begin[row[cut]])
        span_words.append(np.diff(np.r_[cut, len(row)]))
        span_row.append(row[cut] + block.first)
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    spans = pa.StructArray.from_arrays([pa.array(langs[join(span_lang)], pa.string()), pa.array(join(span_first), pa.int32()),
                                        pa.array(join(span_words), pa.int32())], ["lang", "first_word", "words"])
    offsets = np.searchsorted(join(span_row), np.arange(len(column) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(langs[lang_out], pa.string()), pa.array(share_out),
                                       pa.ListArray.from_arrays(pa.array(offsets), spans)], ["lang", "share", "spans"])


def identify(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Language of whole texts: ``lang``, the ``share`` of letters in it, and ``spans`` of words.

    Words are runs of letters. A null text, or one without a letter, is ``und``
    with share 0 and no spans. Ties go to the language that sorts first.
    """
    @F.arrow_udf(RESULT_TYPE)
    def label(column: pa.Array) -> pa.Array:
        return _label(column, model, penalty)

    has_letter = text.rlike(r"\p{L}")
    return label(F.when(has_letter, text))
