"""Phrases whose words belong together, from the whole corpus.

1. Count: every run of up to ``longest`` words is counted by its hash in a table of fixed
   size. A cell holds at least as many as each run in it occurs, so a run whose cell stays
   below ``min_count`` is rare for certain and is not looked at again.
2. Index: each task makes an FM-index (the Burrows-Wheeler transform over word numbers) of half a
   million words at a time. Starting from single words, all intervals of the index are
   extended by the word in front, which gives every run with its count, one length at a time.
3. Sum: the counts of all indexes are added, within each task first. What a phrase is worth, and which longer phrases
   it is part of, follows from the counts of its parts and extensions.

On corpora far beyond the size of the table more rare runs get through to be summed; the
result stays the same. Words are told apart by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.arith import int_div
from .textblocks import SpanHasher, blocks, lower, mix, words

CELLS = 1 << 25
LANES = 64           # parts of the table, each summed by one task
AT_ONCE = 1 << 19    # words in one index
HELD = 1 << 20       # phrases that a task holds to add up the counts of its indexes
_FULL = 255

_BREAKS = np.zeros(256, bool)  # bytes between which a phrase lies: . , ; : ! ? and line breaks
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """Words of many texts, end to end: hashes with the language mixed in, the piece that each
    lies in, its language and its text."""

    def __init__(self):
        self.hash, self.piece, self.lang, self.text, self.count, self._pieces = [], [], [], [], 0, 0

    def add(self, block, langs: np.ndarray, salts: np.ndarray) -> None:
        block = lower(block)
        spans = words(block, _GAPS)
        if not len(spans.start):
            return
        piece = np.cumsum(_BREAKS[block.data])[spans.start] + spans.row + self._pieces
        self._pieces = int(piece[-1]) + 1
        # Languages are mixed first: else the word "de" of a text in es would equal "es" of one in de.
        self.hash.append(mix(SpanHasher(block.data)(spans.start, spans.end) ^ mix(salts)[spans.row]))
        self.piece.append(piece)
        self.lang.append(langs[spans.row])
        ends = np.append(0, np.cumsum(spans.end - spans.start)).astype(np.int32)
        self.text.append(pa.StringArray.from_buffers(len(piece), pa.py_buffer(ends), pa.py_buffer(block.data[~_GAPS[block.data]])))
        self.count += len(piece)


def _gather(batches: Iterator[pa.RecordBatch], names: list[str], at_once: int) -> Iterator[_Words]:
    """The words of a task, ``at_once`` or a little more at a time. Columns: text, language.
    ``names`` receives the languages, which words refer to by number."""
    held = _Words()
    for batch in batches:
        coded = batch.column(1).dictionary_encode()
        here = coded.dictionary.to_pylist()
        names += [name for name in here if name not in names]
        langs = np.array([names.index(name) for name in here], np.int64)[coded.indices.to_numpy()]
        data = [np.frombuffer(name.encode(), np.uint8) for name in here]
        hashes = np.array([SpanHasher(d)(np.array([0]), np.array([len(d)]))[0] for d in data], np.uint64)[coded.indices.to_numpy()]
        for block in blocks(batch.column(0)):
            rows = slice(block.first, block.first + len(block.offsets) - 1)
            held.add(block, langs[rows], hashes[rows])
            if held.count >= at_once:
                yield held
                held = _Words()
    if held.count:
        yield held


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(CELLS - 1)).astype(np.int32)


def _count_table(texts: DataFrame, longest: int, at_once: int) -> np.ndarray:
    """How many runs of 1 to ``longest`` words fall into each cell, up to 255."""
    width = CELLS // LANES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CELLS, np.uint8)
        for held in _gather(batches, [], at_once):
            word, piece = np.concatenate(held.hash), np.concatenate(held.piece)
            run, cells = np.zeros(len(word), np.uint64), []
            for k in range(min(longest, len(word))):
                run = run[:len(word) - k] * _STEP + word[k:]
                cells.append(_cell(run[piece[:len(word) - k] == piece[k:]]))
            cells = np.sort(np.concatenate(cells))
            first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            times = np.diff(np.append(first, len(cells)))
            at = cells[first]
            table[at] = np.minimum(table[at] + times, _FULL)
        if table.any():
            yield pa.RecordBatch.from_pydict({"lane": pa.array(range(LANES), pa.int32()),
                                              "cells": pa.array([part.tobytes() for part in table.reshape(LANES, width)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes: dict[int, np.ndarray] = {}
        for batch in batches:
            for lane, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = lanes.setdefault(lane, np.zeros(width, np.uint16))
                np.minimum(held + np.frombuffer(cells.as_buffer(), np.uint8), _FULL, out=held)
        for lane, held in lanes.items():
            yield pa.RecordBatch.from_pydict({"lane": pa.array([lane], pa.int32()), "cells": pa.array([held.astype(np.uint8).tobytes()], pa.binary())})

    schema = "lane int, cells binary"
    table = np.zeros((LANES, width), np.uint8)
    for row in texts.mapInArrow(count, schema).repartition(LANES, "lane").mapInArrow(add, schema).collect():  # at most LANES rows
        table[row.lane] = np.frombuffer(row.cells, np.uint8)
    return table.reshape(-1)


def _index_runs(number: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length up to ``longest`` (at most 4): where the first copy of each run of words in the
    index starts, and its count. ``number`` holds word numbers from 1, and 0 between pieces."""
    n = len(number)
    ahead = lambda values, k: np.append(values[k:], np.zeros(k, values.dtype))
    shift = np.int64(32)
    pair = np.unique(number << shift | ahead(number, 1), return_inverse=True)[1]
    suffixes = np.argsort(pair << shift | ahead(pair, 2), kind="stable")  # ordered by their first four words
    before = number[suffixes - 1]                     # the transform: the word in front of each suffix
    source = np.argsort(before, kind="stable")        # where a suffix was before it got its first word
    first = number[suffixes]
    start = np.append(True, first[1:] != first[:-1])  # intervals of single words
    for length in range(1, longest + 1):
        if length > 1:
            # Words in front split each interval; the parts that share a word are again intervals.
            interval = np.cumsum(start)[source]
            front = before[source]
            start = np.append(True, (front[1:] != front[:-1]) | (interval[1:] != interval[:-1]))
        begin = np.flatnonzero(start)
        place = suffixes[begin]
        whole = place + length <= n
        for k in range(length):
            whole &= number[np.minimum(place + k, n - 1)] > 0
        yield length, place[whole], np.diff(np.append(begin, n))[whole]


def phrase_counts(docs: DataFrame, text: str, lang: str, longest: int, min_count: int, at_once: int = AT_ONCE) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and ``count``, for every run of up to ``longest``
    words that occurs ``min_count`` times (and some rarer ones); words 0: all words of a language."""
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    table = docs.sparkSession.sparkContext.broadcast(_count_table(texts, longest, at_once))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        row = lambda langs, phrases, length, counts: pa.RecordBatch.from_pydict({
            "lang": pa.array(names, pa.string()).take(pa.array(langs)), "phrase": phrases, "words": pa.array(np.full(len(counts), length, np.int32)), "count": pa.array(counts, pa.int64())})
        pending: dict[int, list[tuple]] = {}  # by length, what the indexes since the last output found

        def add_up() -> int:
            """Keep one entry per phrase of all those indexes; returns how many there are."""
            for length, found in pending.items():
                runs, counts, langs = (np.concatenate(column) for column in list(zip(*found))[:3])
                runs, first, same = np.unique(runs, return_index=True, return_inverse=True)
                total = np.bincount(same, weights=counts).astype(np.int64)
                pending[length] = [(runs, total, langs[first], pa.concat_arrays([part[3] for part in found]).take(pa.array(first)))]
            return sum(len(found[0][0]) for found in pending.values())

        def summed() -> Iterator[pa.RecordBatch]:
            add_up()
            while pending:
                length, [(_, counts, langs, phrases)] = pending.popitem()
                yield row(langs, phrases, length, counts)

        for held in _gather(batches, names, at_once):
            word, piece, langs = map(np.concatenate, (held.hash, held.piece, held.lang))
            total = np.bincount(langs)
            present = np.flatnonzero(total)
            yield row(present, pa.array([""] * len(present), pa.string()), 0, total[present])
            # Word i stands at i + the number of piece ends before it.
            at = np.arange(len(word)) + np.cumsum(np.append(0, piece[1:] != piece[:-1]))
            texts = pa.concat_arrays(held.text)
            number = np.zeros(at[-1] + 2, np.int64)
            number[at] = np.unique(word, return_inverse=True)[1] + 1
            origin = np.zeros(len(number), np.int64)
            origin[at] = np.arange(len(word))
            for length, place, counts in _index_runs(number, longest):
                place = origin[place]
                run = np.zeros(len(place), np.uint64)
                for k in range(length):
                    run = run * _STEP + word[place + k]
                often = table.value[_cell(run)] >= min(min_count, _FULL)
                run, place, counts = run[often], place[often], counts[often]
                if len(place):
                    parts = [texts.take(pa.array(place + k)) for k in range(length)]
                    phrases = parts[0] if length == 1 else pc.binary_join_element_wise(*parts, " ")
                    pending.setdefault(length, []).append((run, counts, langs[place], phrases))
            if sum(len(part[0]) for found in pending.values() for part in found) >= HELD and add_up() >= HELD // 2:
                yield from summed()
        yield from summed()

    found = texts.mapInArrow(count, "lang string, phrase string, words int, count long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, min_count: int = 30, inside: int = 80,
                 top: int = 2000, at_once: int = AT_ONCE) -> DataFrame:
    """The ``top`` phrases of each language, of 2 to ``longest`` (at most 4) words that occur at
    least ``min_count`` times: ``lang, rank, phrase, a, l, r, n, score``.

    A to Z count as lower case; a phrase crosses no line break and none of ``. , ; : ! ?``.
    ``a`` is the count of the phrase, and ``l`` and ``r`` those of its two parts, cut where the
    score floor(2000000 a / (l + r)) is lowest (ties: after the fewest words); ``n`` counts all words of the language.
    A phrase is left out if ``inside`` percent of its occurrences or more lie in one longer
    phrase. Ties in score go to the greater ``a``, then by text.

    Each index holds about ``at_once`` words. A null text is empty and a null language is ``und``. Repeated rows count each time; other
    columns play no part.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words")
    counts = phrase_counts(docs, text, lang, longest, min_count, at_once).where(f"words = 0 or count >= {int(min_count)}").checkpoint()
    parts = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words")).alias("right"))
    count_of = lambda part, name: counts.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    both = F.col("l").cast("decimal(38,0)") + F.col("r")
    worth = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(int_div(F.col("a").cast("decimal(31,0)") * F.lit(2000000), both).alias("score"), "k", "l", "r")).alias("cut"))

    span = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size)))))
    longer = phrases.where("words > 2").select("lang", span.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = worth.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * inside))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
