"""Remove lines that repeat, or nearly repeat, a line that stands earlier in the corpus.

Two lines match when at most ``percent`` of the bytes of the longer one must be inserted,
deleted or replaced. Exact repeats are settled first. Then, for what is left:

1. Cut: a line that allows n edits is cut into n + 1 segments. A line that matches it holds at
   least one of them unchanged. Lengths are dealt into bands with segments of one width.
2. Probe: each line looks up its substrings of that width in the bands of lines that are as
   long as itself or somewhat longer.
3. Verify: lines that share a segment are compared if its places, their lengths and their
   letter counts allow a match, and a banded edit distance decides.

Tables of bounded size tell beforehand which segments and substrings meet, so only those are
shuffled. On corpora far beyond that size more substrings get through; results stay the same.

Lines that share a segment are compared with the first of them to begin with, and with each
other only if that hasn't linked them yet, so many near copies of a line cost few comparisons.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import hash_table
from . import textblocks as tb
from .components import components
from .scratch import Scratch

PERCENT = 5  # of the bytes of a line that may differ
MIN_BYTES = 40  # in shorter lines, an edit or two can change all that they say
_LETTER_GROUPS = 8
_STRETCH = np.uint64(0xA0761D6478BD642F)
_NARROW = 31  # edits whose band fits a 64-bit word


class Band(NamedTuple):
    """Lines of ``low`` to ``high - 1`` bytes, cut into segments of ``width`` bytes, and those from
    ``least`` on that may match one of them. ``edits`` is the most that any of them allows."""

    least: int
    low: int
    high: int
    width: int
    edits: int

    def key(self, piece: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Names a piece and the stretch of a line that it begins in, twice as long as all edits can move it."""
        return tb.mix(piece + (place // (2 * self.edits) + 1).astype(np.uint64) * _STRETCH)


@lru_cache
def _bands(percent: int, min_bytes: int, longest: int) -> list[Band]:
    out, low = [], max(min_bytes, -(-100 // percent))  # shorter lines allow no edit
    while low <= longest:
        high = low + max(1, low // 8)
        size = np.arange(low, high)
        out.append(Band(max(min_bytes, low - high * percent // 100), low, high, int((size // (size * percent // 100 + 1)).min()), (high - 1) * percent // 100))
        low = high
    return out


def _worded_lines(block: tb.Block) -> tb.Spans:
    """Lines with a letter, a digit or a non-ASCII character; rules and brackets may repeat."""
    spans = tb.lines(block)
    seen = np.concatenate([[0], np.cumsum(~tb.ASCII_SIGNS[block.data])])
    worded = seen[spans.end] > seen[spans.start]
    return tb.Spans(*(x[worded] for x in spans))


def line_places(docs: DataFrame) -> DataFrame:
    """``line`` (a hash), ``id`` and ``place`` of every line with a word; places count from 0."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                spans = _worded_lines(block)
                feeds = np.concatenate([[0], np.cumsum(block.data == 10)])
                place = feeds[spans.start] - feeds[block.offsets[spans.row]]
                yield pa.record_batch([pa.array(tb.SpanHasher(block.data)(spans.start, spans.end).view(np.int64)),
                                       batch.column(0).take(pa.array(spans.row + block.first)), pa.array(place.astype(np.int32))],
                                      ["line", "id", "place"])

    return docs.mapInArrow(places, f"line long, id {docs.schema['id'].dataType.simpleString()}, place int")


def _letter_counts(block: tb.Block, spans: tb.Spans) -> np.ndarray:
    """Counts of eight groups of bytes, modulo 256, packed into one number."""
    out = np.zeros(len(spans.start), np.uint64)
    for group in range(_LETTER_GROUPS):
        sums = np.concatenate([np.zeros(1, np.uint8), np.cumsum(block.data % _LETTER_GROUPS == group, dtype=np.uint8)])
        out = out << np.uint64(8) | (sums[spans.end] - sums[spans.start]).astype(np.uint64)
    return out


class Pieces(NamedTuple):
    """Substrings of lines: a key of their bytes and band, the line and the place in it of each,
    and whether it is one of the segments of its line."""

    band: Band
    key: np.ndarray
    line: np.ndarray
    place: np.ndarray
    segment: np.ndarray


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each k, ``count[k]`` rows: k, and a number from 0 on."""
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def _pieces(block: tb.Block, spans: tb.Spans, percent: int, min_bytes: int, segments_only: bool) -> Iterator[Pieces]:
    hasher, size = tb.SpanHasher(block.data), spans.end - spans.start
    for band in _bands(percent, min_bytes, 2 * int(size.max(initial=0))):
        lines = np.flatnonzero((size >= (band.low if segments_only else band.least)) & (size < band.high))
        if not len(lines):
            continue
        segments = np.where(size[lines] >= band.low, size[lines] * percent // 100 + 1, 0)
        if segments_only:
            row, place = _spread(segments)
            place *= band.width
        else:
            row, place = _spread(size[lines] - band.width + 1)
        start = spans.start[lines][row] + place
        own = (place % band.width == 0) & (place < segments[row] * band.width)
        yield Pieces(band, tb.mix(hasher(start, start + band.width) + np.uint64(band.low)), lines[row], place, own)


def _long_lines(column: pa.Array, min_bytes: int) -> Iterator[tuple[tb.Block, tb.Spans]]:
    for block in tb.blocks(column):
        spans = tb.lines(block)
        long = spans.end - spans.start >= min_bytes
        yield block, tb.Spans(*(x[long] for x in spans))


class Ranges(NamedTuple):
    """Each key of a line once, with the first and the last place that it has there. A line that
    repeats a few words over and over has few keys, however long it is."""

    key: np.ndarray
    line: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _ranges(key: np.ndarray, line: np.ndarray, place: np.ndarray) -> Ranges:
    order = np.lexsort((place, key, line))
    key, line, place = key[order], line[order], place[order]
    edge = np.ones(len(key) + 1, bool)
    edge[1:-1] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
    first = np.flatnonzero(edge[:-1])
    return Ranges(key[first], line[first], place[first], place[edge[1:]])


def _segment_keys(piece: Pieces) -> Iterator[np.ndarray]:
    """Keys of the segments, without and with their stretch, each once for a line."""
    for key in (piece.key, piece.band.key(piece.key, piece.place)):
        yield _ranges(key, piece.line, piece.place).key


def _own(piece: Pieces, probes: np.ndarray) -> Ranges:
    """The segments that some line probes."""
    key = piece.band.key(piece.key, piece.place)
    at = np.flatnonzero(hash_table.held(probes, key))
    return _ranges(key[at], piece.line[at], piece.place[at])


def _met(piece: Pieces, segments: np.ndarray) -> Ranges:
    """The substrings that are segments of other lines, in one of the two stretches that edits
    may have moved them from. The table holds the segments of the line itself too, so those
    must have been entered twice."""
    near = np.flatnonzero(hash_table.held(segments, piece.key, piece.segment))
    place, edits = piece.place[near], piece.band.edits
    low, high = np.maximum(place - edits, 0), place + edits
    other = np.flatnonzero(high // (2 * edits) != low // (2 * edits))
    near, place, begin = np.concatenate([near, near[other]]), np.concatenate([place, place[other]]), np.concatenate([low, high[other]])
    key = piece.band.key(piece.key[near], begin)
    at = np.flatnonzero(hash_table.held(segments, key))
    found = _ranges(key[at], piece.line[near[at]], place[at])
    own, named = np.flatnonzero(piece.segment), lambda key, line: tb.mix(key ^ tb.mix(line.astype(np.uint64)))
    itself = np.isin(named(found.key, found.line), named(piece.band.key(piece.key[own], piece.place[own]), piece.line[own]))
    met = hash_table.held(segments, found.key, itself)
    return Ranges(*(x[met] for x in found))


def _shared_pieces(texts: DataFrame, known: Broadcast, percent: int, min_bytes: int, segments_only: bool) -> DataFrame:
    """``key``, ``line`` and places (``low`` to ``high``) of the pieces that the table ``known`` holds, with the line's ``size`` and ``letters``."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, spans in _long_lines(batch.column(0), min_bytes):
                name, size, letters = tb.SpanHasher(block.data)(spans.start, spans.end), spans.end - spans.start, _letter_counts(block, spans)
                for piece in _pieces(block, spans, percent, min_bytes, segments_only):
                    key, line, low, high = _own(piece, known.value) if segments_only else _met(piece, known.value)
                    yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(name[line].view(np.int64)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                                           pa.array(size[line].astype(np.int32)), pa.array(letters[line].view(np.int64))], ["key", "line", "low", "high", "size", "letters"])

    return texts.mapInArrow(pieces, "key long, line long, low int, high int, size int, letters long")


def _differs_at(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) if differ.any() else n


def _is_within(a: bytes, b: bytes, most: int) -> bool:
    """Bit-parallel edit distance within a band of ``most`` bytes to both sides of the diagonal.

    Bit i of ``up`` and ``down`` says how the distance changes from one byte of the longer line to
    the next, at the i-th place of the band. The band moves on by a byte with each of the other line.
    """
    same = _differs_at(a, b)
    a, b = a[same:], b[same:]
    same = _differs_at(a[::-1], b[::-1])
    a, b = sorted((a[:len(a) - same], b[:len(b) - same]), key=len, reverse=True)
    if len(a) - len(b) > most or len(a) <= most:
        return len(a) <= most
    band, edge = 2 * most + 1, len(a) - most  # from ``edge`` on the band reaches beyond a
    every = (1 << band) - 1
    up, down, distance = every >> most << most, 0, most
    letters, step = np.frombuffer(a, np.uint8), max(band, 256)
    for begin in range(0, len(b), step):
        part, ahead = letters[max(begin - most, 0):begin + step + most], max(most - begin, 0)
        bits = {byte: int.from_bytes(np.packbits(part == byte, bitorder="little").tobytes(), "little") << ahead for byte in set(b[begin:begin + step])}
        for at, byte in enumerate(b[begin:begin + step]):
            equal = bits[byte] >> at & every
            level = ((equal & up) + up ^ up | equal | down) & every
            more, less = down | every & ~(level | up), level & up
            if begin + at < edge:
                distance += not level >> band - 1
            else:
                last = len(a) - begin - at - 1 + most
                distance += (more >> last & 1) - (less >> last & 1)
            if distance - min(len(b) - edge, len(b) - begin - at - 1) > most:
                return False
            level >>= 1
            up, down = less | every & ~(level | more), level & more
    return distance <= most


def _matches(a: bytes, b: bytes, most: int) -> bool:
    """Whether most edits suffice; near copies are mostly settled in a narrow band."""
    return any(_is_within(a, b, band) for band in (64, 1024) if 8 * band < most) or _is_within(a, b, most)


def _narrow_distances(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Edit distances, right where they are at most ``_NARROW``, of many pairs at once: the band of
    ``_is_within`` in one word a pair. Each a is longer than ``_NARROW``, and no shorter than its b."""
    size_a, size_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    longest = int(size_b.max(initial=0))
    table = lambda texts, width, other: np.frombuffer(b"".join(x.ljust(width, other) for x in texts), np.uint8).reshape(len(texts), width)
    # The fillers never stand in UTF-8 text.
    rows = table([b"\xff" * _NARROW + x for x in a], max(int(size_a.max()), longest) + _NARROW + 64, b"\xff")
    columns = np.ascontiguousarray(table(b, longest, b"\xfe").T)
    every, one, top = np.uint64((1 << 2 * _NARROW + 1) - 1), np.uint64(1), np.uint64(2 * _NARROW)
    up, down = np.full(len(a), every >> np.uint64(_NARROW) << np.uint64(_NARROW)), np.zeros(len(a), np.uint64)
    distance = np.full(len(a), _NARROW)
    for at, letter in enumerate(columns):
        equal = np.packbits(rows[:, at:at + 64] == letter[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        level = ((equal & up) + up ^ up | equal | down) & every
        more, less = down | every & ~(level | up), level & up
        last = np.clip(size_a - at - 1 + _NARROW, 0, 2 * _NARROW + 1).astype(np.uint64)
        change = np.where(at < size_a - _NARROW, (~level >> top & one).astype(np.int64), (more >> last & one).astype(np.int64) - (less >> last & one).astype(np.int64))
        distance += np.where(at < size_b, change, 0)
        level >>= one
        up, down = less | every & ~(level | more), level & more
    return distance


def within_edits(a: list[bytes], b: list[bytes], max_edits: int | Sequence[int]) -> np.ndarray:
    """Whether each pair is at most ``max_edits`` edits apart, a number for all or one for each."""
    most = np.broadcast_to(max_edits, len(a))
    pairs = [(x, y) if len(x) >= len(y) else (y, x) for x, y in zip(a, b)]
    size = np.array([(len(x), len(y)) for x, y in pairs], np.int64).reshape(-1, 2)
    out = size[:, 0] - size[:, 1] <= most
    narrow = out & (most <= _NARROW) & (size[:, 0] > _NARROW)
    for k in np.flatnonzero(out & ~narrow):
        out[k] = _matches(*pairs[k], int(most[k]))
    order = np.flatnonzero(narrow)[np.argsort(size[narrow, 1], kind="stable")]
    for begin in range(0, len(order), 2048):
        some = order[begin:begin + 2048]
        out[some] = _narrow_distances(*zip(*(pairs[k] for k in some))) <= most[some]
    return out


def _line_texts(texts: DataFrame, wanted: DataFrame, scratch: Scratch, min_bytes: int) -> DataFrame:
    """``line`` and ``text`` of the wanted lines."""
    known = hash_table.build(wanted, lambda batch: iter([tb.mix(batch.column(0).to_numpy().view(np.uint64))]), wanted.count())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, spans in _long_lines(batch.column(0), min_bytes):
                line = tb.SpanHasher(block.data)(spans.start, spans.end)
                met = np.flatnonzero(hash_table.held(known.value, tb.mix(line)))
                text = [block.data[lo:hi].tobytes() for lo, hi in zip(spans.start[met], spans.end[met])]
                yield pa.record_batch([pa.array(line[met].view(np.int64)), pa.array(text, pa.binary())], ["line", "text"])

    lines = texts.mapInArrow(found, "line long, text binary").join(wanted, "line", "left_semi").dropDuplicates(["line"])
    lines = scratch.table(lines, "texts")
    known.destroy()
    return lines


def _verified(texts: DataFrame, candidates: DataFrame, scratch: Scratch, percent: int, min_bytes: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of lines that match."""
    candidates = scratch.table(candidates.distinct(), "candidates")
    wanted = scratch.table(candidates.select(F.col("a").alias("line")).union(candidates.select("b")).distinct(), "wanted")
    lines = _line_texts(texts, wanted, scratch, min_bytes)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(k).to_pylist() for k in (2, 3))
            match = pa.array(within_edits(a, b, [max(len(x), len(y)) * percent // 100 for x, y in zip(a, b)]))
            yield pa.RecordBatch.from_arrays([pc.filter(batch.column(k), match) for k in (0, 1)], ["a", "b"])

    found = (candidates.join(lines.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
             .join(lines.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))
    return scratch.table(found, "links")


def _may_match(percent: int) -> Column:
    """Whether the edits that two lines ``o`` and ``s`` need at least, before and after a run that
    they share and by their letter counts, are few enough. An edit changes two counts at most.

    The run may have moved by any number of bytes between ``least`` and ``furthest``. The edits
    before and after it add up to the difference in length, if it moved by no more than that."""
    longer = F.col("o.size") - F.col("s.size")
    least, furthest = F.col("o.low") - F.col("s.high"), F.col("o.high") - F.col("s.low")
    apart = F.abs(longer) + 2 * F.greatest(F.lit(0), least - F.greatest(longer, F.lit(0)), F.least(longer, F.lit(0)) - furthest)
    count = lambda side, group: F.shiftright(f"{side}.letters", 8 * group).bitwiseAND(F.lit(255)).cast("int")
    change = [F.abs(count("o", g) - count("s", g)) for g in range(_LETTER_GROUPS)]
    most = F.greatest("o.size", "s.size").cast("long") * percent
    return (apart * 100 <= most) & (sum(F.least(c, 256 - c) for c in change) * 50 <= most)


def _near_lines(texts: DataFrame, scratch: Scratch, percent: int, min_bytes: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines that match, enough to link all that matches link."""
    n_segments = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * percent // 100
    segments = hash_table.build(texts, lambda batch: (key for block, spans in _long_lines(batch.column(0), min_bytes)
                                                      for piece in _pieces(block, spans, percent, min_bytes, True)
                                                      for key in _segment_keys(piece)), 2 * n_segments)
    probes = scratch.table(_shared_pieces(texts, segments, percent, min_bytes, False), "probes")
    segments.destroy()
    met = hash_table.build(probes.select("key"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), probes.count())
    index = scratch.table(_shared_pieces(texts, met, percent, min_bytes, True), "index")
    met.destroy()
    first = index.groupBy("key").agg(F.min("line").alias("first"))
    index = scratch.table(index.join(first, "key"), "index")

    def pairs(one: DataFrame, also: Column) -> DataFrame:
        found = one.alias("o").join(rest.alias("s"), (F.col("o.key") == F.col("s.key")) & (F.col("o.line") != F.col("s.line")) & also & _may_match(percent))
        return found.select(F.least("o.line", "s.line").alias("a"), F.greatest("o.line", "s.line").alias("b"))

    rest = probes
    links = _verified(texts, pairs(index.where("line = first"), F.lit(True)), scratch, percent, min_bytes)
    linked = scratch.table(components(links, scratch).withColumnRenamed("id", "line"), "linked")
    placed = lambda pieces: pieces.join(linked, "line", "left").withColumn("component", F.coalesce("component", "line"))
    rest = placed(probes)
    return links.union(_verified(texts, pairs(placed(index.where("line != first")), F.col("o.component") != F.col("s.component")), scratch, percent, min_bytes))


def _later_places(lines: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``id`` and ``repeated``, the sorted places of all lines but the first of each kind."""
    first = lines.groupBy("line").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = lines.join(scratch.table(first.select("line", "first"), "first"), "line").where(F.struct("id", "place") != F.col("first"))
    return scratch.table(again.groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("repeated")), name)


def _without(text: Column, repeated: Column) -> Column:
    """The text without the lines at the given places, in time linear in its lines."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for value, gone in zip(texts, places):
            value, gone = value.as_py(), set(gone.as_py() or ())
            out.append("\n".join(line for place, line in enumerate(value.split("\n")) if place not in gone) if gone and value is not None else value)
        return pa.array(out, pa.string())

    return kept(text, repeated)


def repeated_lines(docs: DataFrame, percent: int = PERCENT, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``repeated``, the sorted places of lines to remove, for each document that has any.

    Lines that matches lead to, directly or over other lines, are one class; the first of a
    class in the order of ids and places stays. Equal lines match at any length, if they hold a
    word; near matches need ``min_bytes`` bytes. Null and empty texts have no lines. Ids must be unique.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    equal = _later_places(line_places(docs), scratch, "equal")
    texts = scratch.table(docs.join(equal, "id", "left").select(_without(F.col("text"), F.col("repeated")).alias("text")), "distinct")
    links = scratch.table(_near_lines(texts, scratch, percent, min_bytes), "near_lines")
    near = scratch.table(components(links, scratch).withColumnRenamed("id", "line"), "near")
    lines = line_places(docs).join(near, "line", "left").select(F.coalesce("component", "line").alias("line"), "id", "place")
    result = _later_places(lines, scratch, "repeated").withColumnRenamed("id", id_col)
    scratch.drop("equal", "distinct", "probes", "index", "candidates", "wanted", "texts", "links", "linked", "near_lines", "edges", "near", "first")
    return result


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT, min_bytes: int = MIN_BYTES, id_col: str = "doc_id",
                          text_col: str = "text", count_col: str = "n_removed_lines") -> DataFrame:
    """``docs`` without its repeated lines, and ``count_col``, how many each document lost.

    See ``repeated_lines``. Documents that lose all their lines keep an empty text. Other columns
    stay, except that one named like ``count_col`` is replaced.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != count_col]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.join(repeated_lines(docs, percent, min_bytes, id_col, text_col).withColumnRenamed(id_col, "id"), "id", "left")
    columns = [(_without(F.col("text"), F.col("repeated")) if c == text_col else F.col("row").getField(c)).alias(c) for c in rows.schema["row"].dataType.names]
    return found.select(*columns, F.coalesce(F.size("repeated"), F.lit(0)).alias(count_col))
