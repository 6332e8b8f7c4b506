"""Passages that stand earlier in the corpus, removed word by word.

A window of ``size`` words that repeats holds, wherever its first copy starts, at least one
whole block of ``size // 2`` words of the document it is copied from, when that document is
cut into such blocks from its first word on. So:

1. Index: the blocks of all documents are entered in a table of fixed size, once when first
   seen and once more when seen again.
2. Probe: every run of ``size // 2`` words of every document, at any place, is looked up
   there. A run that is itself a block of its document must have been seen again.
3. Extend: windows around hits are compared by their hashes, and each but the earliest copy is
   removed. Neighbouring windows add up to the longest exact repeats.

The table only spares work: a wrong hit costs a comparison, and none is missed. On corpora far
beyond its size it lets more windows through, at most all of them. Copies of a window within
one task are settled there, so a passage that a third of all documents share sends a row per
few million windows, not one per document. Hashes have 64 bits.
"""

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .textblocks import SpanHasher, blocks, mix, shingles, words

LANES = 64          # parts of the table, each built by one task
LANE_BITS = 1 << 22
PROBES = 4
AT_ONCE = 1 << 22   # hashes that a task holds before it passes them on
_AGAIN = np.uint64(0xD6E8FEB86659FD93)


def _cells(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The cells of each hash within its lane, one probe after the other."""
    mask = np.uint64(LANE_BITS - 1)
    step = (hashes >> np.uint64(22)) | np.uint64(1)
    for i in range(PROBES):
        yield ((hashes + np.uint64(i) * step) & mask).astype(np.int64)


def _lane(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _runs(column: pa.Array, size: int) -> Iterator[tuple]:
    """Per block of texts: its first row, and hash, row and place in its text of every run of
    ``size`` words."""
    for block in blocks(column):
        spans = words(block)
        hashes, row, first = shingles(SpanHasher(block.data)(spans.start, spans.end), spans.row, size)
        begin = np.searchsorted(spans.row, np.arange(len(block.offsets) - 1))
        yield block.first, hashes, row, first - begin[row]


def _index(docs: DataFrame, size: int) -> np.ndarray:
    """The table of all blocks, as bits."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held):
            ordered = np.sort(np.concatenate(held))
            ends = np.searchsorted(ordered, np.arange(1, LANES, dtype=np.uint64) << np.uint64(58))
            parts = np.split(ordered, ends)
            return pa.RecordBatch.from_pydict({"lane": pa.array(range(LANES), pa.int32()), "hashes": pa.array([p.tobytes() for p in parts], pa.binary())})

        held, count = [], 0
        for batch in batches:
            for _, hashes, _, place in _runs(batch.column(0), size):
                held.append(hashes[place % size == 0])
                count += len(held[-1])
                if count >= AT_ONCE:
                    yield packed(held)
                    held, count = [], 0
        if count:
            yield packed(held)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes: dict[int, np.ndarray] = {}
        for batch in batches:
            for lane, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = lanes.setdefault(lane, np.zeros(LANE_BITS, bool))
                found, count = np.unique(np.frombuffer(part.as_buffer(), np.uint64), return_counts=True)
                again = count > 1
                seen = np.ones(len(found), bool)
                for cells in _cells(found):
                    seen &= table[cells]
                for cells in _cells(found):
                    table[cells] = True
                for cells in _cells(mix(found[again | seen] ^ _AGAIN)):
                    table[cells] = True
        for lane, table in lanes.items():
            yield pa.RecordBatch.from_pydict({"lane": pa.array([lane], pa.int32()), "bits": pa.array([np.packbits(table, bitorder="little").tobytes()], pa.binary())})

    hashes = docs.select("text").mapInArrow(cut, "lane int, hashes binary")
    table = np.zeros((LANES, LANE_BITS // 8), np.uint8)
    for row in hashes.repartition(LANES, "lane").mapInArrow(enter, "lane int, bits binary").collect():  # at most LANES rows
        table[row.lane] = np.frombuffer(row.bits, np.uint8)
    return table


def _found(table: np.ndarray, lane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the table holds in their lanes."""
    left = np.arange(len(hashes))
    for i in range(PROBES):
        cells = next(c for j, c in enumerate(_cells(hashes[left])) if j == i)
        left = left[(table[lane[left], cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(hashes), bool)
    out[left] = True
    return out


def _text_place(text: str | None) -> int:
    """Places of a text count from here, so texts under one id are told apart."""
    return (zlib.crc32((text or "").encode()) >> 1) << 32


def _repeats(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``place`` and ``length``: runs of windows that each have an earlier copy."""
    half = size // 2
    table = docs.sparkSession.sparkContext.broadcast(_index(docs, half))
    id_field = StructField("id", docs.schema["id"].dataType)
    schema = StructType([StructField("window", LongType()), id_field, StructField("place", LongType()), StructField("length", LongType())])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(held, ids):
            """Of equal windows only the earliest is still to be compared (length 0)."""
            window, doc, place = map(np.concatenate, zip(*held))
            ids = pa.concat_arrays(ids)
            order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
            by = np.lexsort((place, order[doc], window))
            first = np.ones(len(by), bool)
            first[1:] = window[by[1:]] != window[by[:-1]]
            later = np.sort(by[~first])  # back in the order of the texts
            starts = np.ones(len(later), bool)
            starts[1:] = (doc[later[1:]] != doc[later[:-1]]) | (place[later[1:]] != place[later[:-1]] + 1)
            starts = np.flatnonzero(starts)
            at = np.concatenate([by[first], later[starts]])
            length = np.concatenate([np.zeros(first.sum(), np.int64), np.diff(np.append(starts, len(later)))])
            for lo in range(0, len(at), 1 << 18):
                part = at[lo:lo + (1 << 18)]
                yield pa.RecordBatch.from_arrays([pa.array(window[part].view(np.int64)), ids.take(pa.array(doc[part])), pa.array(place[part]),
                                                  pa.array(length[lo:lo + (1 << 18)])], names=schema.names)

        held, ids, count, docs_held = [], [], 0, 0
        for batch in batches:
            texts = batch.column(1)
            for first, hashes, row, place in _runs(texts, half):
                own = place % half == 0
                hit = _found(table.value, _lane(hashes), np.where(own, mix(hashes ^ _AGAIN), hashes))
                # A window starts where a run and the run after it belong to one text, and any run inside it is a hit.
                if not hit.any() or len(hashes) <= half:
                    continue
                total = np.append(0, np.cumsum(hit))
                start = np.flatnonzero((row[:-half] == row[half:]) & (total[half + 1:] > total[:-half - 1]))
                if not len(start):
                    continue
                window = mix(hashes[start] * np.uint64(3) + hashes[start + half])
                bases = {r: _text_place(texts[first + r].as_py()) for r in np.unique(row[start]).tolist()}
                base = np.array([bases.get(r, 0) for r in range(int(row[start].max()) + 1)], np.int64)
                held.append((window, docs_held + first + row[start], base[row[start]] + place[start]))
                count += len(start)
            ids.append(batch.column(0))
            docs_held += len(texts)
            if count >= AT_ONCE:
                yield from settled(held, ids)
                held, ids, count, docs_held = [], [], 0, 0
        if count:
            yield from settled(held, ids)

    found = docs.where("id is not null").mapInArrow(candidates, schema)
    spot = F.struct("id", "place")
    # Rows already settled share no partition with those to compare.
    earliest = F.min(spot).over(Window.partitionBy("window", F.when(F.col("length") > 0, spot)))
    return (found.withColumn("_earliest", earliest).where((F.col("length") > 0) | (spot > F.col("_earliest")))
            .select("id", "place", F.greatest("length", F.lit(1)).alias("length")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20,
                   words_col: str = "n_words", removed_col: str = "n_removed") -> DataFrame:
    """``docs`` without the words of passages that stand earlier in the corpus.

    A word goes if it lies in a run of ``size`` (even) words that also starts earlier: in a text
    of smaller ``key``, or further ahead in its own. All runs are judged on the texts as they come. Kept
    words are joined by single spaces. Adds the number of words before, and of those removed.

    A null text is empty. Texts without a key stay whole and hide nothing. Texts under one key
    are judged apart, in an order set by their checksums; equal ones count as one text, so
    neither hides the other. Other columns stay, except that columns named like the added ones
    are replaced.
    """
    if size < 2 or size % 2:
        raise ValueError("size must be even")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in (words_col, removed_col)]).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    runs = (_repeats(rows.select("id", "text"), size).groupBy("id")
            .agg(F.collect_list("place").alias("places"), F.collect_list("length").alias("lengths")))
    out = StructType([StructField("text", StringType()), StructField("words", LongType()), StructField("removed", LongType())])

    @F.arrow_udf(out)
    def without(text: pa.Array, places: pa.Array, lengths: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for value, at, length in zip(text, places, lengths):
            value = value.as_py() or ""
            parts = value.encode().split()
            counts.append(len(parts))
            if at.is_valid:
                base = _text_place(value)
                at = at.values.to_numpy() - base
                length = length.values.to_numpy()
                mine = (at >= 0) & (at < len(parts))
                change = np.zeros(len(parts) + 1, np.int64)
                np.add.at(change, at[mine], 1)
                np.subtract.at(change, at[mine] + length[mine] + size - 1, 1)
                parts = list(compress(parts, (np.cumsum(change[:-1]) == 0).tolist()))
            removed.append(counts[-1] - len(parts))
            kept.append(b" ".join(parts).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["text", "words", "removed"])

    result = rows.join(runs, "id", "left").select("row", without("text", "places", "lengths").alias("kept"))
    columns = [(F.col("kept.text") if c == text else F.col("row").getField(c)).alias(c) for c in rows.schema["row"].dataType.names]
    return result.select(*columns, F.col("kept.words").alias(words_col), F.col("kept.removed").alias(removed_col))
