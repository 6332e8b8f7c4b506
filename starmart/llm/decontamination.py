"""Find documents that hold passages of a benchmark.

Words of documents and test items are compared by greedy string tiling: runs of
``seed_words`` equal words, found by their Karp-Rabin hashes, are joined to the
longest common passages; the longest is marked as a tile first, and the rest is
searched again without the marked words. An item whose tiles cover
``threshold`` of its words has leaked, in whatever order its passages stand.
Items shorter than a seed have leaked where all their words stand in a row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import textblocks as tb

SEED_WORDS = 5
COVERAGE = 0.8
ITEM_BYTES = 32 << 20  # benchmark text sent to the executors at once
_FILTER_BITS = 20
MATCH_TYPE = "array<struct<item_id: string, coverage: double>>"


class Items(NamedTuple):
    """Seeds of benchmark items, sorted by hash, with the item and word each begins at."""

    ids: list[str]
    n_words: np.ndarray
    seed_words: int
    hashes: np.ndarray
    item: np.ndarray
    word: np.ndarray
    short: list[tuple[np.ndarray, np.ndarray]]  # for 1, 2, ... words: sorted hashes of whole items, and the items


def _split_unspaced(data: np.ndarray, spans: tb.Spans) -> tb.Spans:
    """Each kana and Han character is a word of its own, as these scripts set no spaces."""
    first = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # three bytes, of which only the first is in this range
    if not len(first):
        return spans
    start = np.union1d(spans.start, np.concatenate([first, np.setdiff1d(first + 3, spans.end)]))
    end = np.union1d(spans.end, np.concatenate([first + 3, np.setdiff1d(first, spans.start)]))
    return tb.Spans(start, end, spans.row[np.searchsorted(spans.start, start, side="right") - 1])


def _hashed_words(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    spans = _split_unspaced(block.data, tb.words(block, tb.ASCII_SIGNS))
    return tb.SpanHasher(block.data)(spans.start, spans.end), spans.row


def index_items(ids: list, texts: list[str | None], seed_words: int = SEED_WORDS) -> Items:
    hashes, rows, firsts = [], [], []
    n_words = np.zeros(len(ids), np.int64)
    whole = [([], []) for _ in range(1, seed_words)]
    for block in tb.blocks(pc.utf8_lower(pa.array(texts, pa.large_string()))):
        h, row = _hashed_words(block)
        count = np.bincount(row, minlength=len(block.offsets) - 1)
        n_words[block.first:block.first + len(count)] = count
        seed, seed_row, first = tb.shingles(h, row, seed_words)
        hashes.append(seed)
        rows.append(seed_row + block.first)
        firsts.append(first - (np.cumsum(count) - count)[seed_row])
        for size, (short, item) in enumerate(whole, 1):
            run, run_row, _ = tb.shingles(h, row, size)
            all_of_it = count[run_row] == size
            short.append(run[all_of_it])
            item.append(run_row[all_of_it] + block.first)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    hashes, rows, firsts = join(hashes, np.uint64), join(rows, np.int64), join(firsts, np.int64)
    order = np.argsort(hashes, kind="stable")
    whole = [(join(short, np.uint64), join(item, np.int64)) for short, item in whole]
    return Items([str(i) for i in ids], n_words, seed_words, hashes[order], rows[order], firsts[order],
                 [(short[by], item[by]) for short, item in whole for by in [np.argsort(short, kind="stable")]])


def tiled_words(doc_at: np.ndarray, item_at: np.ndarray, doc_words: int, item_words: int, seed: int) -> int:
    """Words of an item that tiles cover, given where its seeds match the document."""
    in_doc, in_item = np.zeros(doc_words + 1, np.int64), np.zeros(item_words + 1, np.int64)
    while len(doc_at):
        diagonal = doc_at - item_at
        order = np.lexsort((doc_at, diagonal))
        doc_at, item_at, diagonal = doc_at[order], item_at[order], diagonal[order]
        begins = np.flatnonzero(np.r_[True, (np.diff(diagonal) != 0) | (np.diff(doc_at) != 1)])
        size = np.diff(np.r_[begins, len(doc_at)]) + seed - 1
        for k in np.flatnonzero(size == size.max()):
            d, i, n = doc_at[begins[k]], item_at[begins[k]], size[k]
            if not in_doc[d:d + n].any() and not in_item[i:i + n].any():
                in_doc[d:d + n] = in_item[i:i + n] = 1
        taken_doc, taken_item = np.r_[0, np.cumsum(in_doc)], np.r_[0, np.cumsum(in_item)]
        free = (taken_doc[doc_at + seed] == taken_doc[doc_at]) & (taken_item[item_at + seed] == taken_item[item_at])
        doc_at, item_at = doc_at[free], item_at[free]
    return int(in_item.sum())


def _matches(column: pa.Array, items: Items, threshold: float) -> pa.Array:
    seed = items.seed_words
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[items.hashes >> np.uint64(64 - _FILTER_BITS)] = True
    out: list[list[dict]] = [[] for _ in range(len(column))]
    for block in tb.blocks(pc.utf8_lower(column)):
        h, row = _hashed_words(block)
        for size, (short, item) in enumerate(items.short, 1):
            if len(short):
                run, run_row, _ = tb.shingles(h, row, size)
                lo, hi = np.searchsorted(short, run, "left"), np.searchsorted(short, run, "right")
                held = {(int(run_row[k]), int(i)) for k in np.flatnonzero(hi > lo) for i in item[lo[k]:hi[k]]}
                for doc, i in sorted(held):
                    out[block.first + doc].append({"item_id": items.ids[i], "coverage": 1.0})
        hashes, rows, first = tb.shingles(h, row, seed)
        near = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        lo = np.searchsorted(items.hashes, hashes[near], "left")
        count = np.searchsorted(items.hashes, hashes[near], "right") - lo
        if not count.any():
            continue
        begin = np.searchsorted(row, np.arange(len(block.offsets)))  # first word of each row
        at = np.repeat(near, count)
        entry = np.repeat(lo - (np.cumsum(count) - count), count) + np.arange(count.sum())
        doc, item = rows[at], items.item[entry]
        order = np.lexsort((item, doc))
        doc, item, doc_at, item_at = doc[order], item[order], (first[at] - begin[doc])[order], items.word[entry][order]
        cuts = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0), True])
        for a, b in zip(cuts[:-1], cuts[1:]):
            n_words = items.n_words[item[a]]
            if len(np.unique(item_at[a:b])) * seed < threshold * n_words:
                continue  # tiles cover no more than this
            covered = tiled_words(doc_at[a:b], item_at[a:b], begin[doc[a] + 1] - begin[doc[a]], n_words, seed) / n_words
            if covered >= threshold:
                out[block.first + doc[a]].append({"item_id": items.ids[item[a]], "coverage": covered})
    return pa.array(out, pa.list_(pa.struct([("item_id", pa.string()), ("coverage", pa.float64())])))


def leaked_items(text: Column, items: Items, threshold: float = COVERAGE) -> Column:
    """The items whose words the text covers, with the share covered."""
    @F.arrow_udf(MATCH_TYPE)
    def find(column: pa.Array) -> pa.Array:
        return _matches(column, items, threshold)

    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", item_text: str = "text", text_col: str = "text",
               out_col: str = "leaks", seed_words: int = SEED_WORDS, threshold: float = COVERAGE,
               item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` with ``out_col``: an array of (item_id, coverage), empty for a clean document.

    Words are runs of letters, digits and non-ASCII characters, in lower case; each kana or Han
    character is a word. Null and empty texts hold nothing, and items without a word are never
    found. Items of fewer than ``seed_words`` words are found where they stand whole, so leave
    out of ``benchmark`` what is too common to tell. Repeated items are each reported. The benchmark is sent to the executors in parts of about
    ``item_bytes`` of text, one pass over the documents for all of them.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // item_bytes) or 1
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        found.append(leaked_items(F.col(text_col), index_items([r.id for r in rows], [r.text for r in rows], seed_words), threshold))
    return docs.withColumn(out_col, F.concat(*found) if parts > 1 else found[0])
