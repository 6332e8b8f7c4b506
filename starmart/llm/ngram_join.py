"""Similarity join of documents on word n-grams, and the groups that it links.

Two documents link when the Jaccard similarity of their sets of n-grams reaches
a threshold. The join is exact, up to collisions of 64-bit hashes:

1. Documents with equal sets are one *class*, which takes part once.
2. N-grams are ordered from rare to frequent, by counts in a table of fixed size.
   Documents that link share at least l of their first n - overlap + l n-grams.
   Each document picks its own l by estimated cost: a longer prefix finds more
   documents in common n-grams, but more of them must be shared. Pairs that share
   enough prefix n-grams are verified on their whole sets.
3. An n-gram in many prefixes isn't paired out. Its smallest document, the *hub*,
   is compared with each of the others. Of two documents that link, either both
   link with the hub, or they also share an n-gram that the hub lacks: else their
   overlap would lie within the hub, and so be too small, as neither document is
   smaller than the hub. So documents are searched again among n-grams outside
   their hub.
4. Where many documents of a hub share an n-gram outside it, their sets are compared in
   blocks, one task for two blocks. Those that link with the hub aren't compared with
   each other. So groups of close copies grow with their size; only documents that
   share much, but too little to link with their hub, are compared with all of their group.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import textblocks as tb
from .components import components
from .scratch import Scratch

COUNTER_BITS = 20  # counters of n-grams, 4 bytes each, sent to every executor
MAX_SHARED = 4  # largest number of prefix n-grams that a pair must share
VERIFY_COST = 4.0  # cost of verifying a pair, in costs of finding one
MANY = 64  # prefixes that hold an n-gram, from which on it gets a hub
BLOCK_DOCS = 1024  # about as many documents, or n-grams of them, make a block of a large group
BLOCK_NGRAMS = 1 << 20


def _need(a, b, percent: int):
    """Smallest overlap at which sets of a and b n-grams link."""
    return -(-percent * (a + b) // (100 + percent))


def ngram_sets(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row and the row, sorted by both. A row of fewer words
    than ``size`` has one n-gram, all of its words."""
    block = tb.lower(block)
    spans = tb.words(block)
    word = tb.SpanHasher(block.data)(spans.start, spans.end)
    grams, rows, _ = tb.shingles(word, spans.row, size)
    count = np.bincount(spans.row, minlength=len(block.offsets) - 1)
    begin = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < size))
    whole = count[short].astype(np.uint64)
    for k in range(size - 1):
        more = k < count[short]
        whole[more] = tb.mix(whole[more]) + word[begin[short[more]] + k]
    grams, rows = np.concatenate([grams, tb.mix(whole)]), np.concatenate([rows, short])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], rows[new]


def _counter(gram: np.ndarray) -> np.ndarray:
    return (gram >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def count_ngrams(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts n-grams occur, summed over those that share a counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                total += np.bincount(_counter(ngram_sets(block, size)[0]), minlength=len(total)).astype(np.uint32)
        yield pa.record_batch([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["counts"])

    def add(a: bytes, b: bytes) -> bytes:
        total = np.frombuffer(zlib.decompress(a), np.uint32) + np.frombuffer(zlib.decompress(b), np.uint32)
        return zlib.compress(total.tobytes(), 1)

    parts = texts.mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row.counts))
    return np.frombuffer(zlib.decompress(parts.treeReduce(add, depth=3)), np.uint32)


def _rare_first(grams: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = counts[_counter(grams)]
    order = np.lexsort((grams, count, rows))
    return grams[order], count[order]


def _prefixes(docs: DataFrame, size: int, percent: int, counts) -> DataFrame:
    """Of each document: the size and a digest of its set, its prefix, and how much of it a partner must share."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows = len(block.offsets) - 1
                grams, row = ngram_sets(block, size)
                n = np.bincount(row, minlength=rows)
                begin = np.cumsum(n) - n
                filled = np.flatnonzero(n)
                digests = np.zeros((2, rows), np.uint64)
                if len(filled):
                    digests[0, filled] = np.add.reduceat(tb.mix(grams), begin[filled])
                    digests[1, filled] = np.bitwise_xor.reduceat(tb.mix(grams + np.uint64(1)), begin[filled])
                grams, count = _rare_first(grams, row, counts.value)
                least = n - _need(n, -(-percent * n // 100), percent)
                found = np.concatenate([[0.0], np.cumsum(count, dtype=np.float64)])
                cost = np.full((MAX_SHARED + 1, rows), np.inf)
                for shared in range(1, MAX_SHARED + 1):
                    fits = least + shared <= n
                    cost[shared, fits] = (found[(begin + least + shared)[fits]] - found[begin[fits]]) * (1 + VERIFY_COST / shared)
                shared = np.where(n > 0, np.maximum(cost.argmin(axis=0), 1), 0)
                length = np.where(n > 0, least + shared, 0)
                inside = np.arange(len(grams)) - begin[row] < length[row]
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).slice(block.first, rows), pa.array(n), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.array(shared.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[inside].view(np.int64)))],
                    ["id", "n", "d1", "d2", "shared", "prefix"])

    return docs.mapInArrow(profile, f"id {docs.schema['id'].dataType.simpleString()}, n long, d1 long, d2 long, shared int, prefix array<long>")


def _slices(a: pa.Array, b: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of pairs of texts that hold about as much text as a block."""
    size = np.cumsum(np.asarray(pc.add(pc.binary_length(a), pc.binary_length(b)), np.int64))
    first = 0
    while first < len(a):
        stop = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + tb.BLOCK_BYTES, side="right")))
        yield first, stop
        first = stop


def _compare(pairs: DataFrame, size: int, percent: int, counts=None) -> DataFrame:
    """Whether the texts of each pair link. With ``counts``, a is the hub of b: then also
    the prefix of b among the n-grams that its hub lacks."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            for first, stop in _slices(text_a, text_b):
                rows = stop - first
                (gram_a, row_a), (gram_b, row_b) = (ngram_sets(next(tb.blocks(t.slice(first, rows), 1 << 62)), size) for t in (text_a, text_b))
                n_a, n_b = np.bincount(row_a, minlength=rows), np.bincount(row_b, minlength=rows)
                gram, row = np.concatenate([gram_a, gram_b]), np.concatenate([row_a, row_b])
                order = np.lexsort((gram, row))  # stable: a's n-gram stands before the same one of b
                twice = np.flatnonzero((gram[order][1:] == gram[order][:-1]) & (row[order][1:] == row[order][:-1]))
                shared = np.zeros(len(gram), bool)
                shared[order[twice + 1]] = True
                overlap = np.bincount(row[shared], minlength=rows)
                length, own = np.zeros(rows, np.int64), np.empty(0, np.uint64)
                if counts is not None:
                    rest = ~shared[len(gram_a):]
                    own, _ = _rare_first(gram_b[rest], row_b[rest], counts.value)
                    n_own = n_b - overlap
                    must_share = np.maximum(1, _need(n_b, np.maximum(n_a, -(-percent * n_b // 100)), percent) - overlap)
                    length = np.maximum(0, n_own - must_share + 1)
                    own = own[np.arange(len(own)) - np.repeat(np.cumsum(n_own) - n_own, n_own) < np.repeat(length, n_own)]
                yield pa.record_batch([
                    a.slice(first, rows), b.slice(first, rows), pa.array(n_b), pa.array(overlap >= _need(n_a, n_b, percent)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(own.view(np.int64)))],
                    ["a", "b", "n", "linked", "prefix"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}, n long, linked boolean, prefix array<long>")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))


def _set_bytes(texts: DataFrame, size: int) -> DataFrame:
    """``id`` and ``grams``, the n-grams of each text as 64-bit numbers."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows = len(block.offsets) - 1
                grams, row = ngram_sets(block, size)
                ends = np.cumsum(np.bincount(row, minlength=rows))[:-1]
                yield pa.record_batch([batch.column(0).slice(block.first, rows), pa.array([g.tobytes() for g in np.split(grams, ends)], pa.binary())], ["id", "grams"])

    return texts.select("id", "text").mapInArrow(sets, f"id {texts.schema['id'].dataType.simpleString()}, grams binary")


def _overlaps(grams: np.ndarray, row: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Sizes of the overlaps of each set marked in ``left`` with each other one."""
    column = np.unique(grams, return_inverse=True)[1]
    on_left = left[row]
    both = np.logical_and(*(np.bincount(column[side], minlength=len(grams)) > 0 for side in (on_left, ~on_left)))
    kept = both[column]
    column, row = (np.cumsum(both) - 1)[column[kept]], row[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out, step = np.zeros((left.sum(), (~left).sum())), 4096
    for first in range(0, int(both.sum()), step):
        some = slice(*np.searchsorted(column, (first, first + step)))
        holds = np.zeros((len(left), step), np.float32)
        holds[row[some], column[some] - first] = 1
        out += holds[left] @ holds[~left].T
    return out


def _block_links(crowd: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all documents of a hub that link, beside those that link with it.

    ``crowd`` has ``hub``, ``id``, ``n`` and ``linked``. Documents not linked with their hub make
    the rows of a grid of blocks, all of its documents the columns; a task compares one cell.
    """
    def blocks(size_of, docs):
        return F.ceil(F.greatest(F.sum(docs) / BLOCK_DOCS, F.sum(size_of) / BLOCK_NGRAMS)).cast("int")

    def link(cell: pa.Table) -> pa.Table:
        ids, left = cell["id"].combine_chunks(), cell["left"].to_numpy()
        sets = [np.frombuffer(grams, np.uint64) for grams in cell["grams"].to_pylist()]
        n = np.array([len(grams) for grams in sets])
        linked = _overlaps(np.concatenate(sets), np.repeat(np.arange(len(n)), n), left) >= _need(n[left][:, None], n[~left][None, :], percent)
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        none = len(rows)
        label, before = np.arange(none), None
        while before is None or (label != before).any():  # the first row that links lead to
            before = label
            across = np.where(linked, label[:, None], none).min(axis=0, initial=none)
            label = np.minimum(label, np.where(linked, across[None, :], none).min(axis=1, initial=none))
        member, root = np.concatenate([rows, columns]), np.concatenate([label, across])
        member, root = member[root < none], rows[root[root < none]]
        pairs = pa.table({"a": ids.take(pa.array(root)), "b": ids.take(pa.array(member))})
        return pairs.filter(pc.not_equal(pairs["a"], pairs["b"]))

    open_docs = F.when(F.col("linked"), 0).otherwise(1)
    grid = crowd.groupBy("hub").agg(blocks(F.col("n") * open_docs, open_docs).alias("rows"), blocks(F.col("n"), F.lit(1)).alias("columns")).where("rows > 0")
    placed = crowd.join(grid, "hub").join(_set_bytes(texts.join(crowd, "id", "left_semi"), size), "id")
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    cells = (placed.where("not linked").select("hub", "id", "grams", F.lit(True).alias("left"), block("rows").alias("row"), every("columns").alias("column"))
             .union(placed.select("hub", "id", "grams", F.lit(False), every("rows"), block("columns"))))
    kind = crowd.schema["id"].dataType.simpleString()
    return cells.groupBy("hub", "row", "column").applyInArrow(link, f"a {kind}, b {kind}")


def _similar_size(percent: int) -> Column:
    return (F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("y.n") * 100 >= F.col("x.n") * percent)


def _may_overlap(percent: int) -> Column:
    """Whether sets that share an n-gram can link, given its place in each. As all sets have one
    order, they share no more before it than the lower place, and no more behind it than the shorter rest."""
    behind = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (F.least("x.place", "y.place") + behind) * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs without white space, A-Z in lower case; a text's set holds its
    distinct runs of ``size`` words, or all its words as one if it has fewer. Texts
    link when ``percent`` or more of the union of their sets is shared;
    ``component_id`` is the smallest id that links lead to. Null, empty and blank
    texts have no n-grams and link with nothing. Ids must be unique; a row without
    an id takes no part and has a null component.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = spark.sparkContext.broadcast(count_ngrams(docs.select("text"), size))
    profiles = scratch.table(_prefixes(docs, size, percent, counts), "profiles")

    same = profiles.where("n > 0 and id is not null").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = scratch.table(same.where("copies > 1").drop("copies"), "copies")
    copied = profiles.join(copies, ["n", "d1", "d2"]).where("id != first").select("id")
    prefixes = (profiles.where("n > 0 and id is not null").join(copied, "id", "left_anti")
                .select("id", "n", "shared", F.posexplode("prefix").alias("place", "gram")))
    often = prefixes.groupBy("gram").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    prefixes = scratch.table(prefixes.join(often, "gram"), "prefixes")

    # Pairs by n-grams that few prefixes hold. What a document must share drops by its n-grams that get a hub.
    hubbed = prefixes.where(F.col("found") > MANY).groupBy("id").agg(F.count(F.lit(1)).alias("hubbed"))
    few = (prefixes.where(F.col("found") <= MANY).join(hubbed, "id", "left")
           .withColumn("shared", F.greatest(F.lit(1), F.col("shared") - F.coalesce("hubbed", F.lit(0)))))
    x, y = few.alias("x"), few.alias("y")
    pairs = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.id") < F.col("y.id")) & _similar_size(percent) & _may_overlap(percent))
             .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
             .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("x.shared", "y.shared")).alias("shared"))
             .where("common >= shared").select("a", "b"))
    pairs = scratch.table(pairs, "pairs")
    crowd = scratch.table(prefixes.where(F.col("found") > MANY).select("gram", "id", "n"), "crowd")

    involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowd.select("id")).distinct()
    texts = scratch.table(docs.join(involved, "id", "left_semi"), "texts")
    hubs = crowd.groupBy("gram").agg(F.min(F.struct("n", "id")).alias("least"))
    starred = crowd.join(hubs, "gram").where("id != least.id").select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct()
    compared = scratch.table(_compare(_with_texts(starred, texts), size, percent, counts), "compared")

    outside = compared.select(F.col("a").alias("hub"), F.explode("prefix").alias("gram"), F.col("b").alias("id"), "n", "linked")
    often = (outside.groupBy("hub", "gram").agg(F.count(F.lit(1)).alias("found"), F.min("linked").alias("all_linked"))
             .where("found > 1 and not all_linked").drop("all_linked"))
    outside = scratch.table(outside.join(often, ["hub", "gram"]), "outside")
    crowd = scratch.table(outside.where(F.col("found") > MANY).select("hub", "id", "n", "linked").distinct(), "hub_crowds")
    few = outside.where(F.col("found") <= MANY).join(crowd.select("hub", "id", F.lit(True).alias("in_blocks")), ["hub", "id"], "left")
    x, y = (few.withColumn("in_blocks", F.coalesce("in_blocks", F.lit(False))).alias(name) for name in "xy")
    more = (x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.gram") == F.col("y.gram")) & (F.col("x.id") < F.col("y.id"))
                   & ~(F.col("x.linked") & F.col("y.linked")) & ~(F.col("x.in_blocks") & F.col("y.in_blocks")) & _similar_size(percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    verified = _compare(_with_texts(pairs.union(more).distinct(), texts), size, percent)
    links = compared.where("linked").select("a", "b").union(verified.where("linked").select("a", "b")).union(_block_links(crowd, texts, size, percent))
    links = scratch.table(links, "links")
    joined = scratch.table(components(links, scratch), "components")
    members = (profiles.select("id", "n", "d1", "d2").join(copies, ["n", "d1", "d2"], "left")
               .withColumn("first", F.coalesce("first", "id")))
    result = (members.join(joined.withColumnRenamed("id", "first"), "first", "left")
              .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                      F.when(F.col("id").isNotNull(), F.coalesce("component", "first")).alias("component_id")))
    result = scratch.table(result, "result")
    scratch.drop("profiles", "copies", "prefixes", "pairs", "crowd", "texts", "compared", "outside", "hub_crowds", "links", "edges", "components")
    counts.destroy()
    return result
