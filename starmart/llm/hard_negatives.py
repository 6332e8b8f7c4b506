"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of whole-number vectors. The best rows for an anchor are found by
Fagin's threshold algorithm: per dimension, the rows lie sorted by their component, and the
lists are read from the end that the sign of the anchor's component favours. Every row met
is scored in full. No row still unread can score more than the sum of what the lists reached,
so reading stops once that lies strictly below the last place of every result sought.

Rows are dealt into shards, and anchors into blocks; each task searches one shard for one
block. The best of each shard are then ranked together.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 2_048
FIRST_READ = 64  # entries of each list; every further read is twice as long


class _Shard:
    """Rows of one shard with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray):
        self.vectors, self.keys = vectors, keys
        self._rising = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, sought: list[tuple[np.ndarray, float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (rows that may count, lowest score, highest score): places and scores of the
        first ``k`` rows by falling score, then by key."""
        used = np.flatnonzero(anchor)
        n = len(self.keys)
        scores, seen = np.zeros(n), np.zeros(n, bool)
        depth, read = 0, FIRST_READ
        while depth < n and not seen.all():
            stop = min(n, depth + read)
            met = np.zeros(n, bool)
            for d in used:
                met[self._rising[n - stop:n - depth, d] if anchor[d] > 0 else self._rising[depth:stop, d]] = True
            if not len(used):
                met[:] = True  # all rows score 0
            met &= ~seen
            scores[met] = self.vectors[met] @ anchor
            seen |= met
            last = np.where(anchor[used] > 0, self._rising[n - stop, used], self._rising[stop - 1, used])
            threshold = float(self.vectors[last, used] @ anchor[used])
            if all(self._settled(scores, seen, threshold, k, *one) for one in sought):
                break
            depth, read = stop, 2 * read
        return [self._first(scores, np.flatnonzero(seen & rows & (scores >= low) & (scores <= high)), k) for rows, low, high in sought]

    @staticmethod
    def _settled(scores, seen, threshold, k, rows, low, high) -> bool:
        if threshold < low:
            return True
        if threshold >= high:
            return False
        return np.count_nonzero(seen & rows & (scores > threshold) & (scores <= high)) >= k

    def _first(self, scores: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
        at = at[np.lexsort((self.keys[at], -scores[at]))][:k]
        return at, scores[at]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _search(rows: DataFrame, anchors: DataFrame, sought, k: int, columns: list[str]) -> DataFrame:
    """Search every shard of ``rows`` for every block of ``anchors``. ``sought`` gives, for an
    anchor (a dict of its columns) and the labels and keys of a shard, what ``best`` looks for
    and the output columns of each."""
    types = pa.schema([(name, pa.int64()) for name in columns])

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            keys = left["key"].to_numpy()
            labels = left["label"].to_numpy()
            shard = _Shard(_matrix(left["vector"]), keys)
            vectors = _matrix(right["vector"])
            for vector, anchor in zip(vectors, right.drop_columns(["vector"]).to_pylist()):
                named, windows = sought(anchor, labels, keys)
                for name, (at, scores) in zip(named, shard.best(vector, windows, k)):
                    out += [(*name, key, int(score)) for key, score in zip(keys[at].tolist(), scores.tolist())]
        return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out) if out else [[]] * len(types), types)], schema=types)

    # Both sides are counted first: every row meets each block once, every anchor each shard.
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    left = rows.withColumn("shard", own(shards)).withColumn("block", spread(groups))
    right = anchors.withColumn("block", own(groups)).withColumn("shard", spread(shards))
    on = [F.size("vector").alias("dims"), "shard", "block"]
    return left.groupBy(*on).cogroup(right.groupBy(*on)).applyInArrow(task, ", ".join(f"{name} long" for name in columns))


def _ranked(found: DataFrame, per: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best
    ``negatives`` rows of other labels that score ``low`` to ``high`` percent of the positive:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as floor(``scale`` x). Rows are ranked by falling score, then by key. Keys are whole numbers, scores
    must stay below 2**53, and only vectors of the same length are compared.

    Rows with a null key, label or vector, or with a component that is null or not finite, take
    no part. Of rows with the same key one counts: that with the greatest label, then vector.
    Anchors without positives, and positives without negatives, give no rows. Other columns play no part.
    """
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = F.col("key").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", wrong)
    rows = (vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
            .where(sound).groupBy("key").agg(F.max(F.struct("label", "vector", "anchor")).alias("row"))
            .select("key", F.xxhash64("row.label").alias("label"),
                    F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"), F.col("row.anchor").alias("anchor")).checkpoint())
    candidates, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def same_label(anchor, labels, keys):
        return [(anchor["key"],)], [((labels == anchor["label"]) & (keys != anchor["key"]), -np.inf, np.inf)]

    found = _search(candidates, anchors, same_label, positives, ["anchor_id", "key", "score"])
    best = _ranked(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("key", "score")).alias("positives"))
    # At most ``positives`` per anchor.
    anchors = anchors.join(best, F.col("key") == F.col("anchor_id")).drop("anchor_id").checkpoint()

    def other_labels(anchor, labels, keys):
        others = labels != anchor["label"]
        sought = [(p, -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"] if p["score"] >= 0]
        return [(anchor["key"], p["key"], p["score"]) for p, _, _ in sought], [(others, a, b) for _, a, b in sought]

    found = _search(candidates, anchors, other_labels, negatives, ["anchor_id", "positive_id", "positive_score", "key", "score"])
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
