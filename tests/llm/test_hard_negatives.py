"""Hard negatives against scoring every row."""

import math
import random

from pyspark.sql import functions as F

from starmart.llm import hard_negatives as module
from starmart.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
            if c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, c in rows:
        if i % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, d) for j, w, d in rows if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scored if s[2] == c][:positives]:
                near = [(n, -s) for s, n, d in scored if d != c and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
                out += [(i, j, rank, n, -p, s) for rank, (n, s) in enumerate(near, 1)]
    return sorted(out)


def test_equals_scoring_every_row(spark, monkeypatch):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    f32 = lambda x: round(x * 64) / 64  # exact as float
    rows = [(i, [f32(x + rng.gauss(0, 0.7)) for x in centres[i % 4]], (i + (i % 7 == 0)) % 4) for i in range(400)]
    rows += [(400, rows[10][1], 2), (410, rows[10][1], 2), (420, [0.0] * 6, 1), (430, None, 1), (440, [1.0] * 6, None), (450, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
             (460, [float("nan")] * 6, 1), (470, [float("inf")] * 6, 1), (480, [1.0] * 3, 9), (490, [1.0] * 5, 3), (491, [1.0] * 5, 3), (492, [0.75] * 5, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    for shard, block in ((16_384, 2_048), (60, 9)):
        monkeypatch.setattr(module, "SHARD_ROWS", shard)
        monkeypatch.setattr(module, "BLOCK_ANCHORS", block)
        got = hard_negatives(df, F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_reading_stops_before_the_end_of_the_lists():
    import numpy as np
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(20_000, 2)) * 100)
    shard = module._Shard(vectors, np.arange(20_000))
    read = []
    settled = module._Shard._settled
    module._Shard._settled = staticmethod(lambda scores, seen, *more: read.append(seen.sum()) or settled(scores, seen, *more))
    try:
        (at, scores), = shard.best(np.array([3.0, -2.0]), [(np.ones(20_000, bool), -np.inf, np.inf)], 5)
    finally:
        module._Shard._settled = staticmethod(settled)
    every = vectors @ np.array([3.0, -2.0])
    assert scores.tolist() == sorted(every, reverse=True)[:5] and read[-1] < 5_000


def test_repeated_keys_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2)], SCHEMA).withColumn("key", F.lit("x"))
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(df.limit(0), F.lit(True)).collect() == []
