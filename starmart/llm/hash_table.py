"""A table of bounded size that tells which hashes a whole corpus holds, and which it holds twice.

It is built by tasks, one for each part of the table, and sent to all executors. It only
spares work: a hash that was entered is always found, others are found now and then, and more
often the fuller the table gets. Its users compare exactly what it lets through.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .textblocks import mix

LANES = 32
MOST_BITS = 29   # the table takes 2 ** MOST_BITS / 8 bytes at most
BITS_EACH = 16   # for every hash, as long as they fit
PROBES = 4
AT_ONCE = 1 << 21  # hashes that a task holds before it passes them on
_TWICE = np.uint64(0x5851F42D4C957F2D)


def _cell(hashes: np.ndarray, probe: int, lane_bits: int) -> np.ndarray:
    return ((hashes + np.uint64(probe) * (hashes >> np.uint64(25) | np.uint64(1))) & np.uint64(lane_bits - 1)).astype(np.int64)


def _lane(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(59)).astype(np.int64)


def held(table: np.ndarray, hashes: np.ndarray, twice: np.ndarray | None = None) -> np.ndarray:
    """Whether the table holds each hash; where ``twice`` is true, whether it was entered more than once."""
    lane = _lane(hashes)
    if twice is not None:
        hashes = np.where(twice, mix(hashes ^ _TWICE), hashes)
    left = np.arange(len(hashes))
    for probe in range(PROBES):
        cell = _cell(hashes[left], probe, 8 * table.shape[1])
        left = left[table[lane[left], cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1]
    out = np.zeros(len(hashes), bool)
    out[left] = True
    return out


def build(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], count: int) -> Broadcast:
    """The table of all ``hashes`` of the rows of ``df``, about ``count`` in all."""
    lane_bits = 1 << min(max((BITS_EACH * count // LANES).bit_length(), 12), MOST_BITS - LANES.bit_length() + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(parts: list[np.ndarray]) -> pa.RecordBatch:
            ordered = np.sort(np.concatenate(parts))
            cuts = np.searchsorted(ordered, np.arange(1, LANES, dtype=np.uint64) << np.uint64(59))
            return pa.RecordBatch.from_pydict({"lane": pa.array(range(LANES), pa.int32()), "hashes": pa.array([p.tobytes() for p in np.split(ordered, cuts)], pa.binary())})

        parts, count = [], 0
        for batch in batches:
            for part in hashes(batch):
                parts.append(part)
                count += len(part)
                if count >= AT_ONCE:
                    yield dealt(parts)
                    parts, count = [], 0
        if count:
            yield dealt(parts)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes: dict[int, np.ndarray] = {}
        for batch in batches:
            for lane, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                bits = lanes.setdefault(lane, np.zeros(lane_bits, bool))
                found, count = np.unique(np.frombuffer(part.as_buffer(), np.uint64), return_counts=True)
                seen = np.logical_and.reduce([bits[_cell(found, probe, lane_bits)] for probe in range(PROBES)])
                again = mix(found[seen | (count > 1)] ^ _TWICE)
                for probe in range(PROBES):
                    bits[_cell(found, probe, lane_bits)] = True
                    bits[_cell(again, probe, lane_bits)] = True
        for lane, bits in lanes.items():
            yield pa.RecordBatch.from_pydict({"lane": pa.array([lane], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros((LANES, lane_bits // 8), np.uint8)
    lanes = df.mapInArrow(deal, "lane int, hashes binary").repartition(LANES, "lane").mapInArrow(enter, "lane int, bits binary")
    for row in lanes.collect():  # at most one row for each lane
        table[row.lane] = np.frombuffer(row.bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(table)
