"""Compression of vectors to one byte for each of a few equal parts.

Every part position has a codebook.  A vector's code names, part by part, the nearest
entry; rounds of assigning all parts and averaging them refine the entries.  Everything
is computed in whole numbers, so results never depend on how Spark deals out the rows.

Vectors are stored once, in chunks.  Within a chunk the parts of each position are
sorted along a Hilbert curve and cut into flat blocks of neighbours, each with its
bounding box and its sum.  The distances from a box to the entries leave a short list
of those that can be nearest to any point of the block.  If one is left, the block's sum
is all that a round needs; else the block's points are compared with the short list.

Rows whose vector is null, or holds a null or a component that is not finite, are left
out, and so are vectors of another length than the first (by ``vec_id``).  Components
beyond ``LIMIT`` count as ``LIMIT``.  Equal distances go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.session import checkpointed

#: Steps of a component for each unit, and the largest size of a component in steps.
SCALE, LIMIT = 256, 1 << 24
#: Parts in a block; components in a chunk, and distances that are computed at once.
BLOCK, CHUNK, AT_ONCE = 64, 4_000_000, 2_000_000


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Components in steps, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int32)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points (rows) along a Hilbert curve through their bounding box."""
    points = points[:, :62]
    n, axes = points.shape
    bits = max(1, min(10, 62 // axes))
    low, width = points.min(0).astype(np.int64), np.ptp(points.astype(np.int64), 0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(width, 1)).T.copy()
    for level in range(bits - 1, 0, -1):  # turn the cells of each level so that the curve enters where it left
        below = (1 << level) - 1
        for i in range(axes):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> level) & 1)
    return np.argsort(key, kind="stable")


class Blocks:
    """The parts of a chunk's vectors at one position, in blocks; the last block is filled with its last point."""

    def __init__(self, order: np.ndarray, points: np.ndarray):
        self.order, n = order, len(order)
        number = -(-n // BLOCK)
        at = np.minimum(np.arange(number * BLOCK), n - 1)
        self.points = points[at].reshape(number, BLOCK, -1)
        self.real = (np.arange(number * BLOCK) < n).reshape(number, BLOCK)
        self.low, self.high = self.points.min(1).astype(np.int64), self.points.max(1).astype(np.int64)
        self.sums = np.where(self.real[:, :, None], self.points, 0).sum(1, dtype=np.int64)

    def short_list(self, entries: np.ndarray) -> np.ndarray:
        """For each block the entries that can be nearest to a point in its box."""
        low, high = self.low[:, None], self.high[:, None]
        nearest = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(-1)
        farthest = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(-1)
        return nearest <= farthest.min(1, keepdims=True)

    def nearest(self, blocks: np.ndarray, short: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each point of some blocks."""
        best = np.empty((len(blocks), BLOCK), np.int64)
        upto = np.r_[0, np.cumsum(short[blocks].sum(1))]
        lo = 0
        while lo < len(blocks):
            hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] + AT_ONCE // BLOCK, "right")) - 1)
            block, entry = np.nonzero(short[blocks[lo:hi]])
            distance = np.zeros((len(block), BLOCK), np.int64)
            for axis in range(entries.shape[1]):
                gap = self.points[blocks[lo:hi], :, axis][block] - entries[entry, axis][:, None]
                distance += gap * gap
            # the entry in the last digits settles ties
            best[lo:hi] = np.minimum.reduceat(distance * len(entries) + entry[:, None], upto[lo:hi] - upto[lo])
            lo = hi
        return best % len(entries), best // len(entries)

    def add_up(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that each entry is nearest to."""
        short = self.short_list(entries)
        settled = short.sum(1) == 1
        of = short[settled].argmax(1)
        counts = np.bincount(of, self.real[settled].sum(1), len(entries)).astype(np.int64)
        sums = np.zeros(entries.shape, np.int64)
        np.add.at(sums, of, self.sums[settled])
        open_ = np.flatnonzero(~settled)
        if len(open_):
            real = self.real[open_]
            nearest, points = self.nearest(open_, short, entries)[0][real], self.points[open_][real]
            counts += np.bincount(nearest, minlength=len(entries))
            for axis in range(entries.shape[1]):  # exact: the sums of a chunk stay far below 2**53
                sums[:, axis] += np.bincount(nearest, points[:, axis], len(entries)).astype(np.int64)
        return counts, sums

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each vector's part, in the chunk's order."""
        out = np.empty((2, len(self.order)), np.int64)
        out[:, self.order] = [x[self.real] for x in
                              self.nearest(np.arange(len(self.points)), self.short_list(entries), entries)]
        return out[0], out[1]


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, list[Blocks]]]:
    for i, (orders, points) in enumerate(zip(batch.column("orders"), batch.column("points"), strict=True)):
        order = np.frombuffer(orders.as_buffer(), np.int32).reshape(parts, -1)
        point = np.frombuffer(points.as_buffer(), np.int32).reshape(parts, order.shape[1], -1)
        yield i, [Blocks(*x) for x in zip(order, point, strict=True)]


def _store(vectors: DataFrame, column: str, length: int, parts: int) -> DataFrame:
    """``vectors`` in chunks: ``rows`` (all other columns), and the sorted parts of each position."""
    others = [c for c in vectors.columns if c != column]
    rows = T.ArrayType(T.StructType([vectors.schema[c] for c in others]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), max(1, CHUNK // length)):
                batch = whole.slice(lo, max(1, CHUNK // length))
                x = whole_numbers(batch.column(column).flatten().to_numpy(zero_copy_only=False))
                x = x.reshape(len(batch), parts, -1).transpose(1, 0, 2)
                orders = np.array([hilbert_order(part) for part in x], np.int32)
                points = np.take_along_axis(x, orders[:, :, None], 1)
                rest = pa.StructArray.from_arrays([batch.column(c) for c in others], names=others)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), rest),
                     pa.array([orders.tobytes()]), pa.array([points.tobytes()])], ["rows", "orders", "points"])

    schema = T.StructType([T.StructField("rows", rows), T.StructField("orders", T.BinaryType()),
                           T.StructField("points", T.BinaryType())])
    return checkpointed(vectors.select(*others, column).mapInArrow(cut, schema))


def _refine(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the average, rounded down, of the parts that it is nearest to."""
    parts, size, axes = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size, axes), np.int64), np.zeros((parts, size, axes), np.int64)
        for batch in batches:
            for _, blocks in _blocks(batch, parts):
                for k, (own, entries) in enumerate(zip(blocks, codebooks, strict=True)):
                    n, total = own.add_up(entries)
                    counts[k] += n[:, None]
                    sums[k] += total
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at]), pa.array(sums.ravel()[at])],
                                         ["place", "n", "total"])

    found = (chunks.select("orders", "points").mapInArrow(add_up, "place long, n long, total long").groupBy("place")
             .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(20,0)")).alias("total")))
    refined = codebooks.copy()
    for place, n, total in found.collect():  # a row for each component of the codebooks
        refined.flat[place] = int(total) // n
    return refined


def compress(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 16, entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code the vectors in ``column``.

    Returns the other columns with ``code`` (a byte for each part) and ``error`` (the
    squared distance between vector and code, in steps), and the codebooks by part,
    entry and component.  They start as the parts of the first vectors by ``key``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")
    whole = F.col(column).isNotNull() & ~F.coalesce(F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    vectors = vectors.drop("code", "error").where(whole & (F.size(column) > 0))
    first = [np.array(row[0], float) for row in
             vectors.orderBy(F.col(key).asc_nulls_last(), column).select(column).limit(entries).collect()]
    others = [c for c in vectors.columns if c != column]
    schema = T.StructType([*(vectors.schema[c] for c in others), T.StructField("code", T.BinaryType()),
                           T.StructField("error", T.LongType())])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = whole_numbers(np.array([x for x in first if len(x) == length]))
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).astype(np.int64)
    chunks = _store(vectors.where(F.size(column) == length), column, length, parts)
    for _ in range(rounds):
        codebooks = _refine(chunks, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, blocks in _blocks(batch, parts):
                found = [own.assign(part) for own, part in zip(blocks, codebooks, strict=True)]
                codes = np.array([x[0] for x in found], np.uint8).T.copy()
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.column("rows")[i].values.flatten(),
                     pa.Array.from_buffers(pa.binary(), len(codes), [None, ends.buffers()[1], pa.py_buffer(codes.tobytes())]),
                     pa.array(sum(x[1] for x in found))], [*others, "code", "error"])

    return chunks.mapInArrow(code, schema), codebooks
