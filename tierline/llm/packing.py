"""Packing documents into training sequences with an even mix of sources.

The documents of each source form a queue.  All queues are dealt out in *windows* of
many sequences, and every window takes from each queue the source's share of all
tokens.  Documents are not cut for this: one is dealt whole in the window in which its
source is owed it, and what the source then has too much or too little is carried on to
later windows, so all queues end together.  Where that is follows from the totals
alone, so Spark fills all windows at once.

Within a window the queues take turns by deficit round robin: each round adds to a
source's deficit its share of a sequence, and the source deals whole documents until
its deficit is used up.  A long document leaves a debt that its source works off in
the next rounds.  Documents of many sequences are dealt in parts.

Sequences are cut from the stream of all windows.  What is left after the last full
sequence is cut into sequences whose lengths are powers of two, so none needs padding.

A null text counts as an empty one, whose only id is the end id.  Documents without a
source have a queue of their own.  Repeated rows are packed as often as they stand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.byte_tokens import ByteEncoder
from tierline.session import checkpointed, fresh_path

#: Tokens of a sequence, and sequences of a window and of the longest part of a document that is dealt at once.
LENGTH, WINDOW, PART = 2048, 1024, 16
#: Up to so many parts of queues are broadcast to the documents; beyond that they are joined by a shuffle.
BROADCAST = 500_000
_GROUP = 1000


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Store the ids of every document, with its place in the part of its source's queue that its task has (``at``)."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # no source: a queue too

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = ByteEncoder(definition.value), TaskContext.get().partitionId()
        end, size, ahead = np.array([end_id], encoder.width).tobytes(), np.dtype(encoder.width).itemsize, defaultdict(int)
        for whole in batches:
            for lo in range(0, len(whole), _GROUP):
                batch = whole.slice(lo, _GROUP)
                ids = [encoder.encode(t.as_py()) + end for t in batch.column(2)]
                at = []
                for name, own in zip(batch.column(1).to_pylist(), ids, strict=True):
                    at.append(ahead[name])
                    ahead[name] += len(own) // size
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([task] * len(ids), pa.int32()), pa.array(at, pa.int64()),
                     pa.array([len(own) // size for own in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "queue", "task", "at", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    path = fresh_path(spark, "encoded-documents")
    (docs.select("doc_id", queue.alias("queue"), "text")
     .mapInArrow(encode, f"doc_id {kind}, queue string, task int, at long, doc_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def take_turns(queue: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The order in which queues deal out their documents, by deficit round robin.

    ``queue`` numbers the queues from 0 and is sorted; ``sizes`` has the tokens of
    each document.
    """
    ends = np.cumsum(np.bincount(queue))
    at, left = np.r_[0, ends[:-1]], len(sizes)
    quantum = np.bincount(queue, sizes) * (length / sizes.sum())
    deficit, order, costs = np.zeros(len(ends)), [], sizes.tolist()
    while left:
        deficit += quantum
        for q in np.flatnonzero((deficit > 0) & (at < ends)).tolist():
            k, end, owed = int(at[q]), int(ends[q]), float(deficit[q])
            while owed > 0 and k < end:
                order.append(k)
                owed -= costs[k]
                k += 1
            left -= k - int(at[q])
            at[q], deficit[q] = k, owed
    return np.array(order, np.int64)


class Layout:
    """Where sequences begin in the stream of ``total`` tokens."""

    def __init__(self, total: int, length: int):
        self.length, self.full, rest = length, total // length, total % length
        tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        self.tail = self.full * length + np.cumsum([0, *tail])

    def sequence(self, at: np.ndarray) -> np.ndarray:
        """The sequence that holds each token."""
        return np.where(at < self.tail[0], at // self.length, self.full + np.searchsorted(self.tail, at, "right") - 1)

    def start(self, sequence: np.ndarray) -> np.ndarray:
        late = np.clip(sequence - self.full, 0, len(self.tail) - 1)
        return np.where(sequence < self.full, sequence * self.length, self.tail[late])


def _deal(window: pa.Table, layout: Layout) -> pa.Table:
    """Put the documents of a window in order and cut them into pieces, one for each sequence they lie in."""
    window = window.sort_by([("queue", "ascending"), ("at", "ascending")]).combine_chunks()
    queue = window["queue"].combine_chunks().dictionary_encode()
    queue = queue.combine_chunks() if isinstance(queue, pa.ChunkedArray) else queue
    sizes = window["length"].to_numpy()
    order = take_turns(queue.indices.to_numpy(), sizes, layout.length)
    window, sizes = window.take(pa.array(order)), sizes[order]
    begin = window["before"][0].as_py() + np.cumsum(sizes) - sizes
    first, last = layout.sequence(begin), layout.sequence(begin + sizes - 1)
    pieces = last - first + 1
    row = np.repeat(np.arange(len(sizes)), pieces)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lo = np.maximum(begin[row], layout.start(sequence))
    hi = np.minimum((begin + sizes)[row], layout.start(sequence + 1))
    data = b"".join(window["ids"].to_pylist())
    data = np.frombuffer(data, f"<u{len(data) // int(sizes.sum())}").astype("<u4")
    ends = np.r_[0, np.cumsum(hi - lo)].astype(np.int32) * 4
    return pa.table({
        "doc_id": window["doc_id"].take(pa.array(row)), "start": window["start"].to_numpy()[row] + lo - begin[row],
        "length": hi - lo, "doc_tokens": window["doc_tokens"].take(pa.array(row)), "sequence_id": sequence,
        "offset": lo - layout.start(sequence),
        "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(data)])})


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH, window: int = WINDOW) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) into sequences of at most ``length`` tokens.

    Each document's ids are followed by ``end_id``.  Returns the pieces of documents:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the piece's
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    stored = _encoded(docs, tokenizer_file, end_id)
    runs = stored.groupBy("queue", "task").agg(F.sum("doc_tokens").alias("run"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("queue", "task", F.coalesce(F.sum("run").over(earlier), F.lit(0)).alias("ahead"),
                       F.sum("run").over(Window.partitionBy("queue")).alias("total"))
    runs = checkpointed(runs)
    runs = F.broadcast(runs) if runs.count() <= BROADCAST else runs
    total = stored.agg(F.sum("doc_tokens")).first()[0] or 0
    windows = max(1, -(-total // (length * window)))
    layout = Layout(total, length)

    # a queue is owed a document somewhere within its tokens; a place of its own for each queue spreads small ones
    phase = F.pmod(F.xxhash64("queue"), F.lit(1 << 20)) / (1 << 20)
    owed = (F.col("at") + phase * F.col("length")) / F.col("total")
    slices = (stored.join(runs, ["queue", "task"])
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(PART * length))))
              .withColumn("length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(PART * length)))
              .withColumn("at", F.col("at") + F.col("ahead") + F.col("start"))
              .withColumn("window", F.least(F.floor(owed * windows), F.lit(windows - 1))))
    before = (slices.groupBy("window").agg(F.sum("length").alias("n"))  # a row for every two million tokens
              .select("window", (F.sum("n").over(Window.orderBy("window")) - F.col("n")).alias("before")))
    width = F.expr("length(ids) div doc_tokens")
    ids = F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (slices.select("window", "queue", "at", "doc_id", "start", "length", "doc_tokens", ids.alias("ids"))
            .join(before, "window").groupBy("window")
            .applyInArrow(lambda table: _deal(table, layout),
                          f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The whole sequences of ``pack``: ``sequence_id``, ``ids``, and ``lengths`` of the documents' pieces in them."""
    rows = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(rows.alias("rows")).select(
        "sequence_id", F.aggregate("rows", F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"),
        F.transform("rows", lambda x: x["length"]).alias("lengths"))
