"""Token ids of documents in raw binary files with a keyed index.

``write_token_files`` encodes every document and writes the ids in ascending
``doc_id`` order as shards.  A shard is two files:

* ``<shard>.ids``: the ids of its documents, one after another, as little-endian
  unsigned integers of 2 bytes, or of 4 where the vocabulary needs them;
* ``<shard>.idx``: where each document begins, and a minimal perfect hash of the
  document keys that leads from a key to its place, with a stored 32-bit
  fingerprint that tells keys of the shard from others.

``shards`` beside them is a Parquet table with one row for each shard: its name,
key range, documents and tokens.  It is small, and picks the shard of a key.

Rows with equal ``doc_id`` lie side by side, in the order of their texts' hashes;
the index leads to the first of them.  Rows without ``doc_id`` come first and
have no key.  A null text counts as an empty one, whose only id is the end id.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.words import mix

END_ID = 2
#: Bounds of an encoder's memory: bytes of text, and different words, that it takes at once.
SLICE_BYTES, SLICE_WORDS = 4_000_000, 2_000
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_LATIN_WORD = f"^(?P<core>[{_LATIN}]+)(?P<tail>[!-/:-@\\[-`{{-~]*)$"
SHARD_SCHEMA = ("shard long, name string, first_key long, last_key long, "
                "n_docs long, n_tokens long")


class Encoder:
    """Encodes texts with a tokenizer that treats white space only as a border.

    Such a tokenizer gives a word the same ids wherever it stands, so the
    different words of many texts are encoded once each.  A capitalised word, or
    one before punctuation, is put together from its parts, which the tokenizer
    separates and lower-cases in the same way.  Nothing is kept between calls.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 0xFFFF else "<u4"
        # lower-case Latin words need none of the slower steps before the model
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array([np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.width).tobytes()
                         for t in texts.to_pylist()], pa.binary())

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        """Ids of lower-case Latin words, many in one call: the last id of each word has the suffix."""
        ids = [np.zeros(0, self.width)]
        for lo in range(0, len(words), SLICE_WORDS):
            text = " ".join(words[lo:lo + SLICE_WORDS].to_pylist())
            ids.append(np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width))
        ids = np.concatenate(ids)
        offsets = np.r_[0, np.flatnonzero(self.ends_word[ids]) + 1] * ids.itemsize
        if len(offsets) != len(words) + 1:  # a vocabulary without such a suffix, or without some letter
            return self._encode_each(words)
        return pa.Array.from_buffers(pa.binary(), len(words), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of different words."""
        parts = pc.extract_regex(words, _LATIN_WORD)
        whole = parts.is_null()
        cores = pc.if_else(whole, words, pc.utf8_lower(pc.struct_field(parts, "core"))).dictionary_encode()
        tails = pc.if_else(whole, "", pc.struct_field(parts, "tail")).dictionary_encode()
        latin = pc.match_substring_regex(cores.dictionary, f"^[{_LATIN}]+$")
        place = np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")  # Latin ones first
        ids = pa.concat_arrays([self._encode_latin(cores.dictionary.filter(latin)),
                                self._encode_each(cores.dictionary.filter(pc.invert(latin)))])
        return pc.binary_join_element_wise(ids.take(pa.array(np.argsort(place))).take(cores.indices),
                                           self._encode_each(tails.dictionary).take(tails.indices), b"")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of whole texts as the tokenizer gives them, without special tokens, slice by slice."""
        texts = texts.fill_null("")
        slices = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // SLICE_BYTES
        starts = _run_starts(slices).tolist()
        for lo, hi in zip(starts, [*starts[1:], len(texts)]):
            # a word with other white space inside is left to the tokenizer
            split = pc.ascii_split_whitespace(texts[lo:hi])
            offsets, words = split.offsets, split.flatten().dictionary_encode()
            del split  # as large as the texts
            ids = self._encode_words(words.dictionary).take(words.indices)
            yield pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)


class KeyIndex:
    """Minimal perfect hash of distinct integer keys, each with a row number.

    Level by level, keys that have a slot of the level's bit array to themselves
    stay there; the others go on to the next level.  The number of set bits
    before a key's slot is its place among all keys, from 0 to n - 1 without gaps.
    """

    def __init__(self, sizes, bits, before, prints, rows):
        self.sizes, self.bits, self.before, self.prints, self.rows = sizes, bits, before, prints, rows

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        sizes, parts, left = [], [], keys
        while len(left):
            size = -(-max(64, int(1.5 * len(left))) // 64) * 64
            slot = _slots(left, len(sizes), size)
            alone = np.bincount(slot.astype(np.int64), minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[slot.astype(np.int64)]]
        bits = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        index = cls(np.array(sizes, np.int64), bits, np.cumsum(ones) - ones,
                    np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        place = index._places(keys)
        index.prints[place] = cls._prints(keys)
        index.rows[place] = rows
        return index

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, -1 where no level has a bit for it."""
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slot = _slots(keys[open_], level, size) + np.uint64(base)
            word, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_, base = open_[~hit], base + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers of keys, -1 for keys that the index does not hold."""
        place = self._places(keys)
        if not len(self.rows):
            return place
        known = (place >= 0) & (self.prints[place] == self._prints(keys))
        return np.where(known, self.rows[place], -1)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])


def _save(out: str, name: str, body: bytes) -> None:
    """Write a file under a name of its own, then move it in place, so a repeated task does no harm."""
    store, folder = FileSystem.from_uri(out)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as f:
        f.write(body)
    store.move(part, f"{folder}/{name}")


def _write_shard(batches: Iterator[pa.RecordBatch], out: str, definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    end = np.array([end_id], encoder.width).tobytes()
    shard = TaskContext.get().partitionId()
    name = f"part-{shard:07d}"
    store, folder = FileSystem.from_uri(out)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    keys, sizes = [], []
    with store.open_output_stream(part, buffer_size=1 << 20) as f:
        for batch in batches:
            keys.append(batch.column(0))
            for texts in encoder.encode(batch.column(1)):
                for ids in pc.binary_join_element_wise(texts, end, b""):
                    sizes.append(len(ids.as_buffer()) // len(end))
                    f.write(ids.as_buffer())
                pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks
    if not sizes:
        store.delete_file(part)
        return
    store.move(part, f"{folder}/{name}.ids")
    column = pa.chunked_array(keys)
    nulls = column.null_count  # they are sorted first
    key = column.slice(nulls).to_numpy().astype(np.int64)
    first = _run_starts(key)
    index = KeyIndex.build(key[first], first + nulls)
    body = io.BytesIO()
    np.savez(body, width=encoder.width, nulls=nulls, keys=key, offsets=np.cumsum([0, *sizes]), **vars(index))
    _save(out, f"{name}.idx", body.getvalue())
    yield pa.RecordBatch.from_pylist([{
        "shard": shard, "name": name, "first_key": int(key[0]) if len(key) else None,
        "last_key": int(key[-1]) if len(key) else None, "n_docs": len(sizes), "n_tokens": sum(sizes)}],
        schema=pa.schema([("shard", pa.int64()), ("name", pa.string()), ("first_key", pa.int64()),
                          ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_token_files(docs: DataFrame, out: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into files under ``out``.

    ``out`` must be a new folder that all executors reach.  Returns the table
    of shards.  An empty input gives an empty table and no files.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    store, folder = FileSystem.from_uri(out)
    store.create_dir(folder)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(lambda batches: _write_shard(batches, out, definition.value, end_id), SHARD_SCHEMA)
     .write.parquet(f"{out}/shards"))
    return spark.read.parquet(f"{out}/shards")


class ShardReader:
    """Keyed access to one shard."""

    def __init__(self, out: str, name: str):
        store, folder = FileSystem.from_uri(out)
        with store.open_input_file(f"{folder}/{name}.idx") as f:
            parts = dict(np.load(io.BytesIO(f.read())))
        self.width, self.nulls = str(parts.pop("width")), int(parts.pop("nulls"))
        self.keys, self.offsets = parts.pop("keys"), parts.pop("offsets")
        self.index = KeyIndex(**parts)
        self.payload = store.open_input_file(f"{folder}/{name}.ids")

    def rows(self) -> np.ndarray:
        """The places of all documents: those without a key, then what the index says of each key."""
        first = _run_starts(self.keys)
        times = np.diff(np.r_[first, len(self.keys)])
        behind = np.arange(len(self.keys)) - np.repeat(first, times)  # equal keys lie side by side
        return np.r_[np.arange(self.nulls), np.repeat(self.index.find(self.keys[first]), times) + behind]

    def row(self, row: int) -> np.ndarray:
        """The ids of the document at a place of the shard."""
        size = np.dtype(self.width).itemsize
        at, to = self.offsets[row:row + 2].tolist()
        return np.frombuffer(self.payload.read_at((to - at) * size, at * size), self.width)

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, None if the shard does not hold it."""
        row = int(self.index.find(np.array([doc_id], np.int64))[0])
        return None if row < 0 else self.row(row)


def read_tokens(shards: DataFrame, out: str, digest, schema: str) -> DataFrame:
    """Read every document back, shard by shard, through the index.

    ``digest`` makes the columns of ``schema`` from (doc_id, ids, start): the
    ids as an array, and the number of ids in all documents before it.
    """
    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = shards.select("shard", "name", before.alias("base"))  # a row for each shard
    arrow = _arrow_schema(shards.sparkSession, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader = ShardReader(out, shard["name"])
                n = len(reader.offsets) - 1
                rows = reader.rows()
                for lo in range(0, n, 4096):
                    yield pa.RecordBatch.from_pylist([
                        digest(None if i < reader.nulls else int(reader.keys[i - reader.nulls]), reader.row(row),
                               shard["base"] + int(reader.offsets[row]))
                        for i, row in enumerate(rows[lo:lo + 4096].tolist(), lo)], schema=arrow)

    return listed.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(read, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
