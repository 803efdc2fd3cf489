"""Alignment of two tokenizers' tokens over the same texts.

Tokenizer A is byte-level, tokenizer B a sentencepiece model.  Both see the text with
a space before it.  Their tokens are compared by the bytes that they cover:

* a *group* is the shortest run of bytes at whose end both have a token border;
* a *link* is a token of A and one of B that share bytes.

``align`` finds both within each document, ``count_pairs`` counts in how many
documents two ids are linked, and ``add_agreement`` rates each document's links by
these counts.

The work on tokens is done on Arrow tables: running sums of token lengths give the end
of each token, and a full outer join on these ends gives the links, because each end of
either kind closes the bytes that one token of A and one of B share.

Texts that are null or empty have no tokens, and neither have those that a tokenizer
changes (its tokens then don't spell the text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.byte_tokens import ByteEncoder
from tierline.session import checkpointed

#: Texts are worked on in groups of about so many characters.
CHARS = 500_000
#: Pairs that hold at least this share of all counts are looked up in memory, so there are no more than its inverse.
COMMON_SHARE = 1 / 2_000_000
#: Different pairs that a task collects before it passes their counts on.
PARTIAL = 3_000_000

PAIRS = "array<struct<a:int,b:int,links:int>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())])
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def piece_bytes(piece: str) -> bytes:
    """What a token of a sentencepiece model stands for."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def _concat(rows: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The strings of each row's numbers, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(rows.offsets, strings.take(rows.values)), strings[0].as_py()[:0])


class Aligner:
    """Aligns texts, a group at a time."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteEncoder(a_definition, plain=True), SentencePieceProcessor(model_proto=b_model)
        self.spelling = [pa.array(tokens, pa.binary()) for tokens in (
            self.a.tokens, [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())])]
        # each id as text, followed by what stands behind it within a group, or at the group's end
        self.names = pa.array([f"{i}{end}" for n, ends in zip(map(len, self.spelling), (",|", ",;"), strict=True)
                               for i in range(n) for end in ends])

    def _encode(self, texts: list[str]) -> list[pa.ListArray]:
        """The ids of both tokenizers; none for texts that they don't spell alike."""
        a = [np.frombuffer(self.a.encode(f" {t}"), self.a.width) if t else np.zeros(0, self.a.width) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        sides = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), pa.array(flat, pa.int32()))
                 for ids, flat in ((a, np.concatenate(a)), (b, [i for ids in b for i in ids]))]
        whole = pa.array([f" {t}".encode() if t else b"" for t in texts], pa.binary())
        same = pc.and_(*(pc.equal(_concat(ids, tokens), whole) for ids, tokens in zip(sides, self.spelling, strict=True)))
        if pc.all(same).as_py():
            return sides
        none = pa.array([[]] * len(texts), pa.list_(pa.int32()))
        return [pa.concat_arrays([pc.if_else(same, ids, none)]) for ids in sides]

    def _borders(self, sides: list[pa.ListArray]) -> pa.Table:
        """A row for each byte offset where a token ends, with the tokens of A and B that end there."""
        tables = []
        for name, ids, tokens in zip("ab", sides, self.spelling, strict=True):
            flat = pc.list_flatten(ids)
            size = pc.binary_length(tokens).take(flat).cast(pa.int64())
            tables.append(pa.table({"end": pc.cumulative_sum(size), name: flat, f"doc_{name}": pc.list_parent_indices(ids)}))
        # both sides cover the same bytes, so running ends of different documents never meet
        return tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()

    def _groups(self, borders: pa.Table, n_tokens: np.ndarray) -> pa.Array:
        """Each document's groups as text: ids of A, then of B, as in ``1,2|3;4|5,6``."""
        both = pc.and_(borders["a"].is_valid(), borders["b"].is_valid()).to_numpy()
        group = np.cumsum(both) - both
        here = [borders[side].is_valid().to_numpy() for side in "ab"]
        upto = [np.r_[0, np.cumsum(h)[both]] for h in here]  # tokens in all groups before
        order = np.empty(int(sum(h.sum() for h in here)), np.int64)
        for k, side in enumerate("ab"):
            own = group[here[k]]
            at = np.arange(len(own)) + upto[1 - k][own + k]
            order[at] = 2 * (borders[side].drop_null().to_numpy() + k * len(self.spelling[0])) + both[here[k]]
        rows = pa.ListArray.from_arrays(np.cumsum(np.r_[0, n_tokens], dtype=np.int32), pa.array(order))
        return pc.utf8_slice_codeunits(_concat(rows, self.names), 0, -1)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text the counts, its groups as text, and its linked pairs of ids."""
        texts = [t or "" for t in texts]
        sides = self._encode(texts)
        borders = self._borders(sides)
        n_a, n_b = (pc.list_value_length(ids).to_numpy() for ids in sides)
        doc = pc.coalesce(borders["doc_a"], borders["doc_b"])
        both = pc.and_(borders["a"].is_valid(), borders["b"].is_valid())
        n_groups = np.bincount(doc.filter(both).to_numpy(), minlength=len(texts))
        links = pa.table({"doc": doc, **{side: pc.fill_null_backward(borders[side]) for side in "ab"}})
        pairs = (links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")])
                 .sort_by("doc").combine_chunks())
        offsets = np.searchsorted(pairs["doc"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
        columns = [pairs[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return [*(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups, n_a + n_b - n_groups)),
                self._groups(borders, n_a + n_b),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(_PAIR)))]


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHARS characters."""
    lo, ends = 0, np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy())
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + CHARS)))
        yield lo, hi
        lo = hi


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of ``docs`` (``doc_id``, ``text``; others are ignored) by two tokenizer files.

    Returns for each row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups`` as text (``1,2|3;4|5,6``: ids of A, then of B) and
    ``pairs``, its different linked ids with the number of links of each.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        for batch in batches:
            for lo, hi in _pieces(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part.column(0), *aligner.align(part.column(1).to_pylist())],
                                                 ["doc_id", *_COUNTS, "groups", "pairs"])

    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, pairs {PAIRS}"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned`` each pair of ids is linked: ``a``, ``b``, ``docs``, and whether no
    other pair of the same ``a`` has more (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts: list[pa.Table]) -> pa.Table:
            return (pa.concat_tables(parts).group_by(["a", "b"], use_threads=False).aggregate([("docs", "sum")])
                    .rename_columns({"docs_sum": "docs"}))

        parts, rows = [], 0
        for batch in batches:
            pairs = pc.list_flatten(batch.column(0))
            parts.append(summed([pa.table({"a": pairs.field("a"), "b": pairs.field("b"),
                                           "docs": pa.repeat(pa.scalar(1, pa.int64()), len(pairs))})]))
            rows += len(parts[-1])
            if rows > PARTIAL:
                parts = [summed(parts)]
                rows = len(parts[0])
                if rows > PARTIAL // 2:  # few repeat: Spark adds them up
                    yield from parts.pop().to_batches()
                    rows = 0
        if parts:
            yield from summed(parts).to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "a int, b int, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def add_agreement(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Rate the links of ``aligned``, a stored result of ``align``, by ``counts`` of ``count_pairs``.

    ``count_sum`` adds up the documents of each link's pair, and ``n_best`` says how
    many links join a token of A to its most frequent partner.  Common pairs are
    looked up in memory; all others are joined.
    """
    counts = checkpointed(counts)
    limit = (counts.agg(F.sum("docs")).first()[0] or 0) * COMMON_SHARE
    common = counts.where(F.col("docs") >= limit).toArrow()
    code = (common["a"].to_numpy().astype(np.int64) << 32) | common["b"].to_numpy()
    order = np.argsort(code)
    known = aligned.sparkSession.sparkContext.broadcast(
        (code[order], common["docs"].to_numpy()[order], common["best"].to_numpy()[order]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, docs, best = known.value
        for batch in batches:
            rows, names = batch.column("pairs"), batch.schema.names
            pairs, parent = pc.list_flatten(rows), pc.list_parent_indices(rows).to_numpy()
            links = pairs.field("links").to_numpy().astype(np.int64)
            code = (pairs.field("a").to_numpy().astype(np.int64) << 32) | pairs.field("b").to_numpy()
            at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            here = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            for total, value in zip(sums, (best, docs), strict=True):
                np.add.at(total, parent[here], links[here] * value[at[here]])
            offsets = np.searchsorted(parent[~here], np.arange(len(batch) + 1)).astype(np.int32)
            rest = pa.ListArray.from_arrays(offsets, pairs.filter(pa.array(~here)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names if c != "pairs"), *map(pa.array, sums), rest],
                [*(c for c in names if c != "pairs"), "n_best", "count_sum", "pairs"])

    aligned = aligned.drop("n_best", "count_sum")
    kept = [c for c in aligned.columns if c != "pairs"]
    schema = T.StructType([*(aligned.schema[c] for c in kept), T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType()), aligned.schema["pairs"]])
    rated = checkpointed(aligned.mapInArrow(rate, schema).withColumn("_row", F.monotonically_increasing_id()))
    more = (rated.select("_row", F.inline("pairs")).join(counts.where(F.col("docs") < limit), ["a", "b"])
            .groupBy("_row").agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("_best"),
                                 F.sum(F.col("links") * F.col("docs")).alias("_docs")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return rated.join(more, "_row", "left").select(*kept, added("n_best", "_best"), added("count_sum", "_docs"))
