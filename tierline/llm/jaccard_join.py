"""Similarity join of documents on shingles of five words, with an LSH forest.

Each of ``TRIES`` tries holds the texts under ``DEPTH`` MinHash values, as a
sorted list in which texts with a common prefix lie side by side.  Matched
prefixes begin at full depth and are shortened until two texts at the threshold
share one in some trie with the wanted probability.  Texts that do are tied
into candidate groups.  Within a group, the shingle sets of all pairs are
compared exactly, in blocks.

Copies are one text throughout.  No list of pairs is ever written: each text
keeps the number of its links and its class, the documents it is linked to
directly or through others.

A null text counts as empty.  Texts without words are similar only to copies.
Rows without ``doc_id`` take part; a class of only such rows has no id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.skew import join_facts
from tierline.llm.words import minhash, plain_bytes, shingles, word_hashes
from tierline.session import checkpointed, fresh_path

THRESHOLD = 0.8
RECALL = 0.9999
TRIES, DEPTH = 32, 8
#: Texts of a candidate group that one task compares with as many others.
BLOCK = 400

_CHUNK = 2_000_000
_SIGN = -2**63


def matched_depth(threshold: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair at ``threshold`` meets in some trie with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** tries < recall:
        depth -= 1
    return depth


def _signatures(texts: pd.Series) -> pd.Series:
    """Each text's values in all tries, 2 bytes each; None for texts without words."""
    plain = [plain_bytes(t) for t in texts]
    ends, out, lo = np.cumsum([len(p) for p in plain]), [], 0
    while lo < len(plain):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _CHUNK)))
        codes, number = shingles(*word_hashes(plain[lo:hi]))
        values = minhash(codes, number, TRIES * DEPTH).astype(">u2")
        out += [row.tobytes() if n else None for row, n in zip(values, number)]
        lo = hi
    return pd.Series(out, dtype=object)


def content_hash() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _node(doc_id: Column, content: Column) -> Column:
    """A text's name: its first doc_id, so that names sort like ids, and the hash of its content."""
    key = F.lpad(F.hex(doc_id.bitwiseXOR(F.lit(_SIGN))), 16, "0")
    return F.concat(F.unhex(F.coalesce(key, F.lit("F" * 16))), content)


def _first_id(node: Column) -> Column:
    """The doc_id in a node's name."""
    key = F.hex(F.substring(node, 1, 8))
    return F.when(key != "F" * 16, F.conv(key, 16, -10).cast("long").bitwiseXOR(F.lit(_SIGN)))


def _neighbours(prefix_bytes: int):
    """Ties texts that lie side by side in a sorted trie and share a prefix."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("prefix", pa.binary())])

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = first = None
        runs = 0
        for batch in batches:
            out = []
            for path, node in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path[:prefix_bytes] == prefix:
                    out.append((node, first, None))
                else:
                    prefix, first, runs = path[:prefix_bytes], node, runs + 1
                    if runs == 1:  # may go on from the partition before
                        out.append((first, None, prefix))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*out)] if out else
                                             [pa.array([], pa.binary())] * 3, schema=schema)
        if runs > 1:  # may go on in the next partition
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (first, None, prefix)], schema=schema)

    return tie


def candidate_groups(texts: DataFrame, depth: int) -> DataFrame:
    """``node`` and ``component`` of texts (``node``, ``signature``) that share a prefix of ``depth`` with another."""
    spark = texts.sparkSession
    path = F.transform(F.sequence(F.lit(0), F.lit(TRIES - 1)), lambda t: F.concat(
        F.unhex(F.lpad(F.hex(t), 2, "0")), F.substring("signature", t * (2 * DEPTH) + 1, F.lit(2 * DEPTH))))
    tries = texts.where("signature is not null").select(F.explode(path).alias("path"), "node")
    ties = fresh_path(spark, "trie-neighbours")
    (tries.repartitionByRange("path", "node").sortWithinPartitions("path", "node")
     .mapInArrow(_neighbours(1 + 2 * depth), "a binary, b binary, prefix binary").write.parquet(ties))
    found = spark.read.parquet(ties)
    # runs that reach over the ends of partitions: at most two for each partition
    cut = found.where("prefix is not null").groupBy("prefix").agg(F.min("a").alias("b"), F.collect_set("a").alias("a"))
    return components(found.where("b is not null").select("a", "b")
                      .unionByName(cut.select(F.explode("a").alias("a"), "b")))


def overlaps(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of some sets with others, all given by position."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, item = owner[times[item] > 1], item[times[item] > 1]  # what only one set has is in no intersection
    item = np.unique(item, return_inverse=True)[1]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(rows), len(columns)))
    for lo in range(0, int(item[-1]) + 1 if len(item) else 0, 4096):
        a, b = np.searchsorted(item, (lo, lo + 4096))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], item[a:b] - lo] = 1
        out += table[rows] @ table[columns].T
    return out


def _compare(threshold: float):
    """Links within one block of texts, or between two (``second`` marks the texts of the other)."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        codes, number = shingles(*word_hashes([plain_bytes(t) for t in group["text"]]))
        sets = [np.unique(s) for s in np.split(codes, np.cumsum(number)[:-1])]
        size, copies = np.array([len(s) for s in sets]), group["copies"].to_numpy()
        second = group["second"].to_numpy()
        a, b = np.flatnonzero(~second), np.flatnonzero(second)
        within = int(group["i"].iloc[0]) == int(group["j"].iloc[0])
        if within:
            b = a
        common = overlaps(sets, a, b)
        linked = common >= threshold * (size[a][:, None] + size[b] - common) - 1e-9
        if within:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(group), np.int64)
        links[a] = linked @ copies[b]
        if not within:
            links[b] = copies[a] @ linked
        root = np.arange(len(group))  # the least text that each one reaches
        while True:
            new = root.copy()
            new[a] = np.minimum(new[a], np.where(linked, new[b], len(group)).min(axis=1, initial=len(group)))
            new[b] = np.minimum(new[b], np.where(linked.T, new[a], len(group)).min(axis=1, initial=len(group)))
            if (new == root).all():
                break
            root = new
        some = np.flatnonzero(links)
        return pd.DataFrame({"node": group["node"].to_numpy()[some], "root": group["node"].to_numpy()[root[some]],
                             "links": links[some], "blocks": group["blocks"].iloc[0]})
    return compare


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The class and number of links of each row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, ``class_id`` (the smallest doc_id of the documents that it is
    linked to, directly or through others, itself included), ``n_links`` (other
    rows with a similarity of ``threshold`` or more), ``content`` (a hash of the
    text) and ``first`` (whether the class has its name from this content).
    """
    spark = docs.sparkSession
    make = F.pandas_udf(_signatures, "binary")
    path = fresh_path(spark, "signatures")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), content_hash().alias("content"),
                 make("text").alias("signature")).write.parquet(path))
    rows = spark.read.parquet(path)
    texts = (rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                         F.any_value("signature").alias("signature"))
             .withColumn("node", _node(F.col("doc_id"), F.col("content"))))
    groups = candidate_groups(texts, matched_depth(threshold, recall))
    sizes = groups.groupBy("component").agg((F.count("*") + 1).alias("size"))  # a component's own node has no row
    members = (groups.join(sizes, "component")
               .unionByName(sizes.withColumn("node", F.col("component")))
               .join(texts.select("node", "content", "copies"), "node"))
    # one text of each content; those with candidates go to all blocks that they are compared with
    whole = docs.groupBy(content_hash().alias("content")).agg(F.any_value(F.coalesce("text", F.lit(""))).alias("text"))
    links = checkpointed(
        whole.join(members, "content")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "blocks",
                (F.col("own") > F.col("other")).alias("second"), "node", "copies", "text")
        .groupBy("component", "i", "j", "blocks")
        .applyInPandas(_compare(threshold), "node binary, root binary, links long, blocks int"))
    # a group that fits into one block is settled; blocks of the others have to be put together
    classes = (links.where("blocks = 1 and node != root").select("node", F.col("root").alias("component"))
               .unionByName(components(links.where("blocks > 1").select(F.col("node").alias("a"), F.col("root").alias("b")))))
    facts = (texts.select("content", "node", "copies")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left")
             .select("content", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("class"), F.col("component").isNull().alias("first")))
    return (join_facts(rows.select("doc_id", "content"), facts, "content", "copies")
            .select("doc_id", _first_id(F.col("class")).alias("class_id"), "n_links", "content", "first"))


def drop_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``; all columns stay as they are."""
    kept = join_similar(docs, threshold).where("first").select("content").distinct()
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return (docs.groupBy(content_hash().alias("content")).agg(F.min_by(F.struct("*"), order).alias("row"))
            .join(kept, "content").select("row.*"))
