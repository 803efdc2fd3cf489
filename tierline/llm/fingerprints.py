"""MinHash fingerprints of documents.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash permutations,
the least value over a text's shingles of five words.  The share of equal values
in two fingerprints estimates the Jaccard similarity of the shingle sets.  Blanks
before a text's first words are part of its first shingles, so texts of one to
four words can be compared as well.

``similar_documents`` finds pairs: fingerprints that agree in a whole band are
joined, and the shingle sets of each pair are compared.

Null and empty texts, and texts without words, share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.skew import join_facts
from tierline.llm.words import SHINGLE_WORDS, minhash, plain_bytes, shingles, word_hashes
from tierline.session import checkpointed

PERMUTATIONS = 128
#: Bands of ROWS values each: pairs at a similarity of 0.8 share one with a probability over 0.9999.
BANDS, ROWS = 32, 4
THRESHOLD = 0.8

_CHUNK = 2_000_000


def fingerprint(texts: list[str | None], permutations: int = PERMUTATIONS) -> np.ndarray:
    """A row of 16-bit values for each text."""
    out, lo = [], 0
    plain = [plain_bytes(t) for t in texts]
    ends = np.cumsum([len(p) for p in plain])
    while lo < len(plain):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _CHUNK)))
        codes, number = shingles(*word_hashes(plain[lo:hi]), lead=SHINGLE_WORDS - 1)
        out.append(minhash(codes, number, permutations).astype("<u2"))
        lo = hi
    return np.concatenate(out) if out else np.zeros((0, permutations), "<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints row by row; 1 exactly for equal ones."""
    return (a == b).mean(axis=1)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, hexadecimal, to ``docs``, which needs ``text``."""
    @F.pandas_udf("string")
    def make(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes().hex() for row in fingerprint(texts.tolist())])

    return docs.drop("fingerprint").withColumn("fingerprint", make("text"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of documents (``a``, ``b``) and their ``similarity``.

    Each text is compared once, for its smallest doc_id.  Every other document
    with the same text is a pair with that one, at a similarity of 1.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    one = checkpointed(add_fingerprints(docs.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))))
    first = one.where("n > 1").select(F.xxhash64("text").alias("content"), F.col("doc_id").alias("a"), "n")
    copies = (join_facts(docs.select(F.col("doc_id").alias("b"), F.xxhash64("text").alias("content")), first, "content", "n", "inner")
              .where("a < b").select("a", "b", F.lit(1.0).alias("similarity")).distinct())
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("fingerprint", i * (4 * ROWS) + 1, F.lit(4 * ROWS)).alias("value")))
    banded = one.select("doc_id", F.explode(band).alias("b")).select("doc_id", "b.*")
    pairs = (banded.withColumnRenamed("doc_id", "a").join(banded.withColumnRenamed("doc_id", "b"), ["band", "value"])
             .where("a < b").select("a", "b").distinct())

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = [[set(shingles(*word_hashes([plain_bytes(t)]))[0].tolist()) for t in side] for side in (a, b)]
        return pd.Series([len(x & y) / max(1, len(x | y)) for x, y in zip(*sets)], dtype=float)

    text = one.select("doc_id", "text")
    return (pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
            .select("a", "b", jaccard("text_a", "text_b").alias("similarity")).where(F.col("similarity") >= threshold)
            .union(copies))


def with_next(docs: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to each text and the next one in descending order of ``doc_id``.

    After the last document comes the first.  Rows with equal doc_id are ordered
    by a hash of their texts; rows without one come last.  ``compare`` gets a
    frame with doc_id and text, and the positions of the rows to compare, each
    with the row behind it; it returns a frame.

    Documents are dealt into buckets between quantiles of doc_id.  The first
    document of each bucket goes to the bucket before it as well, so every
    document meets its successor and texts move once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = rows.where("doc_id is not null").count()
    buckets = min(max(1, n), 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    tops = sorted({int(q) for q in rows.approxQuantile(  # the largest doc_id of each bucket
        "doc_id", [(i + 1) / buckets for i in range(buckets)], 0.2 / buckets)} if n else set())
    if n:  # the last quantile is the largest value, whatever the error of the others
        tops = sorted({*tops, rows.agg(F.max("doc_id")).first()[0]})
    shared = spark.sparkContext.broadcast(np.array(tops, np.int64))

    @F.pandas_udf("array<int>")
    def deal(ids: pd.Series) -> pd.Series:
        """Bucket 0 holds rows without doc_id, the others those up to their top.  A bucket's first rows also go one up."""
        known = ids.notna().to_numpy()
        value = ids.fillna(0).to_numpy(np.int64)
        own = np.where(known, np.searchsorted(shared.value, value) + 1, 0)
        top = ~known
        top[known] = shared.value[own[known] - 1] == value[known]
        return pd.Series([[o, o + 1] if t else [o] for o, t in zip(own.tolist(), top.tolist())])

    last = len(tops)
    nulls = rows.where("doc_id is null").limit(1).count() > 0
    low = 0 if nulls else 1

    def wrapped(bucket):  # above the highest bucket comes the lowest: after the last document, the first
        return F.when(bucket > last, F.lit(low)).otherwise(bucket)

    dealt = (rows.withColumn("order", F.xxhash64("text")).withColumn("to", deal("doc_id"))
             .select("doc_id", "text", "order", F.posexplode("to").alias("extra", "bucket"))
             .withColumn("bucket", wrapped(F.col("bucket"))))
    order = ["bucket", "extra", F.desc_nulls_last("doc_id"), "order"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # a row is complete when the row behind it is there
            own = batch["extra"].to_numpy()[:-1] == 0
            if own.any():
                yield compare(batch, np.flatnonzero(own))
            rest = batch.iloc[-1:]

    return dealt.repartition("bucket").sortWithinPartitions(*order).mapInPandas(walk, schema)
