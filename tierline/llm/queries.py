"""The operators over the tables of a corpus folder, each with its report's columns.

Every function takes the session and the folder with ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``.  Files go to the shared folder.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (decontamination, fingerprints, jaccard_join, licenses, log_templates, mixing, packing,
                          quality, secret_ledger, token_alignment, token_files, toxicity, vector_codes)
from tierline.session import fresh_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_DIGEST = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _with_decision(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    held_out = _fold(3) == 1
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = _table(spark, root, "documents")
    return _with_decision(docs, held_out, quality.fit_classifier(docs, labels).scores())


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda m: m["phrase"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        # a full notice is certain; a phrase alone may only speak of a license
        F.when(F.size("licenses") > F.size(phrases), 1.0).when(F.size(phrases) > 0, 0.5).otherwise(0.0).alias("score"))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    return log_templates.drop_recurring_lines(_table(spark, root, "documents").select("doc_id", "text"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints react when a third of a document is overwritten by the next one."""
    def compare(rows: pd.DataFrame, at: np.ndarray) -> pd.DataFrame:
        texts = rows["text"].tolist()
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in at]
        plain, changed = fingerprints.fingerprint(texts), fingerprints.fingerprint(edited)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[at].astype("Int64"), "n_chars": [len(texts[i]) for i in at],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            "fingerprint": [plain[i].tobytes().hex() for i in at],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": fingerprints.likeness(plain[at], changed),
            "near_next": fingerprints.likeness(plain[at], plain[at + 1])})

    return fingerprints.with_next(
        _table(spark, root, "documents"), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    held_out = _fold(5) == 0
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    docs = _table(spark, root, "documents")
    return _with_decision(toxicity.add_scores(docs.select("doc_id", "text"), labels), held_out, F.col("score"))


def benchmark_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in windows of benchmark items, and of which."""
    found = decontamination.find_benchmark_words(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1)))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item"]))))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return jaccard_join.join_similar(_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned once for each content into a new ledger."""
    found = secret_ledger.scan_versions(_table(spark, root, "documents").select("doc_id", "text"),
                                        fresh_path(spark, "secret-ledger"))
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def token_digest(doc_id: int | None, ids: np.ndarray, start: int) -> dict:
    return {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    out = fresh_path(spark, "token-files")
    shards = token_files.write_token_files(_table(spark, root, "documents"), out,
                                           _tokenizer(TOKENIZER))
    return token_files.read_tokens(shards, out, token_digest, TOKEN_DIGEST)


def vector_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte code of every embedding, and how much the codes lose by vector and by label."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress(vectors)
    lost = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    entries = ",".join(str(x) for part in codebooks for entry in part for x in entry.tolist())
    return coded.join(lost, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def token_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = token_alignment.align(_table(spark, root, "documents"), _tokenizer(BYTE_TOKENIZER), _tokenizer(PIECE_TOKENIZER))
    path = fresh_path(spark, "aligned-tokens")
    (aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
     .write.option("compression", "zstd").parquet(path))
    aligned = spark.read.parquet(path)
    return token_alignment.add_agreement(aligned, token_alignment.count_pairs(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every part of every document lies in the training sequences."""
    pieces = packing.pack(_table(spark, root, "documents"), _tokenizer(BYTE_TOKENIZER), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
