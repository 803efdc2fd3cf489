"""Toxicity scores from class-conditional Kneser-Ney models.

Two models give the likelihood of each letter of a text after the letters before it,
also across words.  Toxic text is mostly ordinary text, so only its rare expressions tell
the two apart.  The ordinary model has the counts of ordinary text; the toxic one shares
them and adds those of toxic text.  Where toxic text has nothing of its own, both thus
agree, and chance gaps in its smaller sample count for nothing.  Each backs off through
ever shorter contexts by Kneser-Ney counts (after how many different letters was it
seen); so inflected and compound forms share what their stems show.

The difference of a text's two log-likelihoods is divided by the square root of its
length, by which chance differences grow.  Isotonic regression on labels that the models
did not see turns this into probabilities, and so finds where toxic text begins.

Each different expression (a letter with its context) of all texts is judged
once.  Common ones are broadcast, the others joined to the texts that hold them.

Null and empty texts have no evidence and get the score of harmless text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.labels import Calibration, with_labels
from tierline.llm.skew import join_facts
from tierline.llm.words import plain_bytes
from tierline.session import checkpointed

#: Bytes in a context and its letter, at most 7.
ORDER = 5
#: What Kneser-Ney smoothing takes off each count, and what counts of toxic text lose before they are added.
DISCOUNT, CHANCE = 0.75, 1
#: About so many of the most common expressions are broadcast.  All others are joined by a shuffle.
BROADCAST = 500_000

_CHUNK = 400_000


def _chunks(texts) -> Iterator[list[bytes]]:
    """Texts as words with single spaces between, in groups of limited size."""
    group, size = [], 0
    for text in texts:
        group.append(b" ".join(plain_bytes(text).split()))
        size += len(group[-1])
        if size > _CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def letter_codes(plain: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with the ORDER - 1 before it, packed into an integer, and each text's number of letters.

    Spaces stand before a text, and one behind it, which counts as its last letter.
    """
    lead = b" " * (ORDER - 1)
    a = np.frombuffer(b"".join(lead + p + b" " for p in plain if p), np.uint8)
    length = np.array([len(p) + 1 if p else 0 for p in plain], np.int64)
    if not len(a):
        return np.zeros(0, np.int64), length
    code = np.zeros(len(a) - ORDER + 1, np.int64)
    for k in range(ORDER):
        code <<= 8
        code |= a[k:len(code) + k]
    inside = np.ones(len(code), bool)  # not across two texts
    ends = np.cumsum(length[length > 0] + ORDER - 1)[:-1]
    for back in range(1, ORDER):
        inside[ends - back] = False
    return code[inside], length


def count_letters(docs: DataFrame, known: DataFrame) -> DataFrame:
    """How often each expression (``code``) stands in all ``docs`` (``n``), and in toxic and ordinary texts of ``known``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                for plain in _chunks(texts):
                    code, n = np.unique(letter_codes(plain)[0], return_counts=True)
                    yield pd.DataFrame({"code": code, "label": label, "n": n})

    rows = docs.select("text", F.lit(-1).alias("label")).union(known.select("text", "label"))
    times = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    return rows.mapInPandas(count, "code long, label int, n long").groupBy("code").agg(
        times(-1).alias("n"), times(1).alias("toxic"), times(0).alias("ordinary"))


def _last(size: int) -> Column:
    return F.col("code").bitwiseAND(F.lit(256 ** size - 1))


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood ratio (``ratio``) of each row of ``counts``: ``code``, ``n``, ``toxic`` and ``ordinary``.

    The last two say how often it was seen in labelled text, which may be never.
    """
    counts = counts.select("code", "n", F.col("ordinary").alias("c_ordinary"), (
        F.col("ordinary") + F.greatest(F.col("toxic") - CHANCE, F.lit(0))).alias("c_toxic"))
    kinds, model = ("toxic", "ordinary"), None
    for size in range(1, ORDER + 1):
        rows = counts
        if size < ORDER:  # a shorter one counts once for each letter that was seen before it
            rows = (counts.groupBy(_last(size + 1).alias("code")).agg(*(F.max((F.col(f"c_{k}") > 0).cast("long")).alias(f"c_{k}") for k in kinds))
                    .groupBy(_last(size).alias("code")).agg(*(F.sum(f"c_{k}").alias(f"c_{k}") for k in kinds)))
        context = Window.partitionBy("context")
        rows = rows.withColumns({"context": F.shiftright("code", 8), "shorter": _last(size - 1)}).withColumns(
            {f"n_{k}": F.sum(f"c_{k}").over(context) for k in kinds}
            | {f"left_{k}": F.sum(F.least(F.col(f"c_{k}"), F.lit(DISCOUNT))).over(context) for k in kinds})
        rows = (rows.withColumns({f"p_{k}": F.lit(1 / 256) for k in kinds}) if model is None
                else rows.join(model.withColumnRenamed("code", "shorter"), "shorter"))
        # what discounting leaves goes to the shorter context; all of it in an unseen one
        likelihood = lambda k: F.when(F.col(f"n_{k}") > 0, (
            F.greatest(F.col(f"c_{k}") - DISCOUNT, F.lit(0.0)) + F.col(f"left_{k}") * F.col(f"p_{k}")) / F.col(f"n_{k}")
            ).otherwise(F.col(f"p_{k}"))
        model = rows.select("code", *(["n"] if size == ORDER else []), *(likelihood(k).alias(f"p_{k}") for k in kinds))
    return checkpointed(model.select("code", "n", F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("ratio")))


class Ratios:
    """Sorted table of the log-likelihood ratios of common expressions."""

    def __init__(self, table: pd.DataFrame):
        table = table.sort_values("code")
        self.codes, self.ratios = table["code"].to_numpy(np.int64), table["ratio"].to_numpy(np.float64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the table, and whether the expression is there."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def measure(self, texts) -> pd.DataFrame:
        """For each text its number of letters, the sum of the ratios that are here, and all other expressions."""
        out = []
        for plain in _chunks(texts):
            codes, length = letter_codes(plain)
            at, here = self.find(codes)
            ratios = np.where(here, self.ratios[at], 0.0) if len(self.ratios) else np.zeros(len(codes))
            total, some, ends = np.zeros(len(length)), length > 0, np.cumsum(length)
            if some.any():
                total[some] = np.add.reduceat(ratios, (ends - length)[some])
            others = np.flatnonzero(~here)
            upto = np.searchsorted(others, ends)
            out.append(pd.DataFrame({"letters": length, "total": total,
                                     "others": np.split(codes[others], upto[:-1])}))
        return pd.concat(out) if out else pd.DataFrame({"letters": [], "total": [], "others": []})


def _with_evidence(docs: DataFrame, model, others: DataFrame | None) -> DataFrame:
    """Add ``_raw``, the length-normalised difference of the log-likelihoods; null for texts without words."""
    @F.pandas_udf("letters long, total double, others array<long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return model.value.measure(texts)

    measured = measure.asNondeterministic()("text")  # evaluated once, however often it is used
    rows = docs.withColumns({"_content": F.xxhash64("text"), "_found": measured})
    total = F.col("_found.total")
    if others is not None:
        held = (docs.select(F.xxhash64("text").alias("_content"), measured.alias("_found"))
                .select("_content", F.posexplode("_found.others").alias("place", "code")))
        copies = F.sum((F.col("place") == 0).cast("long"))
        facts = held.join(others, "code").groupBy("_content").agg(
            copies.alias("copies"), (F.sum("ratio") / copies).alias("_more"))
        rows = join_facts(rows.withColumn("_found", F.struct("_found.letters", "_found.total")), facts, "_content", "copies")
        total = total + F.coalesce("_more", F.lit(0.0))
    return rows.withColumn("_raw", F.when(F.col("_found.letters") > 0, total / F.sqrt("_found.letters"))).select(
        *docs.columns, "_raw")


def add_scores(docs: DataFrame, labels: DataFrame, broadcast: int = BROADCAST) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``docs``, which needs ``doc_id`` and ``text``.

    The models are fitted on the rows that ``labels`` (``doc_id``, ``label``, 1:
    toxic) names.  A quarter of them, by a hash of doc_id, only calibrates.
    Without labels every score is about a half.
    """
    docs = docs.drop("score")
    last = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counts = checkpointed(count_letters(docs, with_labels(docs.select("doc_id", "text"), labels.where(~last))))
    ratios = log_ratios(counts)
    n, others = ratios.count(), None
    common = ratios
    if n > broadcast:
        least = ratios.approxQuantile("n", [1 - broadcast / n], 0.1 * broadcast / n)[0]
        common, others = ratios.where(F.col("n") > least), ratios.where(F.col("n") <= least).select("code", "ratio")
    model = docs.sparkSession.sparkContext.broadcast(Ratios(common.select("code", "ratio").toPandas()))
    calibration = Calibration.fit(checkpointed(
        _with_evidence(with_labels(docs.select("doc_id", "text"), labels.where(last)), model, others)
        .where("_raw is not null").select(F.col("_raw").alias("raw"), "label")))

    @F.pandas_udf("double")
    def calibrated(raw: pd.Series) -> pd.Series:
        return pd.Series(calibration(raw.to_numpy(float)))

    # texts without words get the score of the most harmless
    return _with_evidence(docs, model, others).withColumn(
        "score", calibrated(F.coalesce("_raw", F.lit(float(calibration.low))))).drop("_raw")
