"""Labelled documents for training, and calibration of scores to probabilities."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labels in one broadcast.  More are joined in several passes.
BLOCK = 2_000_000
#: Steps that scores are counted in for calibration.
STEPS = 4096


def with_labels(docs: DataFrame, labels: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` has a label, without moving texts.

    ``labels`` has doc_id and label; rows with a null in either are ignored, and
    of several labels for one document the more frequent counts (1 if even).
    """
    one = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
           .groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("int").alias("label")))
    n = -(-labels.count() // block) or 1
    docs = docs.drop("label")
    return reduce(DataFrame.unionByName, (
        docs.join(F.broadcast(one.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) == k)), "doc_id")
        for k in range(n)))


class Calibration:
    """Monotone map from raw scores to probabilities, fitted by isotonic regression."""

    def __init__(self, at: np.ndarray, share: np.ndarray, low: float, high: float):
        self.at, self.share, self.low, self.high = at, share, low, high

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """``scored`` has raw and label; only counts for each of ``STEPS`` steps reach the driver."""
        low, high = scored.agg(F.min("raw"), F.max("raw")).first()
        if low is None:  # nothing is labelled: every score is even
            return cls(np.zeros(1), np.full(1, 0.5), 0.0, 1.0)
        width = (high - low) / STEPS or 1.0
        step = F.least(F.floor((F.col("raw") - low) / width), F.lit(STEPS - 1))
        rows = scored.groupBy(step.alias("step")).agg(
            F.avg("raw").alias("at"), F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("step").collect()
        blocks: list[list[float]] = []  # sum of raw scores, rows, ones
        for r in rows:
            blocks.append([r["at"] * r["n"], r["n"], r["ones"]])
            while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        at, n, ones = np.array(blocks, float).T
        return cls(at / n, (ones + 0.01) / (n + 0.02), low, high)

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        """Probabilities; a last thousandth keeps the order of raw scores where the fit is level."""
        place = np.clip((raw - self.low) / ((self.high - self.low) or 1.0), 0, 1)
        return 0.999 * np.interp(raw, self.at, self.share) + 0.001 * place
