"""Quality scores: kernel ridge regression on document statistics.

A Gaussian kernel over some twenty statistics of a text tells well-formed prose
from lists, shouting, symbol noise and repetition.  Random Fourier features
approximate the kernel, so the fit needs only sums over documents: each
partition adds up its part of the normal equations.  Isotonic regression on
labels that the fit did not see turns the result into probabilities.

Null and empty texts have all statistics 0 and are scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.labels import Calibration, with_labels
from tierline.session import fresh_path

FEATURES = 512
BANDWIDTH = 4.0
RIDGE = 1e-4

_BYTES = bytes(range(256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#$%&*@^~<>=+\\/{}[]_"


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text."""
    text = text or ""
    words, lines, data = text.split(), text.split("\n"), text.encode("utf-8", "surrogatepass")
    n, m = max(1, len(data)), max(1, len(words))
    share = lambda keep: (len(data) - len(data.translate(None, keep))) / n
    bare = [w for w in words if len(w) > 1]
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), len(text) / m,
        share(_UPPER), share(_DIGITS), share(_SYMBOLS),
        text.count("!") / m, text.count("|") / m, text.count(".") / m, text.count(",") / m,
        text.count("?") / m, text.count("http") / m,
        sum(map(eq, words, words[1:])) / m, len(set(words)) / m ** 0.8,
        len(set(lines)) / len(lines), sum(map(str.isupper, bare)) / m, sum(map(str.isalpha, words)) / m,
        sum(map(str.istitle, words)) / m,
    ]


N_STATISTICS = len(statistics(""))


class Kernel(NamedTuple):
    """Random Fourier features of standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean, scale, features: int, bandwidth: float, seed: int) -> Kernel:
        rng = np.random.default_rng(seed)
        return cls(np.asarray(mean), np.asarray(scale), rng.normal(0, 1 / bandwidth, (len(mean), features)),
                   rng.uniform(0, 2 * np.pi, features))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        """One row of features for each row of statistics, and a constant."""
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.c_[np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones(len(x))]


def fit_ridge(rows: DataFrame, kernel: Kernel, ridge: float) -> np.ndarray:
    """Weights of the features, from ``stats`` and ``label``.

    Each partition sums its part of the normal equations; the parts are added
    row by row of the matrix, so no task and no message holds more than a few.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            for lo in range(0, len(batch), 4096):
                part = batch.iloc[lo:lo + 4096]
                z = kernel(np.stack(part["stats"]))
                total = total + z.T @ np.c_[z, part["label"].to_numpy(float)]
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"row": range(len(total)), "part": list(total)})

    def add(group: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for some in group:
            total, row = total + np.stack(some["part"]).sum(axis=0), some["row"].iloc[0]
        yield pd.DataFrame({"row": [row], "part": [total]})

    schema = "row int, part array<double>"
    summed = rows.select("stats", "label").mapInPandas(parts, schema).groupBy("row").applyInPandas(add, schema)
    table = {r["row"]: r["part"] for r in summed.collect()}  # as many rows as features
    if not table:
        return np.zeros(len(kernel.phases) + 1)
    both = np.array([table[i] for i in range(len(table))])
    gram, target = both[:, :-1], both[:, -1]
    return np.linalg.solve(gram + ridge * gram[-1, -1] * np.eye(len(gram)), target)


class Classifier(NamedTuple):
    """A fitted model; its parts are small, whatever it was fitted on."""

    kernel: Kernel
    weights: np.ndarray
    calibration: Calibration | None = None

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.kernel(stats) @ self.weights

    def scores(self, text: str = "text") -> Column:
        """Column of scores (0 to 1, higher: better) of a column of texts."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            stats = np.array([statistics(t) for t in texts]).reshape(-1, N_STATISTICS)
            return pd.Series(np.concatenate([self.calibration(self.raw(stats[lo:lo + 4096]))
                                             for lo in range(0, max(1, len(stats)), 4096)]))
        return score(text)


def fit_classifier(docs: DataFrame, labels: DataFrame, features: int = FEATURES, bandwidth: float = BANDWIDTH,
                   ridge: float = RIDGE, seed: int = 1) -> Classifier:
    """Fit on the rows of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label``, 1: good) names.

    A fifth of them, by a hash of doc_id, only calibrates.  Without labels every
    score is about a half.
    """
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    path = fresh_path(docs.sparkSession, "quality-statistics")
    with_labels(docs.select("doc_id", "text"), labels).select("doc_id", "label", measure("text").alias("stats")).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    column = [F.col("stats")[i] for i in range(N_STATISTICS)]
    moments = known.agg(*map(F.avg, column), *map(F.stddev_pop, column)).first()
    mean, spread = np.array([v or 0.0 for v in moments]).reshape(2, -1)
    kernel = Kernel.draw(mean, np.maximum(spread, 1e-6), features, bandwidth, seed)
    last = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    fitted = Classifier(kernel, fit_ridge(known.where(~last), kernel, ridge))

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series([fitted.raw(s[None])[0] for s in stats], dtype=float)

    return fitted._replace(calibration=Calibration.fit(known.where(last).select(raw("stats").alias("raw"), "label")))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more; their columns stay as they are."""
    return docs.where(fit_classifier(docs, labels).scores() >= least)
