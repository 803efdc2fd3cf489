"""Mixing of sources to target weights, exact to the document length.

Each source gets a budget of words.  Whole repeats of the source use up most of
it; for what remains, ``fit_lengths`` decides how many documents of each length
to take once more: an even share of every length first, then a bounded-knapsack
(subset-sum) table for the last words.  Which documents of a length are taken is
decided by a seeded hash of ``doc_id``, so reruns agree.

Only (doc_id, source, size) leave the scan; texts do not move.  A null text has
no words and is never taken.  A null source is a source of its own, the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 20

#: Words left for the subset-sum table, as long as there are documents short enough.
TABLE_WORDS = 20_000

#: Hash ranges that a length's documents are ranked in; one length may hold most documents.
_RANGES = 1024


def text_size(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: dict, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> dict:
    """Words to take from each source, given its size.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size; what that cuts off goes to the other sources by weight.
    """
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left = {}, min(share, most) * sum(totals.values())
    open_ = [s for s in names if totals[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * totals[s]]
        if not full:
            out |= {s: weight[s] * unit for s in open_}
            break
        out |= {s: float(most * totals[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return {s: out.get(s, 0.0) for s in names}


def subset_sum(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each length to take so that their sum is as near to ``budget`` as it can be from below.

    The table of reachable sums is one big integer with a bit for each sum.
    Counts are split into powers of two, so each length costs few shifts.
    """
    parts, tables = [], [1]
    mask = (1 << (budget + 1)) - 1
    for k, (length, count) in enumerate(zip(lengths, counts)):
        count, step = min(count, budget // length), 1
        while count > 0:
            step = min(step, count)
            parts.append((k, step))
            tables.append((tables[-1] | tables[-1] << step * length) & mask)
            count, step = count - step, step * 2
    at, taken = tables[-1].bit_length() - 1, [0] * len(lengths)
    for (k, step), before in zip(reversed(parts), reversed(tables[:-1])):
        if not before >> at & 1:
            taken[k] += step
            at -= step * lengths[k]
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for a budget below the sum of all.

    An even share of each length is taken first, so the mix keeps the source's
    lengths; the rest, less than one document of each length, is filled from the
    longest down until the table of ``subset_sum`` is small, and then by the table.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((taken * lengths).sum())
    for k in np.argsort(-lengths, kind="stable"):
        if taken[k] < counts[k] and lengths[k] <= left - TABLE_WORDS:
            taken[k] += 1
            left -= int(lengths[k])
    room = np.flatnonzero((counts > taken) & (lengths <= left))
    # few different lengths reach every sum; take a spread of them, the shortest included
    if len(room) > 256:
        room = room[np.unique(np.linspace(0, len(room) - 1, 256).astype(int))]
    more = subset_sum(lengths[room].tolist(), (counts - taken)[room].tolist(), left)
    taken[room] += np.array(more, np.int64)
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often to take each document (``doc_id``, ``text``, ``source``; others are ignored).

    Returns for each row doc_id, source, size, source_size, target and ``times``
    (0, 1, ...).  Rows alike in doc_id and text are interchangeable.
    """
    rows = docs.select(
        "doc_id", F.struct("source", text_size("text").alias("size")).alias("length"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(_RANGES)).alias("part"))
    ranged = rows.groupBy("length", "part").count()
    by_length = ranged.groupBy("length").agg(F.sum("count").alias("count")).select("length.*", "count")
    totals = {r["source"]: int(r["n"]) for r in
              by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("n")).collect()}
    targets = source_targets(totals, weights, share, most)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        total, target = totals[name], targets[name]
        group = group.sort_values("size", ignore_index=True)
        whole = min(int(target // total), int(most)) if total else 0
        used = group["size"].to_numpy() > 0
        extra = np.zeros(len(group), np.int64)
        if whole < most:
            extra[used] = fit_lengths(group["size"].to_numpy()[used], group["count"].to_numpy()[used],
                                      round(target) - whole * total)
        return group[["source", "size"]].assign(whole=np.where(used, whole, 0), extra=extra,
                                                source_size=total, target=float(target))

    fitted = by_length.groupBy("source").applyInPandas(
        fit, "source string, size long, whole long, extra long, source_size long, target double")
    facts = fitted.select(F.struct("source", "size").alias("length"), "whole", "extra", "source_size", "target")
    # rank within a hash range, behind all earlier ranges: no task sees all documents of a common length
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranged.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count").join(facts, "length")
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("draw", "doc_id"))
    return (rows.withColumn("rank", rank).join(plan, ["length", "part"])
            .select("doc_id", "length.source", "length.size", "source_size", "target",
                    (F.col("whole") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")).alias("times")))


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix: each as many times as it is taken, all columns kept."""
    def key(size):
        return F.struct("doc_id", "source", size.alias("size")).alias("key")

    # of rows alike in all three, ``more`` are taken once more than the others
    taken = (mix_sources(docs, **settings).groupBy(key(F.col("size")))
             .agg(F.min("times").alias("least"), (F.sum("times") - F.min("times") * F.count("*")).alias("more"))
             .where("least + more > 0"))
    alike = Window.partitionBy("key").orderBy(F.xxhash64("row.text"))
    rows = docs.select(key(text_size("text")), F.struct("*").alias("row")).withColumn("copy", F.row_number().over(alike))
    times = (F.col("least") + (F.col("copy") <= F.col("more")).cast("long")).cast("int")
    return rows.join(taken, "key").select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
