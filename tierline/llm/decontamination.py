"""Benchmark decontamination with one automaton over all test windows.

Every run of ``WINDOW`` words of a benchmark item is a pattern; a shorter item
is one pattern as a whole.  An Aho-Corasick automaton over the normalised
patterns reads each document once and reports every place where one stands.
Normalisation keeps byte offsets, so places lead back to the original text.

Null and empty texts have no words: such items have no patterns, such documents
no hits.  Repeated items count once for each distinct ``item_id``; items without
an id still mark words, but are not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.words import plain_bytes
from tierline.session import checkpointed

WINDOW = 10
#: Most benchmark text in one automaton, which takes about 200 times as much memory.
#: A larger benchmark is scanned for in several passes.
PACK_BYTES = 2_000_000

_HITS = "array<struct<start: long, end: long, item: string, first_char: long, end_char: long>>"


class Matcher:
    """Automaton over the windows of benchmark items.

    Each word is written as two symbols.  That takes less memory than its letters,
    and no state has more followers than the root of the number of words (the
    automaton looks through them one by one).
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        split = [(item, plain_bytes(text).split()) for item, text in items]
        known = dict.fromkeys(w for _, words in split for w in words)
        base = math.isqrt(len(known)) + 1
        self.codes = {w: chr(n // base) + chr(n % base) for n, w in enumerate(known)}
        self.unknown = chr(base) * 2
        owners: dict[str, set] = {}
        for item, words in split:
            for i in range(max(len(words) - size + 1, bool(words))):
                owners.setdefault("".join(map(self.codes.get, words[i:i + size])), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern) // 2, sorted(i for i in ids if i is not None)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, list]]]:
        """Words of a text, and (first word, word after the last, item ids) of each match."""
        words = plain_bytes(text).split()
        if not len(self.automaton) or not words:
            return len(words), []
        line = "".join(map(self.codes.get, words, repeat(self.unknown)))
        # a match that ends on a word's first symbol lies across words
        return len(words), [((last + 1) // 2 - size, (last + 1) // 2, ids)
                            for last, (size, ids) in self.automaton.iter(line) if last % 2]


def word_offsets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends, in code points of the original."""
    inside = np.frombuffer(b" " + plain_bytes(text) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    point = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]  # code points that began before each byte
    return point[edges[::2]], point[edges[1::2]]


def _hits(text: str | None, found: list[tuple[int, int, list]]) -> list[dict]:
    """An entry for each match and item, with its place in words and in code points."""
    if not found:
        return []
    begins, ends = word_offsets(text)
    return [{"start": a, "end": b, "item": i, "first_char": int(begins[a]), "end_char": int(ends[b - 1])}
            for a, b, ids in found for i in ids or [None]]


def _packs(benchmark: DataFrame, pack_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in groups of bounded size, one at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // pack_bytes) or 1
    for k in range(n):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [(r["item"], r["text"]) for r in mine.collect()]


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                         pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Add to each row of ``docs`` (``text`` and any other columns) what it shares with ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``.  New columns, which replace
    columns of the same names: ``n_words``; ``hits``, one entry for each place of
    a pattern and each item that has it, with the first word and the word after
    the last, counted from 0, and the same place in code points of ``text``
    (``first_char``, ``end_char``).
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "hits")
    done = None
    for items in _packs(benchmark, pack_bytes):
        shared = spark.sparkContext.broadcast(items)

        @F.pandas_udf(f"n_words long, hits {_HITS}")
        def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            matcher = Matcher(shared.value, size)
            for texts in batches:
                rows = [matcher.scan(t) for t in texts]
                yield pd.DataFrame({
                    "n_words": [n for n, _ in rows],
                    "hits": [_hits(t, found) for t, (_, found) in zip(texts, rows)]})

        found = look.asNondeterministic()("text")  # evaluated once, however often it is used
        if done is None:
            out = out.withColumn("_found", found)
        else:  # a further part of a very large benchmark: finish one pass before the next
            out = checkpointed(out).withColumn("_next", found).withColumn("_found", F.struct(
                "_found.n_words", F.concat("_found.hits", "_next.hits").alias("hits"))).drop("_next")
        done = True
    return out.select("*", "_found.*").drop("_found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window; their columns stay as they are."""
    marked = find_benchmark_words(docs.select(F.struct("*").alias("_row"), "text"), benchmark)
    return marked.where(F.size("hits") == 0).select("_row.*")
