"""Line deduplication with a log-template tree.

Words with a digit (dates, counts, ids, addresses) are variable fields.  A line that two
documents have, apart from such fields, is boilerplate.  A line with too little constant
wording for this, such as a row of numbers, is compared by its exact text.

Lines can also differ in other words, such as names.  To find these, lines are parsed as
a log parser does: down a tree of fixed depth, by the number of their words and then by
their leading words, to a leaf.  In a leaf, words that few of its lines have in their
place are variable too.  Such a template is boilerplate only if many documents have it:
two sentences that begin alike are no evidence.

Boilerplate stays in the first document that has it, by ``doc_id``, and is dropped from
the others.  Short lines repeat by chance and must stand in more documents.

Everything is built from Spark's own functions; whole texts move once, and only
if they lose lines.  Repeats within one document stay.  A null text stays null.
Rows without ``doc_id`` count as later than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.skew import join_facts
from tierline.session import checkpointed

LEADING_WORDS = 2
FIELD = "<*>"
#: Constant words that a template has at least; they are also half of its words or more.
CONSTANT_WORDS = 3
#: Share of a leaf's lines that have a constant word in its place.
CONSTANT_SHARE = 0.1
#: Templates with variable words, and lines of fewer characters, are boilerplate only if so many documents have them.
MANY_DOCUMENTS, SHORT_CHARS = 10, 15
#: Up to so many leaves are broadcast to the lines; beyond that they are joined by a shuffle.
BROADCAST = 500_000


def mask(line: Column) -> Column:
    """The line with each word that holds a digit generalised."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n", -1)


def _split(docs: DataFrame, order: Column, content: Column, leading: int) -> DataFrame:
    """All lines that aren't blank, with their masked text and where the tree files them (``leaf``)."""
    masked = F.col("masked")
    n_fields = (F.length("masked") - F.length(F.replace(masked, F.lit(FIELD), F.lit("")))) / len(FIELD)
    n_words = F.length("masked") - F.length(F.replace(masked, F.lit(" "), F.lit(""))) + 1
    return (docs.select(order.alias("doc"), content.alias("content"), F.posexplode(_lines()).alias("line", "value"))
            .withColumn("value", F.btrim("value", F.lit(" \t\r\f\v"))).where("value != ''")
            .withColumn("masked", mask(F.col("value"))).withColumn("n_words", n_words)
            .withColumn("whole", (n_words - n_fields >= CONSTANT_WORDS) & (2 * n_fields <= n_words))
            .withColumn("leaf", F.xxhash64("n_words", F.substring_index("masked", " ", leading))))


def _later_lines(lines: DataFrame, least: Column) -> DataFrame:
    """``lines`` whose ``key`` an earlier document has, if ``least`` documents have it in all."""
    recurring = (lines.groupBy("key", "doc").agg(F.count("*").alias("n"), F.max("chars").alias("chars"))
                 .groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("documents"),
                                     F.sum("n").alias("n"), F.max("chars").alias("chars"))
                 .where(F.col("documents") >= least).select("key", "first", "n"))
    return join_facts(lines, recurring, "key", "n", "inner").where("doc > first").select("doc", "content", "line")


def _templates(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lines`` of ``leaves`` (``leaf``, ``n``) with their template's hash as ``key``, if it has enough constant words."""
    leaves = checkpointed(leaves)
    if leaves.count() <= BROADCAST:
        lines = lines.join(F.broadcast(leaves.withColumnRenamed("n", "lines")), "leaf")
    else:
        lines = join_facts(lines, leaves.withColumn("lines", F.col("n")), "leaf", "n", "inner")
    places = F.transform(F.split("masked", " "), lambda w, i: F.when(w != FIELD, F.xxhash64(i, w)))
    lines = checkpointed(lines.select("doc", "content", "line", "chars", "leaf", "lines", "n_words",
                                      F.array_compact(places).alias("places")))
    constant = (lines.select("leaf", "lines", F.explode("places").alias("place")).groupBy("leaf", "place")
                .agg(F.count("*").alias("n"), F.first("lines").alias("lines")).where(F.col("n") >= CONSTANT_SHARE * F.col("lines"))
                .groupBy("leaf").agg(F.max("lines").alias("n"), F.collect_list("place").alias("constant")))
    kept = F.array_intersect("places", "constant")
    return (join_facts(lines, constant, "leaf", "n", "inner").withColumn("kept", kept)
            .where((F.size("kept") >= CONSTANT_WORDS) & (2 * F.size("kept") >= F.col("n_words")))
            .select("doc", "content", "line", "chars", F.xxhash64("leaf", "kept").alias("key")))


def drop_recurring_lines(docs: DataFrame, leading: int = LEADING_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without lines that an earlier document has.

    Adds ``n_lines`` and ``n_dropped``, which replace columns of these names.
    """
    docs = docs.drop("n_lines", "n_dropped")
    content = F.xxhash64("text")  # tells rows apart that share a doc_id
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    split = _split(docs, order, content, leading)
    lines = checkpointed(split.select(
        "doc", "content", "line", F.length("value").alias("chars"), "leaf",
        F.when(F.col("whole"), F.xxhash64("masked")).otherwise(F.xxhash64("value", F.lit(0))).alias("key")))
    equal = _later_lines(lines, F.when(F.col("chars") < SHORT_CHARS, MANY_DOCUMENTS).otherwise(2))
    leaves = (lines.groupBy("leaf", "doc").agg(F.count("*").alias("n")).groupBy("leaf")
              .agg(F.count("*").alias("documents"), F.sum("n").alias("n"))
              .where(F.col("documents") >= MANY_DOCUMENTS).select("leaf", "n"))
    similar = _later_lines(_templates(split.withColumn("chars", F.length("value")), leaves), F.lit(MANY_DOCUMENTS))
    dropped = equal.union(similar).groupBy("doc", "content").agg(F.collect_set("line").alias("_dropped"))
    all_lines = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(all_lines, F.col("_dropped")), lambda i: F.get("_lines", i))
    joined = (docs.withColumns({"_doc": order, "_content": content})
              .join(dropped.withColumnsRenamed({"doc": "_doc", "content": "_content"}), ["_doc", "_content"], "left")
              .withColumn("_lines", _lines()))
    return joined.select(
        *(F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
