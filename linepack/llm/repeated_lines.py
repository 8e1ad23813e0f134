"""Removing runs of lines that repeat earlier text, found by winnowing.

A run counts from ``RUN_WORDS`` words on, whether it is one long line or many
short ones. Sliding a window of that many words over a text's line hashes and
taking each window's smallest hash gives fingerprints that any two texts with a
common run must share. Only windows whose fingerprint occurs in more than one
place are looked at further: from such a place the match is followed forwards
and backwards by comparing whole windows that start or end at each line with
the first place of the same lines. A line goes if it lies in a run that occurs
earlier, by document id and line; the first occurrence stays.

All work is done by DataFrame functions, and no step pairs up occurrences, so a
passage may occur in any share of the documents. Blank lines never decide; they
go when they lie inside a removed run. Null texts stay null. Rows alike in id and
text are one place and keep or lose the same lines. A text may lose all its
lines and then is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.session import stored

RUN_WORDS = 50
_WHITE = "[ \\t\\n\\x0B\\f\\r]+"


def _row_key():
    return F.xxhash64("doc_id", "text")


def line_table(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its text's key and id, number, hash and words."""
    lines = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("hash"),
        F.size(F.array_remove(F.split(x, _WHITE, -1), "")).alias("words")))
    once = (docs.filter(F.col("text").isNotNull())
                .select("doc_id", _row_key().alias("row"),
                        F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
                .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("lines").alias("lines")))
    return once.select("row", "doc_id", F.inline("lines"))


def windows(lines: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The shortest runs of enough words from each line on and up to each line."""
    whole = Window.partitionBy("row")
    placed = lines.withColumns({
        "end_word": F.sum("words").over(whole.orderBy("line")),
        "all_words": F.sum("words").over(whole)})
    placed = placed.withColumn("start_word", F.col("end_word") - F.col("words"))

    def runs(order: str, frame, long_enough) -> DataFrame:
        over = whole.orderBy(order).rangeBetween(*frame)
        return placed.select(
            "row", "doc_id", F.min("line").over(over).alias("start"), F.max("line").over(over).alias("end"),
            F.min(F.struct("hash", "line")).over(over).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("content"),
            long_enough.alias("_long")).filter("_long").drop("_long")

    ahead = runs("start_word", (0, run_words - 1), F.col("start_word") + run_words <= F.col("all_words"))
    back = runs("end_word", (1 - run_words, 0), F.col("end_word") >= run_words)
    return ahead.unionByName(back)


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``row`` and the runs ``start`` to ``end`` in it that occur earlier."""
    found = stored(windows(line_table(docs), run_words))
    place = F.struct("row", "mark.line")
    shared = (found.groupBy(F.col("mark.hash").alias("hash"))
                   .agg(F.min(place).alias("a"), F.max(place).alias("b"))
                   .filter(F.col("a") != F.col("b")).select("hash"))
    likely = found.join(shared, found["mark.hash"] == shared["hash"], "left_semi")
    place = F.struct("doc_id", "row", "start")
    first = (likely.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .filter(F.col("first") < F.col("last")))
    return (likely.join(first, "content").filter(place > F.col("first"))
                  .select("row", "start", "end").distinct())


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with later repeats cut from ``text``; adds ``n_lines`` and ``n_removed``."""
    gone = stored(repeated_runs(docs.select("doc_id", "text"), run_words).groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end")))).alias("_gone")))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    # The number of texts with repeats grows with the table, so they are never broadcast.
    joined = (docs.withColumn("_row", _row_key())
                  .join(gone.withColumnRenamed("row", "_row").hint("merge"), "_row", "left"))
    short = joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.coalesce(F.size("_gone"), F.lit(0)), "_lines": lines, "_left": left})
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.array_join(F.transform("_left", lambda i: F.get("_lines", i)), "\n"))
    return short.withColumn("text", text).select(*docs.columns, "n_lines", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without runs of 50 words or more that an earlier one has."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
