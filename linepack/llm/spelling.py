"""Group spelling variants: words that differ in one letter from a far more frequent word.

Near words are found with pivotal grams (Deng, Li and Feng, "A Pivotal Prefix Based
Filtering Algorithm for String Similarity Search", SIGMOD 2014). All pairs of
neighbouring letters (bigrams) have one order, rarest first. A word's *prefix* is its
three rarest bigrams with all that tie with the third; its *pivots* are two bigrams of
the prefix that share no letter. One edit breaks one pivot at most, so of two near
words, the one whose prefix ends earlier in the order has a pivot that the other has in
its prefix. An index of pivots joined with the prefixes therefore misses no pair.

The edit lies on one side of the bigram that survives. All text on its other side is the
same in both words, and so is the bigram's distance from that end. If the side with the
edit is cut in the middle, one of its halves is the same too. The join asks for all this,
so that even bigrams which very many words share give few candidates. These are then
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.session import stored

WORD = re.compile("[a-zÀ-ÿ]+")
SHORTEST = 6
FEWEST = 5
# A form is at least this many times as frequent as its variant.
TIMES = 5
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``word, n`` for runs of letters (A-Z as a-z) of at least ``shortest`` letters in whole texts."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= shortest]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for value in pc.ascii_lower(batch.column(0)):
                counts.update(WORD.findall(value.as_py() or ""))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return (docs.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def pivots_and_prefix(word: str, rank: dict[str, int]) -> tuple[list[int], list[int]]:
    """Where the two pivots and all bigrams of the prefix of ``word`` start.

    ``rank`` gives the number of words that hold each bigram.
    """
    grams = sorted((rank[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    last = grams[2][:2]
    prefix = sorted((i, cost) for cost, gram, i in grams if (cost, gram) <= last)
    # Along the word: the cheapest single bigram that ends before i, then the cheapest pair.
    pair, cheapest, waiting = None, None, []
    for i, cost in prefix:
        while waiting and waiting[0][1] <= i - 2:
            cheapest = min(filter(None, (cheapest, waiting.pop(0))))
        if cheapest:
            pair = min(filter(None, (pair, (cheapest[0] + cost, cheapest[1], i))))
        waiting.append((cost, i))
    return list(pair[1:]), [i for i, _ in prefix]


def _halves(known: str, rest: str, lengths: tuple[int, ...]) -> list[str]:
    """What a word shares with words one edit away, if ``known`` is equal and ``rest`` has the edit.

    ``lengths`` are the possible lengths of ``rest`` in the word that has the pivot,
    as these decide where it is cut.
    """
    keys = []
    for n in lengths:
        first, second = n // 2, n - n // 2
        if 0 <= first <= len(rest):
            keys.append(f"{known}|{n}|{rest[:first]}")
        if 0 <= second <= len(rest):
            keys.append(f"{known}|{n}||{rest[len(rest) - second:]}")
    return keys


def shared_parts(word: str, starts: list[int], pivot: bool) -> list[str]:
    """Keys for the bigrams of ``word`` at ``starts``; if one edit turns two words into each other
    and spares a pivot of one that is in the prefix of the other, they have a key in common."""
    keys, back = [], word[::-1]
    for i in starts:
        for side, text, end in (("<", word, i + 2), (">", back, len(word) - i)):
            n = len(word) - end
            keys += _halves(side + text[:end], text[end:], (n,) if pivot else (n - 1, n, n + 1))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Every pair ``word, near`` of distinct ``words`` that one edit turns into each other, both ways.

    ``words`` has distinct words of at least four letters in ``word``.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # At most one row for each pair of letters of the alphabet.
    rank = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}

    def index(batches):
        for batch in batches:
            out = []
            for word in batch.column(0).to_pylist():
                pivots, prefix = pivots_and_prefix(word, rank)
                out += [(word, key, True) for key in shared_parts(word, pivots, True)]
                out += [(word, key, False) for key in shared_parts(word, prefix, False)]
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_()))],
                ["word", "shared", "pivot"])

    entries = stored(words.select("word").mapInArrow(index, "word string, shared string, pivot boolean")
                     .select("word", F.xxhash64("shared").alias("shared"), "pivot"))
    pivots = entries.filter("pivot").select("word", "shared")
    others = entries.filter("NOT pivot").select(F.col("word").alias("near"), "shared")
    close = ((F.col("word") != F.col("near"))
             & (F.abs(F.length("word") - F.length("near")) <= 1)
             & (F.levenshtein("word", "near", 1) == 1))
    found = pivots.join(others, "shared").filter(close).select("word", "near")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` of ``forms`` by way of ``form``.

    Each step doubles the distance covered. A form is at least five times as
    frequent as its variant, so no chain of counts has more than 27 links.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    for _ in range(5):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root")))
    return steps


def spelling_variants(counts: DataFrame, fewest: int = FEWEST, shortest: int = SHORTEST) -> DataFrame:
    """The likely intended spelling of each word of ``counts`` (``word, n``).

    Words that are rarer than ``fewest`` or shorter than ``shortest`` take no part.
    ``form`` is the near word with the largest count (ties: the first in code-point
    order) if that is at least five times the word's own, else null; ``root`` is
    the last word when forms are followed on, the word itself if it has none.
    ``n_near`` counts near words, ``form_n`` is the form's count.
    """
    words = stored(counts.filter((F.col("n") >= fewest) & (F.length("word") >= shortest)).select("word", "n"))
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = stored(words.join(best, "word", "left").withColumn(
        "form_n", F.when(-F.col("best.less") >= TIMES * F.col("n"), -F.col("best.less"))))
    judged = judged.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near")))
    return judged.join(last_forms(judged.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
