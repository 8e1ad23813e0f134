"""Quality rules: how far a text's characters and common words lie from its language.

Two histograms describe a text: its characters by class, and its words by the
common words of the supported languages. The same histograms over all documents
of a language that pass the basic rules are its reference. A text is rejected if
its Jensen-Shannon distance to every reference is too large. Short texts have
unstable histograms, so each comparison asks for a least number of words.

All work is done by DataFrame functions. Null and empty texts have no words and
fail the basic rules. Every row is judged by itself, so repeated rows get equal
verdicts, and texts of any language may match any reference. If no language has
a document that passes the basic rules, only those rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.session import stored

# Frequent function words of each supported language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "be", "with"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "des", "ist", "im", "dem", "nicht", "ein", "für"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "du", "que", "est", "dans", "pour", "qui", "au"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "un", "con", "no"],
}
LEAST_WORDS, REPEAT_PERCENT, REPEAT_WINDOW = 20, 30, 8
# Fewest words for comparing characters, and for comparing common words.
CHARACTER_GUARD, WORD_GUARD = 50, 100
CHARACTER_LIMIT, WORD_LIMIT = 0.28, 0.31

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_WHITE = "[ \\t\\n\\x0B\\f\\r]+"
# Disjoint classes, taken out of the text one after another; what is left is the last class.
_CLASSES = {"lower": "[a-z]+", "upper": "[A-Z]+", "marks": "[-.,;:!?'\"()]+", "digits": "[0-9]+",
            "symbols": "[#*$%&|<>]+"}


def _long(column: Column) -> Column:
    return column.cast("long")


def text_profile(docs: DataFrame) -> DataFrame:
    """Per row: the basic counts, and the histograms ``characters`` and ``common``."""
    df = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumns({
        "_lines": F.filter(F.split("text", "\n", -1), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")),
        "_words": F.array_remove(F.split("text", _WHITE, -1), ""),
        "_rest": F.regexp_replace("text", _WHITE, "")})
    df = df.withColumns({
        "n_words": _long(F.size("_words")), "word_chars": _long(F.length("_rest")),
        "white": _long(F.length("text") - F.length("_rest")),
        "n_dup_lines": _long(F.size("_lines") - F.size(F.array_distinct("_lines")))}).drop("_lines")
    for name, pattern in _CLASSES.items():
        df = df.withColumn("_next", F.regexp_replace("_rest", pattern, ""))
        df = df.withColumn(name, _long(F.length("_rest") - F.length("_next")))
        df = df.drop("_rest").withColumnRenamed("_next", "_rest")
    n = REPEAT_WINDOW
    starts = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - n + 1))
    df = df.withColumns({
        "_windows": F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, F.lit(n)))),
        "_common": F.filter(F.transform("_words", F.lower), lambda w: w.isin(_WORDS))})
    # Windows in order of their hashes: equal ones are neighbours.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)).drop("_windows")
    twice = F.filter("_placed", lambda x, k: (x["h"] == F.get("_placed", k - 1)["h"])
                     | (x["h"] == F.get("_placed", k + 1)["h"]))
    df = df.withColumn("_twice", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate("_twice", F.struct(F.lit(0).alias("n"), F.lit(-n).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(n), i - a["last"])).alias("n"),
                                                i.alias("last")))["n"]
    counts = [F.size("_common") - F.size(F.array_remove("_common", w)) for w in _WORDS]
    other = F.col("n_words") - F.size("_common")
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", F.col("symbols").alias("n_symbols"), "n_dup_lines",
        _long(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        F.array("white", *_CLASSES, _long(F.length("_rest"))).alias("characters"),
        F.array(*[_long(c) for c in counts], other).alias("common"))


def distance(counts: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram of counts and a distribution."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, v: a + v)

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    shares = F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))
    terms = F.zip_with(shares, F.array(*[F.lit(float(r)) for r in reference]),
                       lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, v: a + v) / 2, F.lit(0.0)))


def language_references(profiles: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Per supported language, both histograms over all its documents that pass the
    basic rules, as shares. One row per language comes to the driver."""
    sizes = {"characters": len(_CLASSES) + 2, "common": len(_WORDS) + 1}
    sums = [F.sum(F.get(name, F.lit(i))).cast("double").alias(f"{name}{i}")
            for name, size in sizes.items() for i in range(size)]
    rows = (profiles.filter(F.col("lang").isin(list(COMMON_WORDS)) & ~F.col("base_failed"))
                    .groupBy("lang").agg(*sums).collect())
    return {r["lang"]: {name: [r[f"{name}{i}"] / sum(r[f"{name}{j}"] for j in range(size))
                               for i in range(size)] for name, size in sizes.items()} for r in rows}


def judge_profiles(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``lang``): the basic counts and verdict,
    the distances to the nearest reference, and ``kept``."""
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT
    profiles = stored(text_profile(docs).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | repeats))
    references = language_references(profiles)
    near = {}
    for name in ("characters", "common"):
        each = [distance(name, r[name]) for r in references.values()]
        near[name] = F.array_min(F.array(*each)) if each else F.lit(0.0)
    judged = profiles.withColumns({"character_distance": near["characters"],
                                   "word_distance": near["common"]})
    odd = (((F.col("n_words") >= CHARACTER_GUARD) & (F.col("character_distance") > CHARACTER_LIMIT))
           | ((F.col("n_words") >= WORD_GUARD) & (F.col("word_distance") > WORD_LIMIT)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & ~odd).alias("kept"),
                         "character_distance", "word_distance")


def language_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its distance to its language."""
    return judge_profiles(read_documents(spark, data_dir))
