"""Finding and masking secrets such as passwords, keys and tokens in texts.

Each rule's regular expression gives a Boolean trigram query. An inverted index
holds, for every trigram that some query asks for, the documents that contain
it; intersecting its postings leaves the few documents that a rule can match,
and only they are searched with the expression. A rule whose matches share no
trigram, such as a run of hexadecimal digits, is searched for in every text.

All work is done by DataFrame functions. Null and empty texts have no secrets.
Rows with the same id are searched each; rows without an id are searched with
every rule. A span is given as ``kind:start:end`` in code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.llm.trigrams import ANY, trigram_query
from linepack.session import stored


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count if their ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                         r"""["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given lower-case trigrams."""
    lower = docs.select("doc_id", F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.col("_lower").contains(t), F.lit(t))
                                     for t in trigrams]))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``doc_id`` and the kinds of rules that its trigrams allow to match."""
    asked = [(rule.kind, k, trigram, len(wanted)) for rule in rules
             for k, wanted in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
             for trigram in wanted]
    # One row per trigram of a rule: a table that the rules alone bound.
    query = F.broadcast(docs.sparkSession.createDataFrame(
        asked, "kind string, alternative int, trigram string, wanted int"))
    postings = trigram_index(docs, sorted({a[2] for a in asked}))
    full = (postings.join(query, "trigram").distinct()
                    .groupBy("doc_id", "kind", "alternative")
                    .agg(F.count(F.lit(1)).alias("n"), F.first("wanted").alias("wanted"))
                    .filter(F.col("n") == F.col("wanted")))
    return full.groupBy("doc_id").agg(F.collect_set("kind").alias("_kinds"))


def _searched(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``docs`` with ``_kinds``: the indexed rules to search for in each row."""
    indexed = tuple(r for r in rules if trigram_query(r.pattern) != ANY)
    if not indexed:
        return docs.withColumn("_kinds", F.array().cast("array<string>"))
    found = stored(candidates(docs.select("doc_id", "text").filter("doc_id is not null"), indexed))
    every = F.when(F.col("doc_id").isNull(), F.array(*[F.lit(r.kind) for r in indexed]))
    return docs.join(found, "doc_id", "left").withColumn("_kinds", F.coalesce("_kinds", every))


def _applies(rule: SecretRule) -> Column:
    if trigram_query(rule.pattern) == ANY:
        return F.lit(True)
    return F.array_contains("_kinds", rule.kind)


def _matches(df: DataFrame, rule: SecretRule, text: str = "text") -> DataFrame:
    """Add the rule's matches in order (``_whole``), their deciding parts (``_part``)
    and the texts before, between and after them (``_gaps``); null without a match."""
    pattern = F.lit(rule.pattern)
    hit = _applies(rule) & F.col(text).rlike(rule.pattern)
    return df.withColumn("_hit", hit).withColumns({
        "_whole": F.when(F.col("_hit"), F.regexp_extract_all(text, pattern, F.lit(0))),
        "_part": F.when(F.col("_hit"), F.regexp_extract_all(text, pattern, F.lit(rule.group))),
        "_gaps": F.when(F.col("_hit"), F.split(text, rule.pattern, -1))}).drop("_hit")


def running_sums(values: Column, block: int = 256) -> Column:
    """Sums of the array's first 1, 2, ... values. Blocks keep long arrays cheap."""

    def sums(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, v: F.concat(
            done, F.array(F.element_at(done, -1) + v)))

    def block_of(k: Column) -> Column:
        return F.slice(values, k * block + 1, F.lit(block))

    blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
    zero = F.lit(0).cast("long")
    before = sums(F.transform(blocks, lambda k: F.aggregate(block_of(k), zero, lambda a, v: a + v)),
                  zero)
    parts = F.transform(F.arrays_zip(blocks.alias("k"), F.slice(before, 1, F.size(blocks)).alias("s")),
                        lambda x: F.slice(sums(block_of(x["k"]), x["s"]), 2, F.lit(block)))
    return F.flatten(parts)


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per row: ``doc_id`` and its spans by start, then by order of the rules."""
    df = _searched(docs.select("doc_id", "text"), rules)
    empty = F.array().cast("array<struct<start:long,rule:int,end:long,kind:string>>")
    for place, rule in enumerate(rules):
        df = _matches(df, rule)
        steps = F.transform(F.arrays_zip("_gaps", "_whole"),
                            lambda x: (F.length(x["_gaps"])
                                       + F.coalesce(F.length(x["_whole"]), F.lit(0))).cast("long"))
        df = df.withColumn("_steps", steps).withColumn("_ends", F.when(
            F.col("_steps").isNotNull(), running_sums(F.col("_steps"))))
        spans = F.transform(
            F.filter(F.arrays_zip("_ends", "_whole", "_part"),
                     lambda x: F.length(x["_part"]) >= rule.least),
            lambda x: F.struct((x["_ends"] - F.length(x["_whole"])).alias("start"),
                               F.lit(place).alias("rule"), x["_ends"].alias("end"),
                               F.lit(rule.kind).alias("kind")))
        df = df.withColumn(f"_spans{place}", F.coalesce(spans, empty)).drop(
            "_whole", "_part", "_gaps", "_steps", "_ends")
    every = F.concat(*[F.col(f"_spans{k}") for k in range(len(rules))])
    return df.select("doc_id", F.array_sort(every).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                 mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, rule after rule."""
    df = _searched(docs, rules)
    for rule in rules:
        df = _matches(df, rule)
        parts = F.transform(
            F.arrays_zip("_gaps", "_whole", "_part"),
            lambda x: F.concat(x["_gaps"], F.when(F.length(x["_part"]) >= rule.least, F.lit(mask))
                               .otherwise(F.coalesce(x["_whole"], F.lit("")))))
        df = df.withColumn("text", F.coalesce(F.array_join(parts, ""), "text")).drop(
            "_whole", "_part", "_gaps")
    return df.select(docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, digest and list the secrets of every document."""
    base = len(BASE_RULES)
    found = secret_spans(read_documents(spark, data_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = {f"n_{rule.kind}": (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long")
              for rule in BASE_RULES}
    digest = F.sha2(_written(F.filter("spans", lambda s: s["rule"] < base)), 256)
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()],
                        digest.alias("base_sha256"), _written(F.col("spans")).alias("spans"))
