"""Prepare a document table for training: from raw documents to packed sequences.

Stages, each taking ``(spark, docs, sf_dir)`` and working on all documents that
the one before it kept:

1. ``quality``: drop documents that a classifier learned from ``labels`` rejects.
2. ``repeated_lines``: cut runs of 50 or more words that an earlier document has;
   documents left without any text go.
3. ``near_duplicates``: keep one document of each group of near copies.
4. ``secrets``: mask passwords, keys and tokens.
5. ``packing``: tokenise and pack into training sequences.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.near_duplicates import near_duplicates
from linepack.llm.packing import default_tokenizer, pack_documents
from linepack.llm.quality_trees import GOOD_SCORE, fit_quality, score_documents, training_labels
from linepack.llm.repeated_lines import drop_repeated_lines
from linepack.llm.secrets import mask_secrets
from linepack.llm.storage import read_documents
from linepack.session import stored


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text in one, so that their names never clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_rest"))


def _back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought up to date where there is one."""
    columns = {c: F.col("_rest").getField(c) for c in docs.columns}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[columns[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality(docs, training_labels(spark, sf_dir))
    scored = score_documents(_aside(docs), model, keep=("doc_id", "text", "_rest"))
    return _back(scored.filter(F.col("score") >= GOOD_SCORE), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return _back(drop_repeated_lines(_aside(docs)).filter(~F.coalesce(emptied, F.lit(False))), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    dropped = stored(near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _back(mask_secrets(_aside(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
