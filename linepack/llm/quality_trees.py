"""A learned quality filter: gradient-boosted trees over statistics of a text.

Training bins each statistic into a histogram and grows trees level by level
from per-bin gradient sums. It runs on at most ``TRAIN_ROWS`` labelled
documents (those with the smallest hashes of their ids), whose statistics Spark
computes; the trees are then flattened into arrays, sent to the tasks and
walked for all texts of a batch at once.

Null and empty texts have statistics of zero and get a score like any other
text. Repeated rows get equal scores. Without labelled rows of both kinds every
score is the share of good labels (1 without any labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import fold_of, read_documents
from linepack.llm.textblocks import TextBlock, map_texts
from linepack.sources.tables import table_path

# Most labelled documents used for training.
TRAIN_ROWS = 20_000
# Documents scoring at least this much are predicted to be good.
GOOD_SCORE = 0.3

FEATURES = ("bytes", "words", "word_length", "upper", "digits", "symbols", "marks", "pipes",
            "non_ascii", "lines", "line_length", "distinct_words", "repeated_next", "top_word",
            "capitalised", "long_words", "distinct_pairs", "stops", "letters")

_KIND = np.zeros((8, 256), np.float32)
_KIND[0, 65:91] = 1                                       # upper case
_KIND[1, 48:58] = 1                                       # digits
_KIND[2, [ord(c) for c in "#*$%&<>^~@+=\\"]] = 1          # symbols
_KIND[3, [ord(c) for c in "!?;:,"]] = 1                   # marks
_KIND[4, ord("|")] = 1
_KIND[5, 128:] = 1                                        # bytes of non-ASCII characters
_KIND[6, ord(".")] = 1
_KIND[7, 97:123] = 1                                      # lower case


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_statistics(block: TextBlock) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    n = block.size
    out = np.zeros((n, len(FEATURES)), np.float32)
    size = np.diff(block.bounds).astype(np.float64)
    counts = np.zeros((n, 256))
    for i in range(n):
        counts[i] = np.bincount(block.data[block.bounds[i]:block.bounds[i + 1]], minlength=256)
    kinds = counts @ _KIND.T
    starts, ends = block.word_spans
    first = block.word_bounds
    words = np.diff(first).astype(np.float64)
    length = ends - starts
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
    lines = counts[:, 10] + (size > 0)
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(words)
    out[:, 2] = _share(total(length), words)
    for column, kind in ((3, 0), (4, 1), (5, 2), (6, 3), (7, 4), (8, 5), (17, 6), (18, 7)):
        out[:, column] = _share(kinds[:, kind], size)
    out[:, 9], out[:, 10] = np.log1p(lines), _share(words, lines)
    hashes = block.word_hashes
    if len(hashes):
        out[:, 14] = _share(total(_KIND[0][block.data[starts]]), words)
        out[:, 15] = _share(total(length > 15), words)
    for i in range(n):
        own = hashes[first[i]:first[i + 1]]
        if len(own):
            _, times = np.unique(own, return_counts=True)
            out[i, 11], out[i, 13] = len(times) / len(own), times.max() / len(own)
            if len(own) > 1:
                out[i, 12] = np.mean(own[1:] == own[:-1])
                pairs = own[:-1] * np.uint64(3) + own[1:]
                out[i, 16] = len(np.unique(pairs)) / len(pairs)
    return out


@dataclass
class FlatTrees:
    """All trees as arrays. A node splits on ``feature`` at ``limit``; its children
    are ``child`` (value at most the limit) and ``child + 1``. Leaves have
    ``child`` equal to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                right = x[rows, self.feature[node]] > self.limit[node]
                inner = self.child[node] != node
                node = np.where(inner, self.child[node] + right, node)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
                rate: float = 0.15, least: int = 20, ridge: float = 1.0) -> FlatTrees:
    """Boost ``trees`` trees on the logistic loss from histograms of ``bins`` bins."""
    share = np.clip(y.mean() if len(y) else 1.0, 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots = []
    if len(np.unique(y)) < 2:
        empty = np.zeros(0, np.int64)
        return FlatTrees(empty, empty, np.zeros(0), empty, np.zeros(0), 0, base)
    width = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1)
    slot = binned + np.arange(width) * bins
    margin = np.full(len(y), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), 0.0])
        node = np.full(len(y), roots[-1])
        level = [roots[-1]]
        for step in range(depth + 1):
            local = np.searchsorted(level, node) if level else node
            active = np.isin(node, level)
            below = []
            cells = (local[active, None] * (width * bins) + slot[active]).ravel()
            shape = (len(level), width, bins)
            size = len(level) * width * bins
            g = np.bincount(cells, np.repeat(grad[active], width), size).reshape(shape)
            h = np.bincount(cells, np.repeat(hess[active], width), size).reshape(shape)
            c = np.bincount(cells, minlength=size).reshape(shape)
            for k, at in enumerate(level):
                sum_g, sum_h = g[k, 0].sum(), h[k, 0].sum()
                nodes[at][3] = -rate * sum_g / (sum_h + ridge)
                if step == depth:
                    continue
                left_g, left_h, left_c = (np.cumsum(a[k], 1) for a in (g, h, c))
                gain = (left_g ** 2 / (left_h + ridge)
                        + (sum_g - left_g) ** 2 / (sum_h - left_h + ridge)
                        - sum_g ** 2 / (sum_h + ridge))
                rows = c[k, 0].sum()
                gain[(left_c < least) | (rows - left_c < least)] = -1
                f, b = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[f, b] <= 1e-6:
                    continue
                own = len(nodes)
                nodes[at][:3] = [f, cuts[f][b], own]
                nodes += [[0, 0.0, own, 0.0], [0, 0.0, own + 1, 0.0]]
                below += [own, own + 1]
                mine = node == at
                node[mine] = own + (binned[mine, f] > b)
            if not below:
                break
            level = below
        margin += np.array([n[3] for n in nodes])[node]
    flat = np.array(nodes)
    return FlatTrees(np.array(roots), flat[:, 0].astype(np.int64), flat[:, 1],
                     flat[:, 2].astype(np.int64), flat[:, 3], depth, base)


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """Statistics and label (0 or 1) of at most ``rows`` labelled documents."""
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                   .groupBy("doc_id").agg(F.min("quality").alias("quality"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` rows of two numbers, so every task can hold them.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def kernel(block: TextBlock) -> list[pa.Array]:
        return [pa.array(list(text_statistics(block)), pa.list_(pa.float32()))]

    return map_texts(chosen, kernel, "doc_id long, quality int, statistics array<float>",
                     keep=("doc_id", "quality"))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FlatTrees:
    """Train on labelled documents; repeated documents count once per row."""
    got = labelled_statistics(docs, labels, rows).orderBy("doc_id", "statistics").limit(4 * rows)
    table = got.toArrow()
    y = table["quality"].to_numpy().astype(float)
    flat = table["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return train_trees(flat.reshape(len(y), len(FEATURES)), y)


def score_documents(docs: DataFrame, model: FlatTrees,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score`` (0 to 1, higher means better) of every row, with its columns ``keep``."""
    fields = docs.select(*keep).withColumn("score", F.lit(0.0)).schema
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(block: TextBlock) -> list[pa.Array]:
        return [pa.array(sent.value.score(text_statistics(block)))]

    return map_texts(docs, kernel, fields, keep=keep)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the held-out fold 0."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(fold_of() != 0).select("doc_id", F.col("quality").cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by trees learned from the labels outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir))
    scored = score_documents(docs, model)
    return scored.select("doc_id", (fold_of() == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
