"""Language-model scores from a class-based bigram model.

Every word has one class. The probability of a text is the product, over its
tokens, of the probability of the token's class after the class before and of
the word within its class. The exchange algorithm finds the classes of the
``EXCHANGED`` most frequent words: each in turn moves to the class that raises
the likelihood of the corpus most. Spark counts, over all training texts, which
classes stand next to each word; after a pass over the words it counts anew. Every
other word of the training texts then takes the learned class that fits its places
best. Words that the training texts lack take the class that most words of their
length seen once have. Moves between classes are smoothed with class frequencies,
words with half a count.

The driver and the tasks hold the ``FREQUENT`` most frequent words at most. The
classes and counts of rarer words stay in a table, which their occurrences are
joined with.

Tokens are a text's words, with A-Z as a-z, and one end token. Null and empty
texts are the end token alone. Repeated rows count as often as they occur. With
no training texts all words are unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import fold_of, read_documents
from linepack.llm.textblocks import TextBlock, text_blocks
from linepack.session import stored

EXCHANGED, FREQUENT = 4096, 200_000
CLASSES, LENGTHS, PASSES = 32, 16, 2
# Weight, in counts, of a class's overall frequency in its probability after another class.
SMOOTHING = 20.0


@dataclass
class ClassModel:
    """Classes while the exchange runs: 0 to ``CLASSES - 1`` are learned, then come those
    by length, for words that have no learned class yet, then the end."""

    words: np.ndarray                      # hashes of the exchanged words, sorted
    word_class: np.ndarray                 # their classes

    end = CLASSES + LENGTHS


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` in the sorted ``known``; -1 for others."""
    if not len(known):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place, -1)


def _classes(block: TextBlock, model: ClassModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and exchanged word (or -1) of every token, ends included; and the ends' places."""
    starts, stops = block.word_spans
    word = _find(model.words, block.word_hashes)
    by_length = CLASSES + np.minimum(stops - starts, LENGTHS) - 1
    known = model.word_class[word] if len(model.words) else by_length
    after = block.word_bounds[1:]
    classes = np.insert(np.where(word >= 0, known, by_length), after, model.end)
    return classes, np.insert(word, after, -1), after + np.arange(len(after))


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash``, ``size`` (bytes, up to ``LENGTHS``) and ``n`` of every word of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(b.word_hashes, b.word_spans[1] - b.word_spans[0])
                     for _, b in text_blocks(batch.column(0))]
            if parts:
                hashes, first, n = np.unique(np.concatenate([p[0] for p in parts]),
                                             return_index=True, return_counts=True)
                size = np.minimum(np.concatenate([p[1] for p in parts])[first], LENGTHS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(size, pa.int32()), pa.array(n)],
                    names=["hash", "size", "n"])

    counted = texts.select("text").mapInArrow(run, "hash long, size int, n long")
    return counted.groupBy("hash").agg(F.first("size").alias("size"), F.sum("n").alias("n"))


def neighbour_counts(texts: DataFrame, model: ClassModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each class comes before and after each exchanged word, and after each
    class. The number of classes and exchanged words bounds what the driver gets."""
    kinds, words = model.end + 1, len(model.words)
    size = kinds * (2 * words + kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                now, word, _ = _classes(block, model)
                before = np.concatenate([[model.end], now[:-1]])
                after = np.concatenate([now[1:], [model.end]])
                mine = word >= 0
                cells = [word[mine] * kinds + before[mine],
                         (words + word[mine]) * kinds + after[mine],
                         (2 * words + before) * kinds + now]
                total += np.bincount(np.concatenate(cells), minlength=size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    sums = texts.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    total = total.reshape(-1, kinds)
    return total[:words], total[words:2 * words], total[2 * words:]


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(word_class: np.ndarray, before: np.ndarray, after: np.ndarray,
             pairs: np.ndarray) -> np.ndarray:
    """Move each word, the most frequent first, to the class that raises the likelihood most."""
    word_class, pairs = word_class.copy(), pairs.copy()
    learned = slice(0, CLASSES)
    for w in np.argsort(-before.sum(1), kind="stable"):
        old = word_class[w]
        pairs[old] = np.maximum(pairs[old] - after[w], 0)
        pairs[:, old] = np.maximum(pairs[:, old] - before[w], 0)
        rows, columns = pairs[learned], pairs[:, learned].T
        gain = ((_xlogx(rows + after[w]) - _xlogx(rows)).sum(1)
                + (_xlogx(columns + before[w]) - _xlogx(columns)).sum(1))
        for held, more in ((rows.sum(1), after[w].sum()), (columns.sum(1), before[w].sum())):
            gain -= _xlogx(held + more) - _xlogx(held)
        new = int(np.argmax(gain))
        pairs[new] += after[w]
        pairs[:, new] += before[w]
        word_class[w] = new
    return word_class


def class_words(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """The stored :func:`word_counts` of ``texts`` with the learned ``class`` of every word."""
    top = counts.orderBy(F.desc("n"), "hash").limit(EXCHANGED).toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    lead = np.argsort(hashes)
    model = ClassModel(hashes[lead], lead % CLASSES)
    for _ in range(PASSES):
        before, after, pairs = neighbour_counts(texts, model)
        model.word_class = exchange(model.word_class, before, after, pairs)
    pairs = neighbour_counts(texts, model)[2]
    lead_classes = texts.sparkSession.createDataFrame(
        list(zip(model.words.view(np.int64).tolist(), model.word_class.tolist())), "hash long, class int")
    return counts.join(lead_classes.unionAll(_best_classes(texts, model, pairs)), "hash")


def _best_classes(texts: DataFrame, model: ClassModel, pairs: np.ndarray) -> DataFrame:
    """``hash`` and ``class`` of the words that are not exchanged: of the learned classes,
    the one that makes the word's places between its neighbours' classes likeliest."""
    kinds = model.end + 1
    overall = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * kinds)
    to = np.log((pairs + SMOOTHING * overall) / (pairs.sum(1, keepdims=True) + SMOOTHING))
    # Of a class after one neighbour and before the other, less the word's share in the class.
    fit = (to[:, None, :CLASSES] + to[:CLASSES].T[None] - np.log(pairs.sum(0)[:CLASSES] + 1)).reshape(-1, CLASSES)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                now, word, ends = _classes(block, model)
                cell = np.concatenate([[model.end], now[:-1]]) * kinds + np.concatenate([now[1:], [model.end]])
                cell, rest = np.delete(cell, ends), np.delete(word, ends) < 0
                hashes, cell = block.word_hashes[rest], cell[rest]
                order = np.lexsort((cell, hashes))
                hashes, cell = hashes[order], cell[order]
                first = np.flatnonzero(np.concatenate([
                    [True] * (len(cell) > 0), (hashes[1:] != hashes[:-1]) | (cell[1:] != cell[:-1])]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(cell[first], pa.int32()),
                     pa.array(np.diff(first, append=len(cell)), pa.int64())], names=["hash", "cell", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = batch.column(1).flatten()
                sizes = batch.column(1).value_lengths().to_numpy()
                gain = fit[cells.field("cell").to_numpy()] * cells.field("n").to_numpy()[:, None]
                best = np.add.reduceat(gain, np.cumsum(sizes) - sizes).argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32())],
                                                 names=["hash", "class"])

    # Dealt by word first, so that both groupings find a word's rows together.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.select("text").mapInArrow(places, "hash long, cell int, n long").repartition(tasks, "hash")
                 .groupBy("hash", "cell").agg(F.sum("n").alias("n"))
                 .groupBy("hash").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
                 .mapInArrow(choose, "hash long, class int"))


@dataclass
class KnownWords:
    """Classes and counts of words by their sorted hashes."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: pa.Array, classes: pa.Array, counts: pa.Array) -> KnownWords:
        hashes, first = np.unique(hashes.to_numpy().view(np.uint64), return_index=True)
        return cls(hashes, classes.to_numpy()[first], counts.to_numpy()[first])


def _map_classed(docs: DataFrame, words: DataFrame, frequent: Broadcast, unseen: np.ndarray,
                 kernel: Callable[[pa.Array, TextBlock, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
                 schema: str) -> DataFrame:
    """Apply ``kernel`` to blocks of ``docs``: ids, texts, the class of every token, the
    places of the ends, and the count of every word. Rarer words than the ``frequent``
    ones come with their row from ``words``; unknown ones have a class by length."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                places = np.flatnonzero(_find(frequent.value.hashes, block.word_hashes) < 0)
                rows = np.searchsorted(block.word_bounds, places, "right") - 1 + first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(block.word_hashes[places].view(np.int64))],
                    names=["row", "hash"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                brought = batch.column(2).slice(first, block.size).flatten()
                starts, stops = block.word_spans
                classes = unseen[np.minimum(stops - starts, LENGTHS) - 1]
                counts = np.zeros(len(starts), np.int64)
                for known in (frequent.value, KnownWords.of(*(brought.field(c) for c in ("hash", "class", "n")))):
                    place = _find(known.hashes, block.word_hashes)
                    held = place >= 0
                    classes[held], counts[held] = known.classes[place[held]], known.counts[place[held]]
                after = block.word_bounds[1:]
                yield kernel(batch.column(0).slice(first, block.size), block,
                             np.insert(classes, after, CLASSES), after + np.arange(len(after)), counts)

    brought = (texts.select("row", "text").mapInArrow(rare, "row long, hash long")
                    .join(words.select("hash", "class", "n"), "hash")
                    .groupBy("row").agg(F.collect_set(F.struct("hash", "class", "n")).alias("own")))
    return texts.join(brought, "row", "left").select("doc_id", "text", "own").mapInArrow(run, schema)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all rows of ``docs`` by a model of the rows of ``training``."""
    words = stored(class_words(training, stored(word_counts(training))))
    top = words.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow().combine_chunks()
    frequent = docs.sparkSession.sparkContext.broadcast(
        KnownWords.of(*(top[c].combine_chunks() for c in ("hash", "class", "n"))))
    # Classes of the words seen once tell most about those never seen.
    different, once = np.zeros(CLASSES + 1), np.zeros((LENGTHS, CLASSES))
    for r in words.groupBy("size", "class").agg(F.count(F.lit(1)).alias("all"),
                                                F.count_if(F.col("n") == 1).alias("once")).collect():
        different[r["class"]] += r["all"]
        once[r["size"] - 1, r["class"]] = r["once"]
    unseen = once.argmax(1)
    kinds = CLASSES + 1

    def count_pairs(_, block, classes, ends, counts):
        cells = np.bincount(np.concatenate([[CLASSES], classes[:-1]]) * kinds + classes, minlength=kinds * kinds)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(kinds * kinds)), pa.array(cells)], names=["cell", "n"])

    pairs = np.zeros(kinds * kinds)
    for r in _map_classed(training, words, frequent, unseen, count_pairs, "cell long, n long").groupBy(
            "cell").agg(F.sum("n").alias("n")).collect():
        pairs[r["cell"]] = r["n"]
    pairs = pairs.reshape(kinds, kinds)
    held = pairs.sum(0)
    overall = (held + 0.5) / (held.sum() + 0.5 * kinds)
    move = np.log10((pairs + SMOOTHING * overall) / (pairs.sum(1, keepdims=True) + SMOOTHING))
    within = np.log10(held + 0.5 * (different + 1))
    within[CLASSES] = 0                      # the end is all of its class
    texts, tokens = int(held[CLASSES]), int(held.sum())
    spread = np.log10(tokens + 0.5 * (different.sum() + (texts > 0) + 1))

    def score(ids, block, classes, ends, counts):
        logs = move[np.concatenate([[CLASSES], classes[:-1]]), classes] - within[classes]
        moves = np.add.reduceat(logs, np.concatenate([[0], ends[:-1] + 1]))
        shares = np.concatenate([[0], np.cumsum(np.log10(counts + 0.5))])[block.word_bounds]
        known = np.concatenate([[0], np.cumsum(counts > 0)])[block.word_bounds]
        n = np.diff(block.word_bounds) + 1
        shares = np.diff(shares)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n), pa.array(np.diff(known) + int(texts > 0)), pa.array(np.full(len(n), tokens)),
             pa.array(shares + np.log10(texts + 0.5) - n * spread), pa.array(shares + moves)],
            names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _map_classed(docs, words, frequent, unseen, score,
                        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of those outside fold 1."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_texts(docs, docs.filter(F.coalesce(fold_of() != 1, F.lit(True))))
    return scored.select("doc_id", F.coalesce(fold_of() == 1, F.lit(False)).alias("held_out"),
                         *scored.columns[1:])
