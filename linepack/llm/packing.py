"""Packing tokenised documents into fixed-length training sequences.

Texts become token ids and an end id. Only a document longer than a sequence is
cut. Pieces are placed by bounded-space online best-fit: a fixed number of
sequences is open at a time, found through a bitset with one bit per amount of
free space; a piece goes to the open sequence that it fills best, and when one
more sequence is needed than may be open, the fullest one closes.

Pieces are dealt to shards of about a thousand sequences by a hash; each shard
is packed in one pass, longest pieces first, in bounded memory. Placement
depends only on the pieces, so a task that runs again gives the same sequences.
Null and empty texts are a piece holding only the end id. Repeated rows are
packed each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepack.llm.storage import read_documents
from linepack.session import stored

SEQUENCE = 4096
END_ID = 1
OPEN_SEQUENCES = 1024
TOKENIZER_FILE = "word_bpe_49k.json"
# Sequences' worth of tokens in a shard. With about as many as may be open, the long
# pieces, which come first, are still open when the short ones that fill them arrive.
SHARD_SEQUENCES = 1000
# Encoded words that a Python worker remembers before it starts anew.
WORDS_KEPT = 400_000

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")

# Between a letter or digit and other ASCII marks the tokenizer always splits. In UTF-8, the letters
# from U+00C0 to U+00FF are two bytes.
_ACCENTED, _MARK = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]", rb"[!-&(-/:-@\[-`{-~]"
_PARTS = re.compile(b"(?:(?<=[a-z0-9])|(?<=%b))(?=%b)|(?<=%b)(?=[a-z0-9]|%b)" % (_ACCENTED, _MARK, _MARK, _ACCENTED))
_LETTERS = re.compile(b"(?:[a-z]|%b)+" % _ACCENTED)


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers, by a tokenizer
    that treats words between white space on their own and ignores case."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words_kept = words_kept
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    def _encode(self, parts: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in parts],
                                                   add_special_tokens=False)
        self.words.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(parts, encoded))

    def _encode_letters(self, parts: list[bytes]) -> None:
        """Encode parts of letters only, as one text: each ends with the next token that ends a word."""
        line, = self.tokenizer.encode_batch_fast([b" ".join(parts).decode()], add_special_tokens=False)
        ids = np.array(line.ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(parts):  # The tokenizer marks no ends of words, or not all.
            return self._encode(parts)
        raw, ends = ids.tobytes(), ends.tolist()
        self.words.update(zip(parts, [raw[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, words: set[bytes]) -> None:
        letters = set(filter(_LETTERS.fullmatch, words))
        split = {w: [w] if b"<|" in w else _PARTS.split(w) for w in words - letters}
        others = {p for parts in split.values() for p in parts if p not in self.words}
        letters.update(filter(_LETTERS.fullmatch, others))
        if letters:
            self._encode_letters(list(letters))
        self._encode(list(others - letters))
        self.words.update((w, b"".join([self.words[p] for p in parts]))
                          for w, parts in split.items() if len(parts) > 1)

    def __call__(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" in data:  # the tokenizer knows its special tokens in their own case only
            words = [w if b"<|" in w else w.lower() for w in data.split()]
        else:
            words = data.lower().split()
        if len(self.words) > self.words_kept:
            self.words = {}
        found = list(map(self.words.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.words.get, words)
        return b"".join(found)


_ENCODERS: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of each document, with a CRC-32 of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        encode = _ENCODERS[tokenizer]
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class OpenSequences:
    """Best-fit placement with a bounded number of open sequences."""

    def __init__(self, length: int = SEQUENCE, most: int = OPEN_SEQUENCES):
        self.length, self.most = length, most
        self.free = 0                                  # bit f: some open sequence has f free places
        self.open: dict[int, list[int]] = {}           # free places: numbers of sequences
        self.count = self.next = 0

    def _take(self, space: int) -> int:
        numbers = self.open[space]
        number = numbers.pop()
        if not numbers:
            del self.open[space]
            self.free ^= 1 << space
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            number, space = self.next, self.length
            self.next += 1
        rest = space - size
        if rest:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.open.setdefault(rest, []).append(number)
            self.free |= 1 << rest
            self.count += 1
        return number, self.length - space


def pack(pieces: DataFrame, shards: int, length: int = SEQUENCE,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens."""
    fields = pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                                 "offset": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequences = None, None
        for batch in batches:
            placed = []
            for shard, size in zip(batch.column(batch.num_columns - 1).to_pylist(),
                                   batch.column("length").to_pylist()):
                if shard != current:
                    current, sequences = shard, OpenSequences(length, most_open)
                number, offset = sequences.place(size)
                placed.append(((shard << 40) + number, offset))
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                names=fields.names)

    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))
    return (pieces.withColumn("_shard", shard).repartition("_shard")
                  .sortWithinPartitions("_shard", F.desc("length"), "doc_id", "piece", "ids_crc32")
                  .mapInArrow(run, fields))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack every row of ``docs`` (``doc_id``, ``text``)."""
    pieces = stored(token_pieces(docs, tokenizer, length))
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    return pack(pieces, max(1, round(tokens / (length * SHARD_SEQUENCES))), length)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir), default_tokenizer())
