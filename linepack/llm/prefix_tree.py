"""The tree of all turn sequences with which conversations begin.

Sorted by their turns, conversations with the same beginning are neighbours. How many
turns two neighbours share (their LCP) is an edge between them; joining neighbours along
these edges, deepest first, with union-find, gives the tree: all that is joined at one
depth is one branching node there.

Each task does this for a stretch of the sorted conversations. Nodes that may go on in a
neighbouring stretch stay open: what is known of them is put down as one *piece* for each
depth at which something joins the stretch's first or last conversation. These few pieces
are in order too, so the same work on them joins the stretches, in as many passes as it
takes. Everything carried upwards is a sum, a count or a minimum, so the size of a group
of conversations with the same beginning doesn't matter.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepack.session import stored

# A turn is known by this many bytes, the MD5 digest of role and text.
DIGEST = 16
# Conversations or pieces that are joined at once in a task, and bytes of their digests.
STRETCH = 50_000
STRETCH_BYTES = 1 << 24

PIECE = {"depth": "long", "n": "long", "low": "long", "total": "long", "distinct": "long", "leaves": "long",
         "children": "long", "digests": "binary", "sizes": "array<long>"}
PLACED = {"stretch": "long", "place": "long"} | PIECE
NODE = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
        "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "id": "binary", "parent": "binary"}
ENDS = {"id": "binary", "stretch": "long", "conv_ids": "string"}
ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
KINDS = {"node": NODE, "piece": PLACED, "ends": ENDS}
DDL = ", ".join(f"{kind} struct<{', '.join(f'{c}: {t}' for c, t in fields.items())}>"
                for kind, fields in KINDS.items())
NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()


class Piece:
    """What is known of a node at ``depth``, from some of the conversations that begin with it.

    ``total`` is the size of all turns of these conversations; ``distinct``, that of
    distinct sequences below the node (each by its last turn); ``leaves`` are counted
    below the node too. ``below`` holds finished children until the node is known in full.
    """

    __slots__ = (*PIECE, "ends", "below")

    def __init__(self, depth, n, low, total, distinct, leaves, children, digests, sizes, ends=()):
        self.depth, self.n, self.low, self.total, self.distinct = depth, n, low, total, distinct
        self.leaves, self.children, self.digests, self.sizes = leaves, children, digests, sizes
        self.ends, self.below = list(ends), []

    def id_at(self, depth: int) -> bytes:
        return hashlib.md5(self.digests[:DIGEST * depth]).digest()

    def take(self, other: Piece) -> None:
        """Add another piece of the same node, or a child with all that is below it."""
        self.n += other.n
        self.low = min(self.low, other.low)
        self.total += other.total
        self.distinct += other.distinct
        if other.depth == self.depth:
            self.leaves += other.leaves
            self.children += other.children
            self.ends += other.ends
            self.below += other.below
        else:
            self.distinct += sum(other.sizes[self.depth:other.depth])
            self.leaves += other.leaves if other.children else 1
            self.children += 1
            self.below.append(other)

    def raised(self, depth: int) -> Piece:
        """The piece itself, or that of its ancestor at ``depth``."""
        if self.depth == depth:
            return self
        above = Piece(depth, 0, self.low, 0, 0, 0, 0, self.digests, self.sizes)
        above.take(self)
        return above


def shared_turns(a: Piece, b: Piece) -> int:
    """With how many equal turns the two begin."""
    low, high = 0, min(a.depth, b.depth)
    while low < high:
        middle = (low + high + 1) // 2
        part = slice(DIGEST * low, DIGEST * middle)
        low, high = (middle, high) if a.digests[part] == b.digests[part] else (low, middle - 1)
    return low


class Stretch:
    """Joins one stretch of pieces and collects the rows that follow from it."""

    def __init__(self, pieces: list[Piece], number: int, first_pass: bool):
        self.pieces, self.number, self.first_pass = pieces, number, first_pass
        self.shared = [0] + [shared_turns(a, b) for a, b in zip(pieces, pieces[1:])]
        self.rows = []

    def put_children(self, parent: Piece, whole: bool) -> None:
        """Rows for all nodes below ``parent``.

        If not all of the parent is known, its children's rows get its smallest conversation later, by id.
        """
        waiting = [(parent, whole)]
        while waiting:
            piece, known = waiting.pop()
            for child in piece.below:
                self.put(child, piece.depth + 1, piece.low if known else None,
                         None if known else piece.id_at(piece.depth))
                waiting.append((child, True))
            piece.below = []

    def put(self, piece: Piece, top: int, parent_low: int | None, parent: bytes | None) -> None:
        """Rows for the node of ``piece`` and for those above it up to depth ``top``."""
        before = [0, *accumulate(piece.sizes[:piece.depth])]
        for depth in range(top, piece.depth + 1):
            own, above = depth == piece.depth, before[max(depth - 1, 0)]
            ends = hashlib.sha256(",".join(map(str, piece.ends)).encode()).hexdigest() if own else NO_CONVERSATIONS
            self.rows.append({"node": {
                "conv_id": piece.low, "depth": depth,
                "parent_conv_id": parent_low if depth == top else piece.low, "n_convs": piece.n,
                "n_children": piece.children if own else 1, "n_leaves": piece.leaves if piece.children else 1,
                "saved_tokens": (piece.total - piece.n * above) - (piece.distinct + before[-1] - above),
                "ends_sha256": ends, "id": None if self.first_pass else piece.id_at(depth),
                "parent": parent if depth == top else None}})

    def join(self, start: int, end: int, depth: int) -> Piece:
        """One piece at ``depth`` from pieces ``start`` to ``end`` (exclusive), which all share it."""
        root = list(range(start, end))

        def find(i: int) -> int:
            while root[i - start] != i:
                root[i - start] = root[root[i - start] - start]
                i = root[i - start]
            return i

        for i in sorted(range(start + 1, end), key=lambda i: -self.shared[i]):
            left, right = find(i - 1), find(i)
            joined = self.pieces[left].raised(self.shared[i])
            joined.take(self.pieces[right])
            self.pieces[left] = joined
            root[right - start] = left
        return self.pieces[start].raised(depth)

    def finish(self) -> None:
        """Join everything, as there is nothing beside this stretch."""
        if self.pieces:
            whole = self.join(0, len(self.pieces), 0)
            self.put(whole, 0, None, None)
            self.put_children(whole, True)

    def contract(self) -> None:
        """Join what can't go on in another stretch, and put down the rest as pieces."""
        cuts, n = {}, len(self.pieces)
        for places, first in ((range(1, n), self.pieces[0]), (range(n - 1, 0, -1), self.pieces[-1])):
            lowest = first.depth
            for i in places:
                if self.shared[i] < lowest:
                    lowest = cuts[i] = self.shared[i]
        borders = [0, *sorted(cuts), n]
        for place, (start, end) in enumerate(zip(borders, borders[1:])):
            depth = max(cuts.get(start, 0), cuts.get(end, 0))
            if start == 0:
                depth = self.pieces[0].depth
            elif end == n:
                depth = self.pieces[-1].depth
            piece = self.join(start, end, depth)
            self.put_children(piece, False)
            if piece.ends:
                self.rows.append({"ends": {"id": piece.id_at(depth), "stretch": self.number,
                                           "conv_ids": ",".join(map(str, piece.ends))}})
            known = {c: getattr(piece, c) for c in PIECE}
            known |= {"digests": piece.digests[:DIGEST * depth], "sizes": piece.sizes[:depth]}
            self.rows.append({"piece": {"stretch": self.number, "place": place} | known})


def _join_neighbours(ordered: DataFrame, first_pass: bool = False, last_pass: bool = False) -> DataFrame:
    """Nodes, pieces and ends from pieces in order, written once."""
    schema = pa.schema([(kind, pa.struct([(c, ARROW[t]) for c, t in fields.items()]))
                        for kind, fields in KINDS.items()])

    def stretches(batches):
        pieces, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                pieces.append(Piece(**row, ends=[row["low"]] if first_pass else ()))
                size += len(row["digests"])
                if not last_pass and (len(pieces) >= STRETCH or size >= STRETCH_BYTES):
                    yield pieces
                    pieces, size = [], 0
        if pieces:
            yield pieces

    def run(batches):
        for i, pieces in enumerate(stretches(batches)):
            stretch = Stretch(pieces, (TaskContext.get().partitionId() << 32) + i, first_pass)
            if last_pass:
                stretch.finish()
            else:
                stretch.contract()
            for start in range(0, len(stretch.rows), STRETCH):
                yield pa.RecordBatch.from_pylist(stretch.rows[start:start + STRETCH], schema)

    return stored(ordered.select(*PIECE).mapInArrow(run, DDL))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``id, ends_sha256`` for nodes whose own conversations lie in several stretches.

    Their numbers pass through one hash in order, but are never held together.
    """

    def run(batches):
        node, state = None, None
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if id_ != node:
                    if state:
                        yield pa.RecordBatch.from_pylist([{"id": node, "ends_sha256": state.hexdigest()}])
                    node, state = id_, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_buffer())
        if state:
            yield pa.RecordBatch.from_pylist([{"id": node, "ends_sha256": state.hexdigest()}])

    ordered = ends.repartition("id").sortWithinPartitions("id", "stretch").select("id", "conv_ids")
    return ordered.mapInArrow(run, "id binary, ends_sha256 string")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation, with digests and sizes of its turns in order.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by number, null first, then by
    role and digest; a null role or text counts as empty. ``conversations`` (``conv_id``)
    may name further conversations, without turns. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    size = F.octet_length(text).cast("bigint")
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("low"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), size.alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint").alias("low"), F.lit(None).alias("turn")))
    rows = rows.groupBy("low").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    sizes = F.col("turns.size")
    none = F.lit(0).cast("bigint")
    return rows.select(
        F.size("turns").cast("bigint").alias("depth"), F.lit(1).cast("bigint").alias("n"), "low",
        F.aggregate(sizes, none, lambda a, b: a + b).alias("total"), none.alias("distinct"), none.alias("leaves"),
        none.alias("children"),
        F.unhex(F.array_join(F.transform("turns.digest", F.hex), "")).alias("digests"), sizes.alias("sizes"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns with which conversations begin.

    The input is that of :func:`turn_sequences`. ``conv_id`` is the smallest conversation that
    begins so, ``n_convs`` their number and ``parent_conv_id`` the smallest one that begins
    with the sequence less its last turn (null for the empty sequence, at depth 0).
    ``saved_tokens`` is what a cache of the node and all below it saves, in bytes: each
    sequence's last turn, times the conversations after the first that begin with it.
    ``ends_sha256`` tells which conversations are over there. No conversations, no rows.
    """
    sequences = stored(turn_sequences(turns, conversations))
    level = _join_neighbours(sequences.repartitionByRange("digests", "low").sortWithinPartitions("digests", "low"),
                             first_pass=True)
    inner, ends = level.filter("node IS NOT NULL").select("node.*"), level.filter("ends IS NOT NULL").select("ends.*")
    outer, before = [], None
    while True:
        pieces = level.filter("piece IS NOT NULL").select("piece.*")
        n = pieces.count()
        # A pass that hardly gets on is the last one too: all is on one long path then.
        last = n <= STRETCH or (before is not None and n > before / 2)
        parts = 1 if last else n // STRETCH + 1
        ordered = pieces.repartitionByRange(parts, "stretch", "place").sortWithinPartitions("stretch", "place")
        level = _join_neighbours(ordered, last_pass=last)
        outer.append(level.filter("node IS NOT NULL").select("node.*"))
        if last:
            break
        before = n
    upper = outer[0]
    for nodes in outer[1:]:
        upper = upper.unionByName(nodes)
    own = _hashed_ends(ends).withColumnRenamed("ends_sha256", "_ends")
    upper = stored(upper.join(own, "id", "left").withColumn("ends_sha256", F.coalesce("_ends", "ends_sha256"))
                   .drop("_ends"))
    nodes = inner.unionByName(upper)
    known = upper.select(F.col("id").alias("parent"), F.col("conv_id").alias("_low"))
    hanging = (nodes.filter("parent IS NOT NULL").join(known, "parent", "left")
               .withColumn("parent_conv_id", F.col("_low")))
    columns = [c for c in NODE if c not in ("id", "parent")]
    return nodes.filter("parent IS NULL").select(columns).unionByName(hanging.select(columns))
