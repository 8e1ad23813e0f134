"""Sharding, spelling variants and the tree of conversation beginnings against plain Python
versions, on small made-up rows with nulls, empty texts, repeats and ties."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from linepack.llm import prefix_tree, shards, spelling


# ---------------------------------------------------------------- shards


def test_another_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select(*[shards.shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 23, 24, 25, 300)])
    rows = keys.collect()
    assert {r.s1 for r in rows} == {0} and {r.s24 for r in rows} == set(range(24))
    assert all(r.s24 == r.s23 or r.s24 == 23 for r in rows)
    assert all(r.s25 == r.s24 or r.s25 == 24 for r in rows)
    moved = sum(r.s25 != r.s24 for r in rows)
    assert 100 < moved < 230  # a 25th of all, give or take
    assert max(collections.Counter(r.s24 for r in rows).values()) < 230
    assert len({r.s300 for r in rows}) > 290


def test_slots_are_gapless_with_one_large_shard_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_WINDOW", 10)
    rows = spark.range(0, 300, 1, 3).select(
        F.when(F.col("id") % 3 > 0, F.lit(None)).otherwise(F.col("id")).alias("doc_id"))
    placed = shards.with_slots(rows.withColumn("shard", shards.shard_of(F.col("doc_id"), 4))).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 300 and max(map(len, slots.values())) >= 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.with_slots(rows.withColumn("shard", F.lit(0)).limit(0)).count() == 0


def test_shards_are_written_to_their_own_folders(spark, tmp_path):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "t" * i, i) for i in range(50)],
                                 "doc_id long, text string, size int")
    back = shards.write_shards(docs, str(tmp_path / "out"), 3)
    assert sorted(back.drop("shard").collect()) == sorted(docs.collect())
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}
    assert back.filter(F.col("shard") != shards.shard_of(F.col("doc_id"), 3)).count() == 0


# ---------------------------------------------------------------- spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abcé") for _ in range(rnd.randint(6, 9))) for _ in range(400)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "banana", "bananas", "banane", "bananà", "xbanana"}
    for w in list(words)[:150]:  # and some of their neighbours
        i = rnd.randrange(len(w))
        words |= {w[:i] + rnd.choice("abc") + w[i:], w[:i] + rnd.choice("abc") + w[i + 1:]}
    counts = {w: rnd.choice([1, 4, 5, 5, 6, 25, 30, 130, 130, 700, 4000]) for w in sorted(words)}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}

    def form(w):
        others = [v for v in kept if near(v, w)]
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        return len(others), best if best and kept[best] >= 5 * kept[w] else None

    forms = {w: form(w) for w in kept}
    want = set()
    for w, (n_near, to) in forms.items():
        root = w
        while forms[root][1]:
            root = forms[root][1]
        want.add((w, to, root, kept[w], n_near, kept.get(to)))
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == want
    assert any(to and forms[to][1] for _, to in forms.values())  # some chains have two links


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 3)
    texts = [None, "", "Élan HOUSES houses-Houses2houses", "x" * 200_000, "Straße ÉCLAIR éclair ÉClair", "houses " * 5000]
    counted = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {r.word: r.n for r in counted.collect()} == {
        "houses": 5004, "x" * 200_000: 1, "straße": 1, "Éclair": 2, "éclair": 1}


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


# ---------------------------------------------------------------- conversation beginnings


def tree_of(sequences):
    """All nodes by plain prefixes of ``{conv_id: [(role, text), ...]}``."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c in sorted(sequences):
        for d in range(len(sequences[c]) + 1):
            members[tuple(sequences[c][:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    below, nodes = {}, set()
    for p in sorted(members, key=len, reverse=True):
        leaves = sum(below[k][0] for k in children[p]) or 1
        saved = sum(below[k][1] for k in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        below[p] = leaves, saved
        ends = ",".join(str(c) for c in members[p] if len(sequences[c]) == len(p))
        nodes.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
                   leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def rows_of(sequences):
    return [(c, t, role, text, "x") for c, turns in sequences.items() for t, (role, text) in enumerate(turns)]


TURNS = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("stretch", [4, 50_000])
def test_tree_matches_plain_prefixes(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_tree, "STRETCH", stretch)
    rnd = random.Random(stretch)
    # Made-up turns. A third of the conversations are the same, some go on for long.
    sequences = {c: [("user", "é"), ("bot", "b")] if c % 3 == 0 else
                 [(rnd.choice(["user", "bot"]), rnd.choice(["", "a", "bb"])) for _ in range(rnd.randint(1, 6))]
                 for c in range(90)}
    sequences |= {200 + i: [("user", "a")] * i for i in range(1, 40, 4)}
    turnless = spark.createDataFrame([(7000,), (7001,), (None,), (3,)], "conv_id long")
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows_of(sequences), TURNS).repartition(5), turnless)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                           "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in got.collect()]
    want = tree_of(sequences | {7000: [], 7001: []})
    assert len(rows) == len(want) and set(rows) == want


def test_turns_go_by_number_and_nulls_are_empty(spark):
    rows = [(1, 2, "user", "b", None), (1, None, None, "a", None), (1, 10, "bot", None, None),
            (2, 1, "", "a", None), (2, 3, "user", "b", None), (None, 1, "user", "lost", None)]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS))
    same = [("", "a"), ("user", "b")]
    assert {tuple(r) for r in got.collect()} == tree_of({1: [*same, ("bot", "")], 2: same})


def test_no_conversations_no_nodes(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
