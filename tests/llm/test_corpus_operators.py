"""The text-corpus operators against plain Python versions, exact round trips and
held-out accuracy, on small rows that hold nulls, empty texts, repeats and ties."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linepack.llm import (class_model, language_profile, near_duplicates, packing, quality_trees,
                          repeated_lines, repeated_text, secrets, vector_search)
from linepack.llm.suffixes import maximal_repeats
from linepack.llm.textblocks import text_blocks
from linepack.llm.trigrams import ANY, trigram_query

SCHEMA = "doc_id long, text string, lang string, score string, n_lines int"


def words(n, seed):
    rnd = random.Random(seed)
    return [rnd.choice("the of and river stone house tree lamp cloud road ship bird".split())
            + rnd.choice(["", "s", "ed", "ing", "."]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    long = words(300, 1)
    near = long[:150] + ["changed"] + long[151:]
    passage = " ".join(words(70, 2))
    return {1: " ".join(long), 2: " ".join(near), 3: " ".join(long), 4: None, 5: "", 6: "One two.",
            7: "One two.", 8: "start\n" + passage + "\nend", 9: "other\n" + passage + "\nÉnd 𝄞", 10: " \n\t ",
            11: "x" * 70_000, 12: "ab " * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns "score" and "n_lines" clash with names that operators add.
    rows = [(i, t, "en" if i % 2 else None, "s", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_packing_is_gapless_and_matches_the_tokenizer(docs, texts):
    path = packing.default_tokenizer()
    tokenizer, length = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(docs, path, length).collect()
    placed = collections.defaultdict(list)
    for r in rows:
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in placed.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    for i, t in texts.items():
        want = len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
        assert sum(r["length"] for r in rows if r["doc_id"] == i) == want


def test_ids_are_those_of_the_tokenizer_for_special_tokens_too():
    path = packing.default_tokenizer()
    encode, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    for text in ("One <|ENDOFTEXT|> two", "a<|endoftext|>B <|EndOfText|>", "Plain WORDS, 3x!", "<| A |>", None):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encode(text) == np.array(ids, "<u4").tobytes(), text


def test_new_words_of_letters_are_encoded_together():
    encode, texts = packing.WordEncoder(packing.default_tokenizer()), []
    tokenizer = encode.tokenizer

    class Counting:
        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return tokenizer.encode_batch_fast(batch, **options)

    encode.tokenizer = Counting()
    text = "Élan naïve ÑANDÚ, sœur×2 (été)! don't 'tis e\u0301t\u00e9 ÿ÷ß zzqxj 12ab_c"
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode(text) == np.array(ids, "<u4").tobytes()
    texts.clear()
    encode("several words that were not seen before")
    assert len(texts) == 1


def test_open_sequences_are_bounded_and_the_fullest_closes():
    open_ = packing.OpenSequences(length=10, most=2)
    assert [open_.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert open_.count == 2
    assert open_.place(3) == (0, 6)          # sequence 1, then the fullest, is closed


def test_trigram_queries_never_miss_a_match():
    assert trigram_query("[0-9a-f]{32,}") == ANY
    assert trigram_query("ab") == ANY
    assert trigram_query("(?i:SeCret|token)=") == {frozenset({"sec", "ecr", "cre", "ret", "et="}),
                                                 frozenset({"tok", "oke", "ken", "en="})}


def test_secrets_and_masking(spark):
    # Made-up credentials.
    text = 'é𝄞 token: secret: abcdefghijk API_KEY = "abcdefgh1" ' + "ab12" * 9
    rows = spark.createDataFrame([(1, text), (1, None), (None, text), (2, "")], "doc_id long, text string")
    found = {(r["doc_id"], len(r["spans"])): r["spans"] for r in secrets.secret_spans(rows).collect()}
    assert set(found) == {(1, 2), (1, 0), (None, 2), (2, 0)}
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[1, 2]]
    assert spans == [("assign", 'API_KEY = "abcdefgh1'), ("hex", "ab12" * 9)]
    masked = {r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert masked == {'é𝄞 token: secret: abcdefghijk [secret]" [secret]', None, ""}


def test_later_runs_of_lines_go(docs, texts):
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs.select("doc_id", "text")).collect()}
    changed = {i: t for i, t in got.items() if t != texts[i]}
    assert changed == {3: "", 9: "other\nÉnd 𝄞"}


def test_repeated_passages_match_brute_force(docs, texts):
    size = 40
    raw = {i: (t or "").encode() for i, t in texts.items() if i < 11}
    places = collections.defaultdict(list)
    for i, t in raw.items():
        for k in range(len(t) - size + 1):
            places[t[k:k + size]].append((i, k))
    gone = collections.defaultdict(set)
    for same in places.values():
        if len(same) > 1:
            for i, k in same:
                gone[i].update(range(k, k + size))
    for group in (1000, 0):                  # by suffix arrays, and by counted windows
        rows = repeated_text.drop_repeated_passages(docs.filter("doc_id < 11"), size, 12, group).collect()
        assert {r["doc_id"]: bytes(r["left"]) for r in rows} == {
            i: bytes(b for k, b in enumerate(t) if k not in gone[i]) for i, t in raw.items()}


def test_maximal_repeats_of_random_strings():
    rnd = random.Random(3)
    for _ in range(60):
        texts = [bytes(rnd.choice(b"ab\xff") for _ in range(rnd.randrange(12))) for _ in range(2)]
        places = collections.defaultdict(set)
        for t, x in enumerate(texts):
            for a in range(len(x)):
                for b in range(a + 2, len(x) + 1):
                    places[x[a:b]].add((t, a))
        want = {}
        for s, at in places.items():
            left = {texts[t][a - 1] if a else (t, a) for t, a in at}
            right = {texts[t][a + len(s)] if a + len(s) < len(texts[t]) else (t, a) for t, a in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                want[s] = at
        got = {texts[t[0]][s[0]:s[0] + n]: set(zip(t.tolist(), s.tolist()))
               for n, t, s in maximal_repeats(texts, 2)}
        assert got == want


def test_base_language_scores(docs, texts):
    training = docs.filter("doc_id % 2 = 1")
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    count = collections.Counter(w for i, t in tokens.items() if i % 2 for w in t)
    total, kinds = sum(count.values()), len(count)
    for r in class_model.score_texts(docs, training).collect():
        own = tokens[r["doc_id"]]
        want = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert r["base_score"] == pytest.approx(want)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
        assert r["score"] < 0


def test_rare_words_get_learned_classes(spark, monkeypatch):
    monkeypatch.setattr(class_model, "EXCHANGED", 8)
    monkeypatch.setattr(class_model, "FREQUENT", 20)
    # Nouns stand after "the", verbs after "they"; all are rare and of one length.
    rows = [(i, f"the noun{i % 50:02} is they verb{i % 50:02} it") for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["hash"]: r["class"] for r in class_model.class_words(
        texts, class_model.word_counts(texts).localCheckpoint()).collect()}
    kinds = []
    for kind in ("noun", "verb"):
        _, block = next(text_blocks(pa.array([" ".join(f"{kind}{i:02}" for i in range(50))])))
        found = collections.Counter(classes[h] for h in block.word_hashes.view(np.int64).tolist())
        kinds.append(found.most_common(1)[0])
    assert kinds[0][0] != kinds[1][0] and min(n for _, n in kinds) >= 45
    assert set(classes.values()) <= set(range(class_model.CLASSES))


def test_quality_trees_separate_held_out_rows():
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(4000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_trees.train_trees(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95
    assert np.allclose(quality_trees.train_trees(x[:5], np.ones(5)).score(x[:3]), 1, atol=1e-5)


def test_quality_scores_cover_every_row(spark, docs):
    labels = spark.createDataFrame([(1, 1), (12, 0), (12, 0), (None, 1)], "doc_id long, quality int")
    model = quality_trees.fit_quality(docs, labels)
    assert quality_trees.score_documents(docs, model).filter("score between 0 and 1").count() == 12


def test_word_rules(docs, texts):
    for r in language_profile.judge_profiles(docs).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        places = collections.defaultdict(list)
        for i in range(len(own) - 7):
            places[tuple(own[i:i + 8])].append(i)
        repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(own), len(repeated))
        assert r["base_failed"] == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(60)] + [
        (100, None), (150, [0.0, 0.0]), (200, [float("nan"), 1.0]), (250, [1.0]), (50, [2.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, v) for v in (3, 6, 9, 12, 15)] + [
        (50, v) for v in (2, 5, 8, 11, 14)]


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert secrets.secret_spans(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none.select("doc_id", "text")).count() == 0
    assert repeated_text.drop_repeated_passages(none).count() == 0
    assert language_profile.judge_profiles(none).count() == 0
    assert class_model.score_texts(none, none).count() == 0
