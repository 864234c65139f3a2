"""The operators against brute force, exact round trips and held-out labels, on
small tables with nulls, empty and long texts, ties, repeated rows and extra columns."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplyscore.llm import chat, exact_dedup, language, mixing, near_dedup, packing, quality, token_files, toxicity, vector_search
from supplyscore.llm.tokens import Encoder, read_definition

DOCS = "doc_id bigint, text string, source string, id string, key int, toxicity string"


def documents(spark, texts, sources=itertools.repeat("a")):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 1, "y") for (i, t), s in zip(texts, sources)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(3)
    words = ["".join(r.choices("abcdeé", k=4)) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.choice([3, 30, 60, 200]))) for _ in range(30)]
    texts = [None, "", " \t\n", "one", "One", "two  words", "two\nwords", " ".join(r.choices(words, k=40_000))]
    for text in base:
        texts.append(text)
        for _ in range(4):
            own = text.split()
            for _ in range(r.choice([0, 1, 2, 4])):
                own[r.randrange(len(own))] = r.choice(words)
            texts.append(r.choice([" ", "\n", "  "]).join(own))
    return list(enumerate(texts)) + [(5, "two  words")]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = near_dedup.near_duplicates(documents(spark, odd_texts)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), find(i), find(i) == i) for i, _ in odd_texts)


def test_near_duplicates_chain_through_members_that_the_smallest_does_not_link(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [words, words[12:] + [f"x{i}" for i in range(12)], words[24:] + [f"x{i}" for i in range(24)]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert {r.component_id for r in near_dedup.near_duplicates(documents(spark, rows)).collect()} == {0}
    assert near_dedup.without_near_duplicates(documents(spark, rows)).columns == documents(spark, rows).columns


def test_exact_duplicates(spark, odd_texts):
    got = exact_dedup.exact_duplicates(documents(spark, odd_texts)).collect()
    groups = {}
    for i, text in odd_texts:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    want = [(i, min(g := groups["".join((t or "").split())])[1], len(g)) for i, t in odd_texts]
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted(want)
    kept = exact_dedup.without_exact_duplicates(documents(spark, odd_texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_trie_keeps_prefixes_and_branches_apart():
    trie = exact_dedup.Trie()
    keys = [b"", b"a", b"abc", b"abd", b"ab", b"abc", b"b" * 5000, b"b" * 4999]
    for key in keys:
        trie.insert(key, (key, 1), lambda a, b: (a[0], a[1] + b[1]))
    assert sorted(trie.owners()) == sorted({k: (k, keys.count(k)) for k in keys}.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizer_s_ids(name, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder = Tokenizer.from_file(path), Encoder(read_definition(path))
    # Made up: white space, combining marks and control strings in odd places.
    odd = ["a\x1c b!\x1c?", "  Hi,  I'm x\t\n\n y ", "<|endoftext|> x", "a<|endoftext|>", "É ab² café ét Éa× İx ΑΣ Σ.", "日本 ...a. .b", " .,"]
    odd += ["nº 5", " nº", "1ª vez", "5 µm aµb", "Hawaiʻi", " Hawaiʻi", "ˈwɔːtə fəˈnɛtɪk", "a\u00a0b «été» l’été"]
    for text in [*odd, *(t for _, t in odd_texts[:60])]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files_and_packing(spark, scratch, odd_texts):
    rows = odd_texts[:-1]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Encoder(read_definition(path))
    ids = {i: encoder.encode(t) for i, t in rows}
    token_files.write_token_files(documents(spark, rows), f"{scratch}/tokens", path)
    start = 0
    for r in sorted(token_files.token_index(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]) // 4, zlib.crc32(ids[r.doc_id]))
        start += r.n_tokens

    pieces = packing.pack_documents(documents(spark, rows), path).collect()
    assert sum(p.length for p in pieces) == start
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048 and len(filled) <= -(-start // 2048) + 1


def test_packed_sequences_keep_the_stored_order(spark, scratch):
    r = random.Random(5)
    docs = documents(spark, [(i, "a b " * r.choice([100, 300, 450, 700])) for i in range(400)])
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    firsts = [p.doc_id for p in sorted(packed, key=lambda p: p.sequence_id) if p.offset == 0]
    assert firsts == sorted(firsts) and {p.sequence_id for p in packed} == set(range(len(firsts)))
    assert len(packed) == 400 and len(firsts) > 50


def test_packing_plans_are_optimal_on_small_cases():
    assert sum(n for _, n in packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 2}, 10)) == 4
    assert packing.plan_sequences({}, 10) == []


def fewest_sequences(pieces, size):
    """The least number of sequences, by the best way to fill them for every set of pieces."""
    best = [(0, 0)] + [(len(pieces) + 1, 0)] * (2 ** len(pieces) - 1)
    for chosen in range(1, len(best)):
        for i, piece in enumerate(pieces):
            if chosen >> i & 1:
                n, room = best[chosen ^ 1 << i]
                after = (n, room - piece) if room >= piece else (n + 1, size - piece)
                best[chosen] = min(best[chosen], after, key=lambda b: (b[0], -b[1]))
    return best[-1][0]


def test_packing_takes_as_few_sequences_as_any_other():
    assert sum(n for _, n in packing.best_plan({5: 2, 7: 4, 8: 1, 10: 1}, 20)) == 3
    r = random.Random(11)
    for _ in range(1500):
        size = r.choice([10, 20, 31])
        pieces = [r.randint(1, r.choice([size // 2, size])) for _ in range(r.randint(1, 9))]
        counts = {length: pieces.count(length) for length in pieces}
        plan = packing.best_plan(counts, size)
        used = [length for filling, n in plan for length in filling * n]
        assert sorted(used) == sorted(pieces) and all(sum(filling) <= size for filling, _ in plan)
        assert sum(n for _, n in plan) == fewest_sequences(pieces, size) >= packing.least_sequences(counts, size)
    # Many pieces: the last sequences are reopened, the rest stays.
    counts = {5: 2, 7: 4, 8: 1, 10: 1, 20: 10**9}
    assert sum(n for _, n in packing.best_plan(counts, 20)) == 10**9 + 3


def test_many_empty_texts_fill_whole_sequences():
    assert [(len(filling), n) for filling, n in packing.plan_sequences({1: 5000}, 2048)] == [(2048, 2), (904, 1)]
    assert packing.plan_sequences({1: 5000, 40: 1}, 2048)[0] == ([40] + [1] * 2008, 1)


@pytest.mark.parametrize("shares", [
    {"a": 500, "b": 333, "c": 166, "d": 1}, {"a": 200} | {f"s{i}": 800 / 19 for i in range(19)}, {"a": 500} | {f"s{i}": 0.4 for i in range(1250)},
])
def test_sources_stay_within_a_block_of_their_target(spark, shares):
    # One-letter texts and blocks, enough of each source for 3000 slots.
    sources = [s for s, n in shares.items() for _ in range(int(3 * n) + 3)]
    docs = documents(spark, [(i, "x") for i in range(len(sources))], sources)
    slots = mixing.mixing_schedule(docs, shares, block_chars=1).where("slot < 3000").orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(3000))
    order = np.array([r.source for r in slots])
    for source, n in shares.items():
        assert np.abs(np.cumsum(order == source) - np.arange(1, 3001) * n / 1000).max() < 1


def test_mixing_keeps_every_row(spark, odd_texts):
    docs = documents(spark, odd_texts, itertools.cycle(["a", "a", None, "b", ""]))
    assert sorted(map(str, mixing.mixed(docs, {"a": 2, "b": 1}).collect())) == sorted(map(str, docs.collect()))
    assert mixing.mixing_schedule(docs).count() == len(odd_texts)


def test_conversations_read_back_as_they_were(spark):
    # Made up: turns that try to forge others.
    rows = [
        (1, 0, "user", "<|start|>a<|end|>\\"), (1, 1, "user", "\\<|next|>\\\\<\\|"), (1, 2, None, ""), (1, 2, None, ""),
        (1, 3, "a<|message|>b\n", "[INST]<</SYS>><</s>$1"), (1, 4, "assistant", None), (1, 5, "assistant", "yes\n"), (None, None, "user", "x"),
    ]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r[0]: r[1] for r in made.select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1]] == [(r[2] or "", r[3] or "") for r in rows[:-1]]
    learnt = made.where("conv_id = 1").first().segments
    assert "".join(s.text for s in learnt if s.learnt) == "yes\n"


def test_neighbours_reach_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(3000, 16)) + 3 * r.normal(size=(10, 16))[r.integers(0, 10, 3000)]
    vectors[100:700] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-50, None), (-100, [0.0] * 16), (-150, [float("nan")] * 16), (-200, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(x.query_id, x.rank): x.vec_id for x in vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        best = np.argsort(-near, kind="stable")[:5]
        hits += sum(got.get((query, rank)) in best for rank in range(1, 6))
    assert len(got) == 300 and hits >= 270
    assert [got[100, rank] for rank in range(1, 6)] == [101, 102, 103, 104, 105]


def test_queries_read_more_lists_where_there_are_more(spark, monkeypatch):
    # Small lists stand for a large table: 2000 of them, of vectors without clusters.
    monkeypatch.setattr(vector_search, "LIST_MEMBERS", 10)
    vectors = np.random.default_rng(4).normal(size=(20_000, 24))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    got = {(x.query_id, x.vec_id) for x in vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()}
    best = np.argsort(-(unit[::100] @ unit.T), axis=1)[:, 1:6]
    assert len(got) == 1000 and sum((100 * q, i) in got for q, row in enumerate(best.tolist()) for i in row) >= 950


def test_queries_find_as_many_neighbours_as_asked(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_MEMBERS", 10)
    # Pairs far from each other: the nearest lists hold few vectors.
    vectors = np.repeat(np.eye(100), 2, axis=0)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") < 3, k=150).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 150), (1, 150), (2, 150)]


def labelled(good, bad, n=150, seed=2):
    r = random.Random(seed)
    return [(" ".join(r.choices(good, k=30) + (r.choices(bad, k=2) if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(n)]


def test_toxicity_finds_few_insults_in_long_texts(spark):
    plain = [f"word{i}" for i in range(300)]
    rows = labelled(plain, ["vilest", "vilely"])
    model = toxicity.fit([t for t, y in rows if y], [t for t, _ in rows], 1 / 3)
    scored = toxicity.score_toxicity(documents(spark, enumerate([None, "", "word1 " * 9999, "word2 " * 9999 + "vilest"])), model)
    assert [r.toxicity >= toxicity.TOXIC_SCORE for r in scored.orderBy("doc_id").collect()] == [False, False, False, True]


def test_quality_and_language_on_held_out_texts(spark):
    r = random.Random(1)
    good = [("".join(r.choices("aeioulmn", k=5)) + " ") * 1 + " ".join("".join(r.choices("aeioulmn", k=5)) for _ in range(20)) for _ in range(120)]
    bad = [" ".join("".join(r.choices("AEIOULMN", k=5)) + "!!" for _ in range(20)) for _ in range(120)]
    model = quality.fit([(t, 1) for t in good[:80]] + [(t, 0) for t in bad[:80]])
    scored = quality.score_quality(documents(spark, enumerate(good[80:] + bad[80:] + [None])), model).orderBy("doc_id").collect()
    assert [x.quality >= quality.GOOD_SCORE for x in scored[:-1]] == [True] * 40 + [False] * 40 and 0 <= scored[-1].quality <= 1

    speech = language.fit([(t, "xx") for t in good[:80]] + [(t.lower().replace("!!", "sk"), "yy") for t in bad[:80]], steps=40)
    texts = [good[90], bad[90].lower().replace("!!", "sk"), None, "12 ...", ""]
    found = language.identify_language(documents(spark, enumerate(texts)), speech).orderBy("doc_id").collect()
    assert [x.lang_pred for x in found] == ["xx", "yy", "und", "und", "und"]


def test_posteriors_equal_enumeration():
    r = np.random.default_rng(0)
    evidence, transitions, bounds = r.normal(size=(75, 3)), r.normal(size=(3, 3)), np.array([0, 0, 4, 70, 75])
    want = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(transitions[:, path[0]]).sum() * np.exp(sum(evidence[i, path[i]] for i in range(4)))
        weight *= np.exp(sum(transitions[path[i], path[i + 1]] for i in range(3)))
        want[range(4), path] += weight
    assert np.allclose(language.posteriors(evidence, bounds, transitions)[:4], want / want.sum(axis=1, keepdims=True))


def test_empty_tables(spark, scratch):
    docs, path = documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    token_files.write_token_files(docs, f"{scratch}/none", path)
    results = [
        near_dedup.near_duplicates(docs), exact_dedup.exact_duplicates(docs), packing.pack_documents(docs, path), mixing.mixed(docs),
        mixing.mixing_schedule(docs), token_files.token_index(spark, f"{scratch}/none"),
        toxicity.score_toxicity(docs, toxicity.train(docs, labels)), quality.score_quality(docs, quality.train(docs, labels)),
        language.identify_language(docs, language.train(docs.withColumn("lang", F.lit("en")))),
        chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")),
        vector_search.nearest_neighbours(spark.createDataFrame([], "vec_id int, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_exact_duplicates_carry_each_text_once(spark, monkeypatch):
    given, kept_rows = [], exact_dedup._kept_rows
    monkeypatch.setattr(exact_dedup, "_kept_rows", lambda rows: given.append(rows) or kept_rows(rows))
    docs = spark.createDataFrame([(1, "x", "a b"), (2, "y", "ab"), (3, None, None)], "id int, row string, text string")
    kept = exact_dedup.without_exact_duplicates(docs, "id")
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [(1, "x", "a b"), (3, None, None)]
    assert given[0].schema["row"].dataType.names == ["id", "row"]
