"""Operators on small invented rows, compared with brute force, exact round trips or held-out labels."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyline.llm import class_lm, embeddings, importance, minhash, packing, rules, sharding, token_files, toxicity, trie_bpe
from keyline.llm.common import components, numbered, written
from keyline.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, id string, kept string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n\t ", "a", "Two  words", "x" * 3000, "é́ ΑΣ İ \x1c\x1d z \x01 ß ﬁ 中文 👍🏽 ١٢", "<|endoftext|>it's 42<|EndOfText|>", "a b\u0085c"]


def invented(n: int, seed: int = 3, size: int = 120) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(size // 2, size))) for _ in range(n)]


def table(spark, texts, lang="en"):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_match_brute_force(spark):
    base = invented(30)
    rng = random.Random(5)
    texts = list(base)
    for t in base[:12] * 4:  # made-up near copies with more and more changed words
        words = t.split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["short text", "Short  text", *ODD_TEXTS]
    sets = []
    for t in texts:
        w = [x.lower() if x.isascii() else x for x in minhash_words(t)]
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = rows(minhash.near_duplicates(table(spark, texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def minhash_words(text):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    assert minhash.near_duplicates(table(spark, []).where("false")).count() == 0
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, (r["kept"] for r in minhash.near_duplicates(df).collect()))) == ["True"] * 3


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 40))
    x[60:100] = x[rng.integers(0, 20, 40)] + rng.normal(size=(40, 40)) * 0.25
    x[100:] = x[0]
    data = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 40, 1), (202, [float("nan")] * 40, 1), (203, data[0][1], None), (204, [1.0], 0), (205, [2.0], 0), (206, [None], 0), (207, [], 0)]
    got = rows(embeddings.near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    assert link.sum() > 100
    assert [got[i]["n_links"] for i in range(120)] == link.sum(axis=1).tolist()
    assert [got[i]["n_links"] for i in range(200, 208)] == [0, 0, 0, 0, 1, 1, 0, 0]
    reach = np.arange(120)
    for _ in range(120):
        reach = np.minimum(reach, np.where(link, reach, 999).min(axis=1))
    assert [got[i]["component_id"] for i in range(120)] == reach.tolist()


def test_shards_are_near_equal_and_keep_copies_together(spark):
    texts = invented(400) + ["copy of one text"] * 30 + ["hot " * 50] * 300 + ODD_TEXTS
    got = sharding.shard_documents(table(spark, texts), 8).toPandas()
    total = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and total.max() <= 1.03 * total.mean()
    assert got[got.doc_id.between(400, 429)].shard.nunique() == 1
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert sharding.shard_documents(table(spark, []).where("false"), 8).count() == 0


def test_one_large_document_leaves_no_shard_empty(spark):
    texts = invented(300, seed=12) + ["x" * 200_000]
    total = sharding.shard_documents(table(spark, texts), 20).toPandas().groupby("shard")["size"].sum().sort_values()
    assert len(total) == 20 and total.iloc[-1] == 200_016 and total.iloc[-2] <= 1.05 * total.iloc[0]
    for sizes in ([(5, 41)], [(7, 3)], [(9, 1), (2, 39)], [(100, 2), (60, 39), (1, 5)], []):
        runs = sharding.assign(sizes, 40)
        assert {size: sum(n for s, n, _ in runs if s == size) for size, _ in sizes} == dict(sizes)
        assert len({shard for *_, shard in runs}) == min(40, sum(n for _, n in sizes))


def test_best_fit_equals_one_by_one():
    rng = random.Random(1)
    sizes = [(s, rng.randint(1, 9)) for s in rng.sample(range(1, 100), 30)]
    rooms = []
    for s in sorted((s for s, n in sizes for _ in range(n)), reverse=True):
        fits = [r for r in rooms if r >= s]
        room = min(fits) if fits else 150
        if fits:
            rooms.remove(room)
        rooms.append(room - s)
    assert sharding.best_fit(sizes, 150)[1] == len(rooms)


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 50_000, 2**32 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[::97] = top
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = invented(40) + ODD_TEXTS
    return tokenizer, texts, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_trie_encoding_equals_the_library(spark, encoded):
    tokenizer, texts, ids = encoded
    got = rows(trie_bpe.decode(trie_bpe.encode(table(spark, texts), TOKENIZER), TOKENIZER))
    assert [got[i]["ids"] for i in range(len(texts))] == ids
    assert [got[i]["decoded"] for i in range(len(texts))] == [tokenizer.decode(x, skip_special_tokens=False) for x in ids]


def test_token_table_reads_back(spark, encoded):
    _, texts, ids = encoded
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(table(spark, texts).orderBy(F.rand(1)), path, TOKENIZER, end=2)
    start = 0
    for row, own in zip(token_files.read_tokens(spark, path).orderBy("doc_id").collect(), ids):
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, own + [2])
        start += len(own) + 1


def test_packing_places_every_piece_once(spark, encoded):
    _, texts, ids = encoded
    pieces = written(packing.cut(table(spark, texts), TOKENIZER, end=1, capacity=128), "pieces")
    got = packing.pack(pieces, 128).toPandas().sort_values(["doc_id", "start"])
    for i, own in got.groupby("doc_id"):
        assert np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist() == ids[i] + [1]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 128


def test_the_pipeline_returns_token_ids(spark, encoded):
    _, texts, ids = encoded
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))  # ids 0 and 1 are missing
    got = corpus_pipeline.pack_sequences(spark, docs.union(docs.where("doc_id = 5")), "").collect()
    want = [(i if i > 1 else None, own + [1]) for i, own in enumerate(ids)] + [(5, ids[5] + [1])]
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == sorted((str(i), own) for i, own in want)


def test_patterns_hold_the_demand():
    sizes, demand = np.array([3, 5, 7, 11, 16]), np.array([100, 77, 31, 40, 9])
    plan = packing.patterns(sizes, demand, 16)
    assert (sum(p * n for p, n in plan) == demand).all() and all((p * sizes).sum() <= 16 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.05 * (sizes * demand).sum() / 16 + 2


def test_rule_counts(spark):
    text = "a b c a b c x\n\na b\na b\n# 1|2"
    got = rows(rules.judge(table(spark, [text, *ODD_TEXTS, " ".join(["the of and to"] * 30)])))
    assert [got[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [13, 15, 2, 1, 6]
    assert got[1]["n_words"] == 0 and got[len(ODD_TEXTS) + 1]["base_failed"]


def prose(lang, seed, size=160):
    """Made-up text: invented words, and a language's common words as often as usual."""
    rng, common = random.Random(seed), rules.COMMON[lang]
    own = rng.choices([*common, None], [*common.values(), 1000 - sum(common.values())], k=size)
    return " ".join(w or "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for w in own)


def test_texts_are_compared_with_their_own_language(spark):
    junk = " ".join(f"{k}$%|<" for k in range(60))  # made-up junk
    rows_in = [(prose(lang, 7), lang) for lang in rules.COMMON] + [(prose("en", 8), "de"), (prose("de", 8), "en"), (prose("en", 9), "it"), (prose("en", 9), None)]
    rows_in += [(junk, "fr"), (junk, "xx"), (" ".join(invented(1)[0].split()[:60]), "en"), (" ".join(invented(3, 4)[k] for k in range(3)), "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows_in)], "doc_id long, text string, lang string")
    got = rows(rules.judge(docs))
    # A language without references judges nothing; a text of 60 words without common words is too short to tell.
    assert [got[i]["kept"] for i in range(len(rows_in))] == [True] * 4 + [False] * 2 + [True] * 2 + [False, True, True, False]
    assert got[6]["common_distance"] is None and got[9]["kinds_distance"] is None
    alone = rows(rules.judge(docs.where("doc_id in (2, 5)")))
    assert all(alone[i] == got[i] for i in alone)


def test_verdicts_can_be_filtered(spark):
    judged = rules.judge(table(spark, [prose("en", 7), "too short", None]))
    assert "explode" in judged.where("not kept")._jdf.queryExecution().analyzed().toString()  # else planning below may never end
    assert sorted(rows(judged.where("not kept"))) == [1, 2]


def test_distances_equal_direct_computation(spark):
    texts = [prose("es", k) for k in range(5)] + ["el " * 90, "ñ" * 70 + " 1" * 70]
    got = rows(rules.judge(table(spark, texts, "es")))

    def apart(p, q):
        p, q = np.array(p) / sum(p), np.array(q)
        entropy = lambda x: -sum(v * np.log2(v) for v in x if v > 0)
        return np.sqrt(max(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))
    usual = np.array([*rules.COMMON["es"].values()]) / 1000
    for i, text in enumerate(texts):
        words = text.split()
        counts = [words.count(w) for w in rules.COMMON["es"]]
        kinds = [sum(c.isalpha() for c in text), text.count(" "), sum(c.isdigit() for c in text), 0, 0, len(text.encode()) - len(text)]
        assert got[i]["common_distance"] == pytest.approx(apart([*counts, len(words) - sum(counts)], [*usual, 1 - usual.sum()]), abs=1e-9)
        assert got[i]["kinds_distance"] == pytest.approx(apart(kinds, np.array(rules.KINDS["es"]) / sum(rules.KINDS["es"])), abs=1e-3)


def test_class_model_base_scores(spark):
    texts = invented(60) + ODD_TEXTS
    model, rarer = class_lm.learn(table(spark, texts[:50]))
    got = rows(class_lm.score(table(spark, texts), model, rarer))
    from collections import Counter
    tokens = [[w.lower() if w.isascii() else w for w in minhash_words(t)] + [None] for t in texts]
    count = Counter(w for own in tokens[:50] for w in own)
    n = sum(count.values()) + len(count) + 1
    for i, own in enumerate(tokens):
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / n) for w in own))
        assert got[i]["n_known"] == sum(w in count for w in own) and got[i]["n_tokens"] == len(own)


def test_class_model_scores_equal_direct_computation(spark, monkeypatch):
    """Two invented vocabularies that never mix: words must end up with their own kind, and scores follow from counts of words and classes."""
    from collections import Counter
    monkeypatch.setattr(class_lm, "ALONE", 20)
    monkeypatch.setattr(class_lm, "UNITS", 21 + class_lm.ENDINGS)
    rng = random.Random(4)
    kinds = [[f"{c}{rng.randrange(10**6)}" for _ in range(60)] for c in "ab"]
    texts = [" ".join(rng.choice(kinds[(i + k) % 2]) for k in range(60)) for i in range(200)]
    model, rarer = class_lm.learn(table(spark, texts))
    assert rarer.count() == 0 and (model.own[:-1] >= 0).sum() >= 119
    import pyarrow as pa
    words = class_lm.hashed_words(pa.array(texts))
    own = dict(zip(" ".join(texts).split(), model.read(words)[1].tolist()))
    assert not {own[w] for w in kinds[0]} & {own[w] for w in kinds[1]}
    tokens = [[*t.split(), None] for t in texts]
    own[None] = 0
    count, pairs = Counter(w for t in tokens for w in t), Counter((own[a], own[b]) for t in tokens for a, b in zip([None, *t], t))
    n = len(model.within)
    mass = {c: sum(count[w] + 1 for w in count if own[w] == c) + 1 for c in range(n)}
    start = {c: sum(pairs[c, b] for b in range(n)) for c in range(n)}
    got = rows(class_lm.score(table(spark, texts), model, rarer))
    for i in range(0, 200, 40):
        want = sum(np.log10((pairs[own[a], own[b]] + 0.5) / (start[own[a]] + 0.5 * n) * (count[b] + 1) / mass[own[b]]) for a, b in zip([None, *tokens[i]], tokens[i]))
        assert got[i]["score"] == pytest.approx(want)


def test_exchange_separates_two_vocabularies():
    pairs = np.zeros((9, 9))
    pairs[1:5, 1:5] = pairs[5:, 5:] = 50
    own = class_lm.exchange(pairs, classes=3)
    assert len(set(own[1:5])) == 1 and len(set(own[5:])) == 1 and own[1] != own[5]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    emit, trans = rng.normal(size=7) * 2, rng.normal(size=(2, 2))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    total, hit = 0.0, np.zeros(7)
    for code in range(1 << 7):
        y = [code >> k & 1 for k in range(7)]
        weight = np.exp(sum(emit[k] * y[k] + trans[0 if first[k] else y[k - 1], y[k]] for k in range(7)))
        total += weight
        hit += weight * np.array(y)
    assert np.allclose(toxicity.marginals(emit, first, trans)[0], hit / total)


def test_toxicity_finds_held_out_documents(spark):
    """The insults are invented words that stand for toxic language."""
    rng = random.Random(8)
    texts = invented(600, size=60)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [t + "".join(f" {rng.choice(['grumblewort', 'snarkfizzle', 'blatherskite'])}" for _ in range(3)) if bad else t for t, bad in zip(texts, toxic)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(toxic) if i < 450], "id long, toxic int")
    field = toxicity.train(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    got = rows(toxicity.toxicity(docs.union(table(spark, [None]).withColumn("doc_id", F.lit(999).cast("long"))), field))
    right = [(got[i]["score"] >= 0.5) == toxic[i] for i in range(450, 600)]
    assert np.mean(right) > 0.97 and got[999]["score"] < 0.5 and got[999]["spans"] == []
    span = got[452]["spans"][0]
    assert texts[452][span["start"]:span["end"]] in ("grumblewort", "snarkfizzle", "blatherskite")


def test_importance_prefers_the_target(spark):
    texts = invented(200, seed=1) + invented(200, seed=2)
    docs = table(spark, texts + [None])
    got = importance.resample(docs, docs.where("doc_id < 100").select("doc_id"), 0.5).toPandas().set_index("doc_id")
    assert got.kept.sum() == round(0.5 * 401) and got.loc[100:199].kept.mean() > 0.95


def test_components_and_numbers(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r["id"]: r["component_id"] for r in components(edges).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}
    df = written(spark.range(500).withColumn("g", F.col("id") % 3), "numbers")
    for _, own in numbered(df, ["g"], ["id"], "n").toPandas().groupby("g"):
        assert sorted(own.n) == list(range(len(own)))


def test_crc_of_ids_matches(spark, encoded):
    _, texts, ids = encoded
    got = packing.cut(table(spark, texts[:3]), TOKENIZER, end=1).select("doc_id", F.crc32("ids").alias("c")).collect()
    assert {r["doc_id"]: r["c"] for r in got} == {i: zlib.crc32(np.array(ids[i] + [1], "<u4").tobytes()) for i in range(3)}
