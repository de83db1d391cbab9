"""Tokenization, sharding, mixing and near duplicates on small built rows,
against libraries or brute force."""

import os
import random
import tracemalloc
import uuid
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuekit.llm import bpe, jaccard_join, mixing, sharding, token_files, vector_dedup
from venuekit.llm.components import component_ids, smallest_linked
from venuekit.sources.scratch import fresh_folder

ODD_TEXTS = [None, "", " \n ", "Hello  World's\x1cend", "ΑΣ ÉTÉ", "<|endoftext|> a<|endoftext|>", "x" * 3000,
             "ab" * 200, "日本語 ½ 12", "same", "same"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_bpe_equals_the_library(spark):
    path, library = tokenizer("word_bpe_49k.json")
    vocabulary = bpe.load_vocabulary(spark, path)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, ODD_TEXTS), vocabulary), vocabulary)
    both = documents(spark, ODD_TEXTS).select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("both"))
    assert sorted(both.select("doc_id", "both.*").collect()) == sorted(rows.select("doc_id", "token_ids", "decoded").collect())
    for row in rows.orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_the_documents_back(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, ODD_TEXTS), folder, bpe.load_vocabulary(spark, path))
    start = 0
    for row in token_files.read_documents(spark, folder).orderBy("doc_id").collect():
        ids = [*library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_of_token_files_equal_the_library():
    path, library = tokenizer("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordIds(file.read())
    draw = random.Random(4)
    for letters in ([*map(chr, range(128)), *"  \n'stdmvrel"], [*"  \n\u00a0'stéßжд½٣日😀\u0085ab1"]):
        for _ in range(1000):
            text = "".join(draw.choices(letters, k=draw.randint(1, 40)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("ids", [[], [5], [7, 7, 70000, 3], list(range(70000)) * 2])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_shards_are_balanced_and_keep_groups(spark):
    draw = random.Random(1)
    texts = ["x" * draw.randint(0, 3000) for _ in range(900)] + ["copy"] * 300 + [None] * 20
    rows = sharding.assign_shards(documents(spark, texts), 4).toPandas()
    assert len(rows) == len(texts)
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() < 0.01 * sums.mean()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(documents(spark, texts).where("false"), 4).count() == 0


def test_mixing_moves_shares_towards_targets(spark):
    rows = [(i, "some plain words here", "big" if i % 10 else "small", "en" if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs).groupBy("source").count().toPandas().set_index("source")["count"]
    assert mixed["small"] / mixed.sum() > 0.11
    assert mixing.mix(docs.where("false")).count() == 0
    clashing = docs.selectExpr("*", "1 as cell", "2 as topic", "3 as tokens", "4 as keep_probability")
    assert mixing.mix(clashing).where("cell = 1 and topic = 2 and tokens = 3").count() == mixing.mix(docs).count()


def test_default_targets_keep_half_of_the_tokens(spark):
    # one very small source would have to grow a lot
    rows = [(i, "some plain words here", "tiny" if i % 2000 == 0 else "big", "en" if i % 50 else "de") for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs).toPandas()
    assert 0.48 < len(mixed) / len(rows) < 0.9
    assert (mixed["source"] == "tiny").mean() > 1.5 / 2000 and (mixed["lang"] == "de").mean() > 0.021
    own = docs.withColumn("keep_probability", F.lit(7))
    assert mixing.mix(own, probability="p").where("keep_probability = 7").count() == len(mixed)


def test_raking_equals_plain_raking(spark):
    draw = np.random.default_rng(6)
    tokens = draw.integers(1, 1000, (4, 3)).astype(float)
    cells = spark.createDataFrame([(str(i), str(j), float(tokens[i, j])) for i in range(4) for j in range(3)],
                                  "source string, lang string, tokens double")
    rows, columns = np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2])
    weights = tokens / tokens.sum()
    for _ in range(500):
        weights *= (rows / weights.sum(1))[:, None]
        weights *= columns / weights.sum(0)
    targets = {name: spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(values)], f"{name} string, target double")
               for name, values in (("source", rows), ("lang", columns))}
    fitted = mixing.rake(cells, targets).toPandas()
    assert np.allclose([weights[int(r.source), int(r.lang)] for r in fitted.itertuples()], fitted["weight"], atol=2e-3)


def test_mixed_token_shares_equal_the_targets(spark):
    rows = [(i, "some plain words here" + " more" * (i % 5), "small" if i % 10 == 0 else "big", "en" if i % 7 else "de")
            for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    wanted = {"source": {"small": 0.4, "big": 0.6}, "lang": {"en": 0.6, "de": 0.4}}
    targets = {column: spark.createDataFrame([*shares.items()], f"{column} string, target double")
               for column, shares in wanted.items()}
    mixed = mixing.mix(docs, targets).toPandas()
    tokens = mixed["text"].str.split().str.len()
    for column, shares in wanted.items():
        found = tokens.groupby(mixed[column]).sum() / tokens.sum()
        assert found.to_dict() == pytest.approx(shares, abs=0.03)


def near_copies(draw):
    """Made-up texts with families of close and less close copies."""
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(30):
        base = draw.choices(words, k=draw.choice([5, 40, 200]))
        for _ in range(draw.choice([1, 1, 4, 12])):
            copy = base[:]
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts + [None, "", "one two", "One TWO", texts[0]]


@pytest.mark.parametrize("threshold, size", [(0.9, 3), (0.8, 5), (0.5, 1)])
def test_jaccard_components_equal_brute_force(spark, threshold, size):
    texts = near_copies(random.Random(size))
    found = jaccard_join.jaccard_components(documents(spark, texts), threshold, size).toPandas().set_index("doc_id")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    linked = np.array([[bool(a) and len(a & b) >= threshold * len(a | b) - 1e-9 for b in sets] for a in sets])
    root = np.arange(len(texts))
    for _ in texts:  # every id spreads by one link at a time
        root = np.minimum(root, np.where(linked, root, len(texts)).min(axis=1))
    assert found["n_shingles"].sort_index().tolist() == [len(s) for s in sets]
    assert found["component_id"].sort_index().tolist() == root.tolist()


def links_and_components(vectors):
    """Links and smallest reachable row of each row, from all pairs."""
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    while (lower := np.where(linked, component, len(unit)).min(axis=1)).tolist() != component.tolist():
        component = lower
    return (linked.sum(axis=1) - 1).tolist(), component


def test_vectors_of_every_length_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors, links, components = [], [], []
    for width, count in ((16, 300), (5, 60), (1, 3)):
        base = draw.standard_normal((count, width))
        close = base[:40].repeat(5, axis=0) + 0.1 * draw.standard_normal((5 * min(40, count), width))
        rows = np.concatenate([base, close, base[:20]]).astype(np.float32).tolist()
        of_width, component = links_and_components(rows)
        links += of_width
        components += (component + len(vectors)).tolist()
        vectors += rows
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 5]
    links += [0] * len(odd)
    components += range(len(vectors), len(vectors) + len(odd))
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = vector_dedup.link_vectors(rows, 0.9).toPandas().set_index("vec_id").sort_index()
    assert found["n_links"].tolist() == links
    assert found["component_id"].tolist() == components
    assert found["kept"].tolist() == [a == b for a, b in enumerate(components)]
    assert vector_dedup.link_vectors(rows.limit(0)).count() == 0


def test_links_within_a_large_group_of_near_copies_are_found(spark):
    draw = np.random.default_rng(5)
    group = draw.standard_normal(32) + 0.3 * draw.standard_normal((5000, 32))
    vectors = np.concatenate([draw.standard_normal((3000, 32)), group]).astype(np.float32)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    found = vector_dedup.link_vectors(rows, 0.9).toPandas().set_index("vec_id").sort_index()["n_links"].to_numpy()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found <= links).all()
    assert found.sum() >= 0.98 * links.sum()


def test_many_changed_copies_are_compared_in_few_tasks(spark, monkeypatch):
    # made-up texts: each copy has other words in place of up to half of the original's
    draw = np.random.default_rng(5)
    texts = []
    for _ in range(400):
        words = [f"w{k}" for k in range(120)]
        for k in draw.choice(120, draw.integers(0, 16), replace=False):
            words[k] = f"x{draw.integers(1 << 40)}"
        texts.append(" ".join(words))
    folders = []
    monkeypatch.setattr(jaccard_join, "fresh_folder", lambda *parts: folders.append(fresh_folder(*parts)) or folders[-1])
    found = jaccard_join.jaccard_components(documents(spark, texts), 0.8, 5).toPandas().set_index("doc_id")["component_id"]
    assert spark.read.parquet(folders[1]).count() <= 3 * len(texts)
    ids, sets = np.arange(len(texts)), jaccard_join.shingle_sets(texts, 5)
    held = [set(s.tolist()) for s in sets]
    linked = np.array([[len(a & b) >= 0.8 * len(a | b) for b in held] for a in held])
    assert found.loc[ids].tolist() == smallest_linked(linked, ids).tolist()


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = {r.node: r.component for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}


def test_fresh_folders_differ(spark):
    assert fresh_folder(spark, uuid.uuid4().hex) != fresh_folder(spark, uuid.uuid4().hex)


def test_shingles_of_many_texts_take_little_memory():
    texts = [f"{i} plain words stand here " * 40 for i in range(4000)]
    tracemalloc.start()
    n = sum(jaccard_join._shingles(texts[part], 5)[2].sum() for part in jaccard_join.chunks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 4000 * 5 and peak < 25e6
