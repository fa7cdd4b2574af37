"""Deduplication, mixing, search and scoring against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmstat.llm import block_naming, impact_index, mixing, toxicity
from firmstat.session import stored


def _sentence(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "a" * 9000), (1, "a" * 9000), (None, "a" * 9000), (None, None), (5, ""), (6, "a" * 8999 + "b"), (7, "b" + "a" * 8999)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


@pytest.mark.parametrize("checksum", [F.xxhash64, F.octet_length])
def test_names_tell_texts_apart(spark, checksum):
    # Lengths as checksums collide all the time, which takes the path that joins whole blocks.
    texts = ["ab" * n for n in range(20)] + ["ba" * n for n in range(20)] + ["ab" * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    named = block_naming.name_texts(rows, "id", "text", 4, checksum).collect()
    names = {r.key: (r.level, r.name) for r in named}
    assert len(named) == len(texts)
    for i, a in enumerate(texts):
        assert [names[i] == names[j] for j in range(len(texts))] == [a == b for b in texts]


def test_one_of_each_group_of_copies_stays(docs):
    found = block_naming.find_copies(docs).collect()
    assert sorted(r.group_size for r in found) == [1, 1, 2, 2, 3, 3, 3]
    assert sum(r.kept for r in found) == 4
    left = block_naming.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, len(r.text or "")) for r in left.collect()) == [(1, 9000), (5, 0), (6, 9000), (7, 9000)]
    assert block_naming.drop_copies(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * int(draw.paretovariate(2) * 9)), draw.choice("aaaaaaab")) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", None), (9002, "x y", None), (9002, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = mixing.count_copies(block_naming.keyed(docs, "doc_id", "row"), "row")
    found = counts.groupBy("target", "source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(found) == 3
    assert sum(r.target for r in found) == pytest.approx(sum(r.source_size for r in found))
    for r in found:
        assert r.most <= 3 and abs(r.taken - r.target) <= max(0.02 * r.target, 2)
    again = mixing.mix(docs)
    assert again.columns == docs.columns and sorted(again.collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rounding_keeps_expected_shares():
    size, share = np.array([50, 20, 9, 7, 5, 3, 2, 1]), np.full(8, 0.3)
    rounded = np.array([mixing.round_group(size, share, seed) for seed in range(4000)])
    assert np.allclose((rounded * size).sum(axis=1), (share * size).sum())
    assert np.abs(rounded.mean(axis=0) - 0.3).max() < 0.04


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, (draw.standard_normal(12) * 0.2).round(1).tolist()) for i in range(300)]
    odd = [(400, None), (450, [float("nan")] * 12), (500, [None] * 12), (550, [0.5]), (600, []), (None, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    rows = impact_index.integer_vectors(table, "vec_id", "embedding")
    found = impact_index.top_k(rows, rows.where("id % 50 = 0"), 5).collect()
    whole = {r.id: np.pad(np.array(r.vector, int), (0, 12 - len(r.vector))) for r in rows.collect()}
    expected = set()
    for q in (q for q in whole if q % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert impact_index.top_k(rows.limit(0), rows.limit(0), 5).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    # Made up for the test: "grumbletoad" and its forms stand for insults.
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words, toxic = _sentence(draw, draw.choice((5, 40, 150))), i % 4 == 0
        if toxic:
            words[draw.randrange(len(words))] = "grumbletoad" + draw.choice(("", "s", "ish", "ly"))
        rows.append((i, " ".join(words), "en", "s", len(words)))
        labels.append((i, int(toxic)))
    rows += [(700, None, None, None, None), (701, "", None, None, None)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        spark.createDataFrame(labels + [(702, None)], "doc_id long, toxic int"),
    )


def test_toxicity_is_learned_from_the_text(spark, labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity(docs, labels)
    scored = docs.join(labels, "doc_id", "left").select("toxic", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    rows = scored.collect()
    held_out = [r for r in rows if r.held_out and r.toxic is not None]
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in held_out]) > 0.95
    assert all(r.score < 0.5 for r in rows if r.toxic is None)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_gradients_equal_differences():
    network = toxicity.Network()
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    draw = np.random.default_rng(0)
    x, toxic = draw.standard_normal((4, toxicity.WINDOW, toxicity.FEATURES)), np.array([0, 1, 1, 0])
    loss = lambda: np.log1p(np.exp(np.where(toxic, -1, 1) * network.forward(x))).mean()
    for name, gradient in network.gradients(x, toxic).items():
        weight, at = network.weights[name], (0,) * gradient.ndim
        weight[at] += 1e-2
        above = loss()
        weight[at] -= 2e-2
        assert gradient[at] == pytest.approx((above - loss()) / 2e-2, rel=1e-2, abs=1e-4)
        weight[at] += 1e-2


def test_pipeline_runs_all_stages(spark, labelled, tmp_path):
    docs, labels = labelled
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert 300 < found.count() < 600 and found.where("not decodes").isEmpty()
