"""Toxicity scores on made-up texts with made-up insults, and on held-out labels of the test tables."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelstar.llm import toxicity

INSULTS = ["blorkhead", "snivelgit", "muckwump"]  # invented words


def made_up_rows(n=900):
    draw = random.Random(11)
    syllables = ["ta", "ren", "li", "mo", "sha", "ker", "an", "ble", "head", "wu"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows = []
    for i in range(n):
        text = [word() for _ in range(draw.randint(3, 60))]
        if i % 5 == 0:
            text.insert(draw.randrange(len(text)), draw.choice(INSULTS))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    return rows


def test_kernel_equals_plain_count():
    def plain(word):
        symbols, runs = " " + word + " ", {}
        for i in range(len(symbols)):
            for j in range(i + 1, len(symbols)):
                for k in range(j + 1, min(len(symbols), i + toxicity.SPAN + 1)):
                    run = symbols[i] + symbols[j] + symbols[k]
                    runs[run] = runs.get(run, 0) + toxicity.DECAY ** (k - i - 2)
        return runs

    words = ["abcab", "xacb", "a", "abcdefgh"]
    spelled = [bytes(ord(c) - 96 for c in word) for word in words]
    lengths = toxicity._lengths(toxicity._spelled(spelled))
    found = toxicity.Kernel(spelled).compare(spelled)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            shared = sum(weight * plain(b).get(run, 0) for run, weight in plain(a).items())
            assert np.isclose(found[i, j], shared / lengths[i] / lengths[j], atol=1e-5)


def test_spaced_and_marked_words_are_joined():
    same = toxicity.spell(pa.array(["b-a-d", "b a d", "BAD!", None, "", "a bad"]))
    words = toxicity._word_list(same)
    assert same.bounds.tolist() == [0, 1, 2, 3, 3, 3, 5]
    assert words[0] == words[1] == words[2] == words[4]


def test_insults_with_gaps_are_found(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    probes = ["ren blorkhead li", "ren blorkxhead li", "so b l o r k h e a d li", "Muck-Wump!", "taren " * 9_000 + "snivelgit",
              "ren li moker", "", None, "tarenli " * 9_000]
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), model).collect()}
    assert [found[i].predicted for i in range(len(probes))] == [1, 1, 1, 1, 1, 0, 0, 0, 0]
    test = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id")))
    assert test.where("predicted = toxic").count() >= 0.97 * test.count()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert sorted((r.doc_id, r.score, r.predicted) for r in rows) == [(1, 0.0, 0), (2, 0.0, 0)]
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels.limit(0))).count() == 0


def test_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    found = toxicity.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    assert found.where("predicted = toxic").count() >= 0.97 * found.count()
    assert found.where("toxic = 1 AND predicted = 1").count() >= 0.88 * found.where("toxic = 1").count()
