"""Document quality: the chain's sums against all label sequences, and held-out accuracy.

All texts are made up for the test.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitwall.llm.line_quality import fit_quality, line_measures, marginals, score_quality


def test_marginals_match_all_sequences():
    rng = np.random.default_rng(3)
    lengths = [1, 5, 2, 1, 4]
    badness, pairs = rng.normal(0, 2, sum(lengths)), rng.normal(0, 1, (2, 2))
    first = np.zeros(len(badness), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    node, edge = marginals(badness, pairs, first)
    at = 0
    for n in lengths:
        own, weight, both = np.zeros((n, 2)), 0.0, np.zeros((n, 2, 2))
        for labels in itertools.product((0, 1), repeat=n):
            w = np.exp(sum(badness[at + i] * k for i, k in enumerate(labels)) + sum(pairs[a, b] for a, b in itertools.pairwise(labels)))
            weight += w
            for i, k in enumerate(labels):
                own[i, k] += w
                if i:
                    both[i, labels[i - 1], k] += w
        assert np.allclose(node[at : at + n], own / weight)
        assert np.allclose(edge[at : at + n], both / weight)
        at += n


def test_extreme_lines_stay_finite():
    badness = np.array([800.0, -800.0] * 40)
    first = np.zeros(80, bool)
    first[0] = True
    node, _ = marginals(badness, np.zeros((2, 2)), first)
    assert np.allclose(node[::2, 1], 1) and np.allclose(node[1::2, 0], 1)


def test_measures_of_lines():
    lines = pa.array(["", "so so so good", "ABC 12 $$", "é é"])
    size, letters, capitals, digits, marks, symbols, word, repeated, again = line_measures(lines).T
    assert list(size) == [0, np.float32(np.log2(14)), np.float32(np.log2(10)), np.float32(np.log2(6))]
    assert list(letters) == [0, 1, np.float32(3 / 7), 1] and capitals[2] == 1 and digits[2] == np.float32(2 / 7)
    assert symbols[2] == np.float32(2 / 7) and not marks.any() and word[1] == 2.5
    assert repeated[1] == again[1] == 0.5 and again[3] == 0.5


def _text(rng: random.Random, bad: bool) -> str:
    words = ["river", "stone", "walks", "under", "light", "the", "of", "a", "bridge", "slowly"]
    lines = [" ".join(rng.choices(words, k=rng.randint(4, 12))).capitalize() + "." for _ in range(rng.randint(1, 8))]
    if bad:
        for i in range(len(lines)):
            if rng.random() < 0.8 or i == 0:
                lines[i] = rng.choice(["CLICK!!! NOW!!! $$$ " * 5, "home | about | terms | login | " * 4, "buy buy buy buy buy buy " * 6])
    return "\n".join(lines)


def test_held_out_documents(spark):
    rng = random.Random(11)
    rows = [(i, _text(rng, i % 5 == 0), int(i % 5 != 0), 0.5) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int, score double")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3, None), (9999, 0)], "doc_id int, quality int"))
    model = fit_quality(docs.drop("quality").where("doc_id < 1000"), labels.where("doc_id < 1000 or doc_id is null"))
    scored = score_quality(docs.where("doc_id >= 1000"), model)
    assert scored.columns == docs.columns
    right = scored.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count()
    assert right >= 490
    odd = spark.createDataFrame([(None,), ("",), ("\n\n",), ("a " * 200_000,), ("x\n" * 50_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "One."), (2, "Two.")], "doc_id int, text string")
    for label, least, most in ((1, 0.9, 1), (0, 0, 0.1)):
        model = fit_quality(docs, docs.select("doc_id", F.lit(label).alias("quality")))
        assert all(least <= r.score <= most for r in score_quality(docs, model).collect())
    nothing = docs.where("false")
    assert score_quality(nothing, fit_quality(nothing, nothing.select("doc_id", F.lit(1).alias("quality")))).count() == 0
