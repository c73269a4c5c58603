"""Toxicity scores learned from confirmed toxic examples and unlabelled texts.

Only positive labels are trusted. The rest of the corpus is unlabelled: mostly clean,
partly toxic. Non-negative positive-unlabelled learning corrects the risk of calling a
text clean by the share of toxic texts (the class prior), and keeps that corrected part
of the risk from going below zero, where a model would only fit noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize

# Texts the model is fitted on at most, chosen by a hash of their ids.
POSITIVES = 5_000
UNLABELLED = 20_000
# Words the model knows at most; the least share and number of toxic examples that hold
# one; and how far, in standard errors, they must hold it more often than other texts.
WORDS = 512
LEAST_SHARE = 0.01
LEAST_EXAMPLES = 4
LEAST_LEAD = 6

# Lengths at which a longer word also counts by its beginning, for inflected forms.
STEMS = (5, 7)

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The lower-cased words of a text and their stems, marked by a dash."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


class Model(NamedTuple):
    """Weights of the words and stems a text holds, and the weight of any text."""

    weights: dict[str, float]
    bias: float


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """(weights, bias) of a linear classifier by non-negative PU risk with sigmoid loss."""
    x = np.concatenate([positive, unlabelled]).astype(np.float32)
    n = len(positive)
    theta, m, v = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ theta[:-1].astype(np.float32) + theta[-1], -30, 30)))
        slope = p * (1 - p)
        # Loss of calling a text clean is p; of calling it toxic, 1 - p.
        clean_risk = p[n:].mean() - prior * p[:n].mean()
        grad = np.concatenate([np.full(n, -2 * prior / n), np.full(len(x) - n, 1 / (len(x) - n))]) * slope
        if clean_risk < 0:  # step back from the overfitted part only
            grad = np.concatenate([np.full(n, prior / n), np.full(len(x) - n, -1 / (len(x) - n))]) * slope
        g = np.append(grad.astype(np.float32) @ x, grad.sum()) + 1e-5 * np.append(theta[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(features(t)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a :class:`Model` on rows of ``docs`` that ``labels`` marks toxic (1) and on
    others, taken as unlabelled.

    At most ``POSITIVES`` and ``UNLABELLED`` texts are used, chosen by a hash of their
    ids. The class prior is the share of 1 among the labels. Null ids and labels are
    ignored. Without a toxic example every text is scored as clean.
    """
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("toxic")
    )
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return Model({}, -10.0 if prior == 0 else 10.0)
    some = F.xxhash64("id"), F.col("id")
    toxic = marks.where("toxic = 1").select("id").orderBy(*some).limit(POSITIVES)
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null")
    other = ids.join(marks.where("toxic = 1"), "id", "left_anti").orderBy(*some).limit(UNLABELLED)
    chosen = toxic.withColumn("toxic", F.lit(1)).union(other.withColumn("toxic", F.lit(0)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = materialize(texts.select("toxic", "text").mapInArrow(_words, "toxic int, words array<string>"))

    n = dict(sample.groupBy("toxic").count().collect())
    if not n.get(1) or not n.get(0):
        return Model({}, -10.0)
    held = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("u")
    )
    # Words by how much more often toxic examples hold them, in standard errors.
    p, u = F.col("p") / n[1], F.col("u") / n[0]
    both = (F.col("p") + F.col("u")) / (n[0] + n[1])
    lead = (p - u) / F.sqrt(both * (1 - both) * (1 / n[1] + 1 / n[0]) + 1e-12)
    best = held.where((p >= LEAST_SHARE) & (F.col("p") >= LEAST_EXAMPLES)).select("word", lead.alias("lead"))
    words = [r[0] for r in best.where(F.col("lead") >= LEAST_LEAD).orderBy(F.desc("lead"), "word").limit(WORDS).collect()]
    known = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    rows = sample.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    column = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(rows), len(words)), np.float32)
    for i, r in enumerate(rows):
        x[i, [column[w] for w in r.words]] = 1
    is_toxic = np.array([r.toxic == 1 for r in rows])
    weights, bias = fit_nnpu(x[is_toxic], x[~is_toxic], float(prior))
    return Model(dict(zip(words, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a column ``out``: 0 to 1, higher for texts that are likelier toxic;
    0.5 and above count as toxic. A column of that name is replaced.

    The whole text counts and nothing else. Null and empty texts get the score of a text
    without known words.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        held = (weights.keys() & features(t) for t in texts)
        sums = np.array([bias + sum(weights[w] for w in sorted(h)) for h in held], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn(out, score(F.col(text_col)))
