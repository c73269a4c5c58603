"""Document quality from lines: a linear-chain conditional random field.

Every line is labelled good or bad. What a line looks like (its letters, capitals, symbols,
word lengths, repeated words) is measured, together with the lines before and after it, and
neighbouring lines tend to share a label. Forward-backward sums give each line's probability
of being good; weighted by length they add up to the quality of the document.

Only whole documents carry labels to learn from. A bad document may hold good lines, such as
a licence notice, so its lines are first compared with those of good documents one by one,
and those that look good are learned as good.

Forward and backward messages are products of one 2 x 2 matrix per line. They are computed by
doubling over all lines of many documents at once; the matrix of a document's first line
ignores what came before, so documents do not mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.llm.shingles import mix, text_blocks, word_hashes

# The model is fitted on windows of at most WINDOW lines of at most FIT_DOCUMENTS labelled
# documents, chosen by a hash of their ids, and on at most FIT_WINDOWS windows.
FIT_DOCUMENTS, FIT_WINDOWS, WINDOW = 6_000, 10_000, 64
# Each measure is cut into ranges at these quantiles of the fitted lines: finely at both ends,
# since bad lines are rare and extreme.
CUTS = (0.005, 0.02, 0.05, 0.125, 0.25, 0.5, 0.75, 0.875, 0.95, 0.98, 0.995)
RANGES = len(CUTS) + 1
MEASURES = 9

_CLASSES = {
    "letter": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "capital": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "blank": [9, 10, 11, 12, 13, 32],
    "sentence": [ord(c) for c in ".,;:?'\"()-"],
}
_TABLE = np.zeros((len(_CLASSES), 256), np.int32)
for _row, _members in zip(_TABLE, _CLASSES.values(), strict=True):
    _row[_members] = 1


def line_measures(lines: pa.Array) -> np.ndarray:
    """(lines x measures) what each line looks like; all 0 for an empty one."""
    n = len(lines)
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + n + 1].astype(np.int64)
    size = offsets[1:] - offsets[:-1]
    data = lines.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    sums = np.zeros(len(raw) + 1, np.int64)
    held = []
    for table in _TABLE:
        np.cumsum(table[raw], out=sums[1:])
        held.append(sums[edges[1:]] - sums[edges[:-1]])
    letter, capital, digit, blank, sentence = held
    seen = size - blank

    words, bounds = word_hashes(lines)
    count = np.diff(bounds)
    line = np.repeat(np.arange(n), count)
    _, first = np.unique(mix(words ^ mix(line.astype(np.uint64))), return_index=True)
    distinct = np.bincount(line[first], minlength=n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])

    some, some_words = np.maximum(seen, 1), np.maximum(count, 1)
    return np.stack([
        np.log2(1 + size), letter / some, capital / np.maximum(letter, 1), digit / some, sentence / some,
        (seen - letter - digit - sentence) / some, seen / some_words,
        (count - distinct) / some_words, np.bincount(line[again], minlength=n) / some_words,
    ], axis=1).astype(np.float32)


def _lines_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and where each text's lines begin, plus the total."""
    split = pc.split_pattern(texts, "\n")
    return split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)


class Model(NamedTuple):
    """Limits of the ranges, the weight of each range for a line and its neighbours, the
    weights of pairs of labels, and how the good share of a text becomes its score."""

    limits: np.ndarray  # measures x (RANGES - 1)
    weights: np.ndarray  # 3 * measures * (RANGES + 1), towards bad
    pairs: np.ndarray  # 2 x 2, from label to label; 0 is good
    slope: float
    shift: float


def _features(measures: np.ndarray, limits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(lines x 3 * measures) which weights count for each line: those of its own ranges and
    of its neighbours'; a missing neighbour has a range of its own."""
    n, m = measures.shape
    own = np.stack([np.searchsorted(limits[k], measures[:, k], side="right") for k in range(m)], axis=1)
    before, after = np.full_like(own, RANGES), np.full_like(own, RANGES)
    same = ~first[1:]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.concatenate([own, before, after], axis=1) + np.arange(3 * m) * (RANGES + 1)


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of each matrix with at least the ``longest`` - 1 before it, scaled."""
    done, width = steps, 1
    while width < longest and width < len(steps):
        joined = np.matmul(done[:-width], done[width:])
        joined /= joined.max(axis=(1, 2), keepdims=True)
        done = np.concatenate([done[:width], joined])
        width *= 2
    return done


def marginals(badness: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lines x 2, lines x 2 x 2): the probability of each line's label, and of its label
    together with the one before (0 for a document's first line).

    ``badness`` is how much more each line by itself looks bad than good (log-odds).
    """
    n = len(badness)
    starts = np.flatnonzero(first)
    longest = int(np.diff(np.append(starts, n)).max())
    own = np.exp(np.stack([np.minimum(-badness, 0), np.minimum(badness, 0)], axis=1))
    steps = np.exp(pairs - pairs.max())[None] * own[:, None, :]
    steps[first] = own[first][:, None, :]
    ahead = _products(steps, longest).sum(axis=1)
    ahead /= ahead.sum(axis=1, keepdims=True)
    # What follows a line is the product of the next lines' matrices, read from the end.
    following = np.concatenate([steps[1:], np.ones((1, 2, 2))])
    behind = _products(following[::-1].transpose(0, 2, 1), longest)[::-1].sum(axis=1)
    behind /= behind.sum(axis=1, keepdims=True)
    node = ahead * behind
    edge = np.zeros((n, 2, 2))
    edge[1:] = ahead[:-1, :, None] * steps[1:] * behind[1:, None, :]
    edge[first] = 0
    return node / node.sum(axis=1, keepdims=True), edge / np.maximum(edge.sum(axis=(1, 2), keepdims=True), 1e-300)


def fit_chain(index: np.ndarray, first: np.ndarray, bad: np.ndarray, size: int, rounds: int = 150, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """(weights, pairs) of the chain that make the labels ``bad`` of all lines likeliest."""
    theta, m, v = (np.zeros(size + 4) for _ in range(3))
    same = np.flatnonzero(~first)
    seen_pairs = np.bincount(2 * bad[same - 1] + bad[same], minlength=4)
    for step in range(1, rounds + 1):
        node, edge = marginals(theta[index].sum(axis=1), theta[size:].reshape(2, 2), first)
        miss = np.repeat(node[:, 1] - bad, index.shape[1])
        grad = np.append(np.bincount(index.ravel(), miss, size), edge.sum(axis=0).ravel() - seen_pairs)
        grad = grad / len(bad) + 1e-4 * theta
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:size], theta[size:].reshape(2, 2)


def _good_share(node: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per document the share of its length in good lines; 1 for one without length."""
    total = np.add.reduceat(weight, starts)
    return np.where(total > 0, np.add.reduceat(node[:, 0] * weight, starts) / np.maximum(total, 1e-9), 1.0)


def _line_labels(index: np.ndarray, doc_bad: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """1 for lines of bad documents that look unlike those of good ones, and at least for
    the worst line of each bad document."""
    n, own = len(index), index[:, : index.shape[1] // 3]
    counts = np.diff(np.append(starts, n))
    guess = np.repeat(doc_bad, counts)
    if not guess.any() or guess.all():
        return guess
    weights, _ = fit_chain(own, np.ones(n, bool), guess, size)
    badness = weights[own].sum(axis=1)
    worst = np.repeat(np.maximum.reduceat(badness, starts), counts)
    return (guess == 1) & ((badness >= 0) | (badness == worst))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit a :class:`Model` on documents that ``labels`` marks good (1) or bad (0).

    Null ids, labels and texts are ignored; an id with several labels counts by its least.
    Without a document of each kind, every text gets the same score.
    """
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        (1 - F.min(label_col)).cast("int").alias("bad")
    )
    known = marks.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(chosen, "id").select("id", "bad", "text").mapInArrow(_windows, "id string, part int, bad int, measures binary")
    sample = materialize(rows).orderBy(F.xxhash64("id", "part"), "id", "part").limit(FIT_WINDOWS).collect()
    bad = np.array([r.bad for r in sample], int)
    if not bad.any() or bad.all():
        return Model(np.zeros((MEASURES, RANGES - 1)), np.zeros(3 * MEASURES * (RANGES + 1)), np.zeros((2, 2)), 0.0, -5.0 if bad.any() else 5.0)
    parts = [np.frombuffer(r.measures, np.float32).reshape(-1, MEASURES) for r in sample]
    measures = np.concatenate(parts)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    first = np.zeros(len(measures), bool)
    first[starts] = True
    limits = np.quantile(measures, CUTS, axis=0).T
    index = _features(measures, limits, first)
    size = 3 * MEASURES * (RANGES + 1)
    weights, pairs = fit_chain(index, first, _line_labels(index, bad, starts, size).astype(int), size)
    node, _ = marginals(weights[index].sum(axis=1), pairs, first)
    share = _good_share(node, np.exp2(measures[:, 0]) - 1, starts)
    return Model(limits, weights, pairs, *_fit_score(share, 1 - bad))


def _fit_score(share: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """(slope, shift) of the logistic curve from good share to label, by Newton's method."""
    x = np.stack([share, np.ones(len(share))], axis=1)
    theta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        theta -= np.linalg.solve(curve, x.T @ (p - good) + 1e-2 * theta)
    return float(theta[0]), float(theta[1])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The measures of all lines of each text, in windows."""
    for batch in batches:
        ids, bad = batch.column("id").cast(pa.string()).to_pylist(), batch.column("bad").to_pylist()
        rows = []
        for at, to in text_blocks(batch.column("text")):
            lines, begins = _lines_of(batch.column("text").slice(at, to - at))
            measures = line_measures(lines)
            for i, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True), at):
                rows += [(ids[i], k, bad[i], measures[a + k : min(b, a + k + WINDOW)].tobytes()) for k in range(0, b - a, WINDOW)]
        names, kinds = ["id", "part", "bad", "measures"], [pa.string(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def text_quality(texts: pa.Array, model: Model) -> np.ndarray:
    """The score of each text, 0 to 1; a null or empty text scores as if all were good."""
    scores = []
    for at, to in text_blocks(texts):
        lines, begins = _lines_of(texts.slice(at, to - at).fill_null(""))
        measures = line_measures(lines)
        first = np.zeros(len(lines), bool)
        first[begins[:-1]] = True
        badness = model.weights[_features(measures, model.limits, first)].sum(axis=1)
        node, _ = marginals(badness, model.pairs, first)
        scores.append(_good_share(node, np.exp2(measures[:, 0]) - 1, begins[:-1]))
    share = np.concatenate(scores) if scores else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(model.slope * share + model.shift, -30, 30)))


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a column ``out``: 0 to 1, higher for texts that are likelier good. A
    column of that name is replaced. The whole text counts and nothing else."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_quality(pa.array(texts, pa.string()), model))

    return docs.withColumn(out, F.pandas_udf(score, "double")(F.col(text_col)))
