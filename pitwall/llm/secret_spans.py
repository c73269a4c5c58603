"""Secrets in texts: known shapes, and random strings told apart by Markov models.

Passwords behind a keyword, access keys and long hexadecimal strings are found by their
shape. What these rules miss is found by its characters: one Markov model holds how
characters follow each other in random strings, another in ordinary words and
identifiers, and a string whose log-likelihood ratio is high enough is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pattern, group whose length counts, and least length, in order of precedence.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2, 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*RULES, "random")
# Words of the first rule; a text without them needs no search.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Strings that the models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Words and identifiers that show how ordinary strings are built.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
# Evidence, in nats, for random over ordinary characters.
LEAST_RATIO = 25.0

_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Characters that join words in paths and names, and say nothing of how the words are built.
_JOINTS = [_ALPHABET.index(c) for c in b"+/_=-"]
_N = len(_ALPHABET) + 1
_CLASS = np.full(256, _N - 1, np.int64)
_CLASS[np.frombuffer(_ALPHABET, np.uint8)] = np.arange(len(_ALPHABET))


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every match of the rules, by start, then kind."""
    found = []
    low = text.lower()
    for rank, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if (kind == "assign" and not any(k in low for k in KEYWORDS)) or (kind == "access" and "AKIA" not in text):
            continue
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character class follows each other one, as a flat matrix. A string
    ends with the class of all characters outside the alphabet."""
    codes = _CLASS[np.frombuffer("\n".join(strings).encode("ascii", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N) if len(codes) > 1 else np.zeros(_N * _N, np.int64)


def fit_ratio(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each transition, from the transition counts of labelled
    samples. One is added to every count. Transitions to and from characters that join words
    are no evidence for either side."""

    def log_share(counts: np.ndarray) -> np.ndarray:
        counts = counts.reshape(_N, _N)[:-1, :-1] + 1.0
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    ratio = log_share(random) - log_share(ordinary)
    ratio[_JOINTS, :] = ratio[:, _JOINTS] = 0.0
    return ratio


def ratio_of(string: str, model: np.ndarray) -> float:
    """Sum of the log-likelihood ratios of the string's transitions."""
    codes = _CLASS[np.frombuffer(string.encode(), np.uint8)]
    return float(model[codes[:-1], codes[1:]].sum())


def _others(text: str, spans: list[tuple[int, int, str]]) -> list[re.Match]:
    """Candidates that no rule has matched. ``spans`` are in order of their start."""
    free, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # Spans that start before this candidate ends: the furthest end tells if one overlaps it.
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= m.start():
            free.append(m)
    return free


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _N * _N), np.int64)
    for batch in batches:
        random: list[str] = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            at, ordinary = 0, []
            for a, b, kind in rule_spans(text):
                random.append(RULES[kind][0].match(text, a)[RULES[kind][1]])
                ordinary += ORDINARY.findall(text, at, a) if at < a else []
                at = max(at, b)
            counts[0] += transitions(ordinary + ORDINARY.findall(text, at))
        counts[1] += transitions(random)
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(counts), pa.list_(pa.int64()))], ["label", "counts"])


def sample_counts(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Transition counts of (random, ordinary) strings over all of ``docs``.

    Labels come from the rules: what they match are samples of random strings, and the
    words and identifiers between those matches are samples of ordinary ones. Only sums of
    a fixed size leave the tasks.
    """
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_samples, "label int, counts array<long>")
    sums = counted.select("label", F.posexplode("counts").alias("cell", "n")).groupBy("label", "cell").agg(F.sum("n").alias("n"))
    out = np.zeros((2, _N * _N), np.int64)
    for label, cell, n in sums.where("n > 0").collect():
        out[label, cell] = n
    return out[1], out[0]


def _find(model: np.ndarray, least: float):
    kind_of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = rule_spans(text)
                more = [(m.start(), m.end(), "random") for m in _others(text, spans) if ratio_of(m[0], model) >= least]
                spans = sorted(spans + more, key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, kind_of)], ["id", "spans"])

    return run


def find_secrets(
    docs: DataFrame, model: np.ndarray, least_ratio: float = LEAST_RATIO, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, structs of ``start``, ``end``
    (characters, end exclusive) and ``kind``, ordered by start, then kind.

    ``model`` comes from :func:`fit_ratio`. Matches of the rules are always reported; the
    models add strings of kind ``random`` that overlap none of them. A null or empty text
    has no spans. Whole texts are searched, and repeated rows each give a row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, spans array<struct<start:long,end:long,kind:string>>"
    return rows.mapInArrow(_find(model, least_ratio), schema).withColumnRenamed("id", id_col)
