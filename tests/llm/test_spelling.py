"""Spelling variants against a comparison of all pairs of words.

The words and texts are made up for the test.
"""

from __future__ import annotations

import random

from pitwall.llm.spelling import minimal_acceptor, one_edit_pairs, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    forms, out = {}, {}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts[forms[w]] if forms[w] else None)
    return out


def accepts(states, word):
    state = states[-1]
    for c in word:
        if c not in state[1]:
            return False
        state = states[state[1][c]]
    return state[0]


def test_acceptor_is_exact_and_minimal():
    words = sorted({"tap", "taps", "top", "tops", "", "stop"})
    states = minimal_acceptor(words)
    assert all(accepts(states, w) for w in words)
    assert not any(accepts(states, w) for w in ("t", "ta", "tapss", "sto", "stops"))
    # Initial, after "t", after "ta" or "to", after "tap" or "top", end, after "s" and "st".
    assert len(states) == 8
    assert not accepts(minimal_acceptor([]), "a") and accepts(minimal_acceptor(["x" * 50_000]), "x" * 50_000)


def test_pairs_are_found_once():
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("aab", k=rng.choice([4, 5]))) for _ in range(60)})
    short = [w for w in words if len(w) == 4]
    got = list(one_edit_pairs(short, words))
    assert len(got) == len(set(got))
    want = {(a, b) for a in short for b in words if one_edit_apart(a, b) and (len(b) == 5 or a < b)}
    assert set(got) == want


def test_variants_match_brute_force(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("aabé", k=rng.choice([6, 7, 7, 8, 9]))) for _ in range(300)]
    texts = [(i, " ".join(rng.choices(words, [1 / (k + 1) ** 2 for k in range(300)], k=400)), None) for i in range(20)]
    texts += [(50, None, "x"), (51, "", "x"), (None, "ABAABAA abaabaa,ÉÉÉÉÉÉÉ 1éééééééé1éééééééé" + "z" * 9000, "x")]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(texts, "doc_id int, text string, word string"), ratio=3).collect()}
    counts: dict[str, int] = {}
    for _, text, _ in texts:
        for w in (text or "").replace(",", " ").replace("1", " ").split():
            w = "".join(c.lower() if c.isascii() else c for c in w)
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    want = brute_force(counts, 3)
    assert got == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("short words only",), (None,)], "text string")).count() == 0
