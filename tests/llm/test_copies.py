"""Duplicate texts, lines and vectors against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from pitwall.config import Scratch
from pitwall.llm import near_lines
from pitwall.llm.exact_copies import exact_copies, text_digest
from pitwall.llm.graph import connected_components
from pitwall.llm.membership import key_filter
from pitwall.llm.near_lines import drop_near_lines
from pitwall.llm.near_texts import _may_link, _sketch, near_duplicates
from pitwall.llm.near_vectors import near_vectors

DOC = "doc_id long, text string, source string, score double"


def _components(n: int, linked) -> list[int]:
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if root[a] != root[b] and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def _edited(words: list[str], rng: random.Random, edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up families of near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(30)]
    texts: list[str | None] = [None, "", " \n\t", "one two", "ONE  two", "three"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 40, 150]))]
        texts += [" ".join(_edited(base, rng, rng.randrange(6))) for _ in range(8)]
        texts.append(" ".join(base[:20] + passage))
    texts.append("long " * 3 + " ".join(f"x{i}" for i in range(30_000)))
    texts.append(texts[-1] + " end")
    return [(i, t, "s", 0.5) for i, t in enumerate(texts)]


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(205, 206), (206, 207), (207, 205), (9, 9)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 205: 205, 206: 205, 207: 205}


def test_near_texts_equal_brute_force(spark, corpus):
    sets = []
    for _, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(1, len(words))))})
    want = _components(len(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = near_duplicates(spark.createDataFrame(corpus, DOC), 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), want[i]) for i, s in enumerate(sets)]


def test_near_texts_of_repeated_null_and_no_rows(spark):
    text = "a b c d e f g"
    rows = [(5, text, None, None), (5, text, None, None), (None, text, None, None), (7, None, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, 5), (5, 5), (5, 5), (7, 7)]
    assert near_duplicates(spark.createDataFrame([], DOC)).count() == 0


def test_sketches_rule_out_chance_matches_only():
    rng = np.random.default_rng(4)

    def member(x: np.ndarray) -> list[dict]:
        return [{"n": len(x), "sketch": _sketch(x)}]

    for n in (1, 3, 20, 64, 65, 500, 3_000):
        base = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        for extra in range(0, int(n * 0.17) + 1, max(1, n // 20)):  # n / (n + extra) is 0.85 or more
            longer = np.concatenate([base, rng.integers(0, 1 << 63, extra).astype(np.uint64)])
            assert 100 * n < 85 * (n + extra) or _may_link(member(base), member(longer), 85)
        assert _may_link(member(base) * 2, None, 85) and not _may_link(member(base), None, 85)
    # Five shared shingles of 500 leave no room for a link, so neither text is read again.
    other = np.concatenate([base[:5], rng.integers(0, 1 << 63, 495).astype(np.uint64)])
    assert not _may_link(member(base[:500]), member(other), 85)


def test_key_filter_keeps_every_key_and_few_others(spark):
    keys = spark.createDataFrame([(None,), *[(i * 1_000,) for i in range(1_000)]], "k long")
    rows = spark.range(1_000_000).selectExpr("id as k").union(spark.sql("select cast(null as bigint)"))
    found = rows.where(key_filter(keys, "k")(rows.k))
    assert found.where("k is null or k % 1000 = 0").count() == 1_001
    assert found.count() < 2_000


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["Same É", "same É", "same é", None, "", "same e", "x" * 50_000, "x" * 50_000 + "y", "X" * 50_000]
    docs = spark.createDataFrame([(i, t, "s", 1.0) for i, t in enumerate(texts)] + [(8, "X" * 50_000, "s", 1.0)], DOC)
    docs = docs.withColumn("digest", text_digest(docs.text))
    rows = exact_copies(docs, carry=["digest"]).collect()
    keep = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert keep == {0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (8, 3), 7: (7, 1), 8: (8, 3)}
    assert sum(r.kept for r in rows) == 6 and len(rows) == 10
    assert {r.digest for r in rows if r.doc_id < 2} == {hashlib.sha256("same É".encode()).hexdigest()}
    assert exact_copies(spark.createDataFrame([], DOC)).count() == 0


def test_lines_equal_brute_force(spark, corpus):
    rng = random.Random(5)
    docs, pool = [], [" ".join(_edited([f"v{i}" for i in range(40 * k, 40 * k + 40)], rng, 1)) for k in range(8)]
    for i in range(25):
        lines = [" ".join(_edited(rng.choice(pool).split(), rng, rng.randrange(3))) for _ in range(4)]
        docs.append((i, "\n".join([*lines, "", "the end", f"own {i} words of line {i * i}"]), "s", 0.0))
    docs += [(90, None, "s", 0.0), (91, "", "s", 0.0), (0, docs[0][1], "s", 0.0)]
    seen, want = [], {}
    for i, text, *_ in docs[:-3]:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            tokens = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(1, len(words))))}
            if not tokens or not any(100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen):
                kept.append(line)
            seen.append(tokens or {None})
        want[i] = "\n".join(kept)
    rows = drop_near_lines(spark.createDataFrame(docs, DOC)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.text for r in rows} == {**want, 90: None, 91: ""}
    assert [r.text for r in rows if r.doc_id == 0] == [want[0]] * 2
    assert drop_near_lines(spark.createDataFrame([], DOC)).count() == 0


def test_lines_alike_by_chance_make_no_pairs(spark, monkeypatch):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abcde") for _ in range(40)) for _ in range(400)]
    pairs, write = [], Scratch.write

    def counted(self, df):
        table = write(self, df)
        if "to_head" in table.columns:
            pairs.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "write", counted)
    rows = drop_near_lines(spark.createDataFrame([(i, t, "s", 0.0) for i, t in enumerate(lines)], DOC)).collect()
    assert sum(r.n_removed for r in rows) == 0
    assert len(pairs) == 1 and pairs[0] < 10


def test_a_large_family_of_lines_does_not_make_all_its_pairs(spark, monkeypatch):
    rng = random.Random(9)
    base = [f"b{i}" for i in range(100)]
    lines = [" ".join(_edited(base, rng, rng.randrange(4))) for _ in range(500)]
    sets = [{tuple(line.split()[k : k + 5]) for k in range(96)} for line in lines]
    want = [any(100 * len(s & t) >= 80 * len(s | t) for t in sets[:i]) for i, s in enumerate(sets)]
    pairs, write, verified = [], Scratch.write, near_lines._verified

    def written(self, df):
        table = write(self, df)
        if "to_head" in table.columns:
            pairs.append(table.count())
        return table

    def compared(asked, *args):
        pairs.append(asked.count())
        return verified(asked, *args)

    monkeypatch.setattr(Scratch, "write", written)
    monkeypatch.setattr(near_lines, "_verified", compared)
    rows = drop_near_lines(spark.createDataFrame([(i, t, "s", 0.0) for i, t in enumerate(lines)], DOC)).collect()
    assert [r.n_removed for r in sorted(rows)] == want
    assert 5 < want.count(False) and sum(pairs) < 20 * len(lines)


def test_short_lines_stay_once(spark):
    texts = ["Read more\n\none two three four\nmore", "read  more\n\nread\none two three\nONE two three four", "more\nmore read"]
    rows = drop_near_lines(spark.createDataFrame([(i, t, "s", 0.0) for i, t in enumerate(texts)], DOC)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "\nread\none two three", 2: "more read"}


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("pitwall.llm.near_vectors.CELL_VECTORS", 20)
    monkeypatch.setattr("pitwall.llm.near_vectors.BLOCK_VECTORS", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 6))
    x = (base[rng.integers(0, 12, 160)] + 0.25 * rng.normal(size=(160, 6))).astype(np.float32)
    x[10:14] = x[9]
    rows = [(i, v.tolist(), i % 2, "extra") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows += [(200 + i, v, 0, None) for i, v in enumerate(odd)] + [(300, x[0].tolist(), None, None)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.add.outer(np.arange(160), np.arange(160)) % 2 == 0)
    want = _components(160, lambda a, b: near[a, b])
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert got == {
        **{i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in range(160)},
        **{i: (0, i, True) for i in [*range(200, 207), 300]},
    }
