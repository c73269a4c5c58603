"""Values of the corpus jobs against plain rewrites, on small made-up documents.

All texts and credentials here are invented for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import groupby

import pytest

from pitwall.llm import queries
from pitwall.llm.secret_spans import find_secrets, fit_ratio, transitions

VALUE = set(string.ascii_letters + string.digits + "+/_.=-")
KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    parts = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", "é", "\n", " ", "  ", ":", "=", "'", '"', "abcdef", "x1+/_.=-y2", "short",
             "AKIA", "AKIA" + "Q7" * 9, "AKIA" + "Z" * 15, "0f" * 12, "a" * 23, "deadbeef" * 4, "漢字", "İ", "plain words", "\t"]
    rows: dict[int, str | None] = {i: "".join(rng.choices(parts, k=rng.randrange(1, 14))) for i in range(300)}
    rows |= {300: None, 301: "", 302: "Same É", 303: "same É", 304: "same é", 305: "w " * 30_000 + "token=abcdefgh", 306: "W " * 30_000 + "TOKEN=abcdefgh"}
    return rows


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ["b", "a", "é", "Z", None][i % 5]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_equal_documents(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_lower(text)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = queries.equal_documents(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want and len(rows) == len(texts)


def _assigned(text: str) -> list[tuple[int, int]]:
    """Values behind a keyword, found by reading on from every place."""
    found, at = [], 0
    while at < len(text):
        key = next((k for k in KEYS if _lower(text[at: at + len(k)]) == k), None)
        end = at + len(key or "")

        def skip(chars: str, most: int, end: int) -> int:
            while most and end < len(text) and text[end] in chars:
                end, most = end + 1, most - 1
            return end

        end = skip(" ", -1, skip("\"'", 1, end))
        if key is None or end == len(text) or text[end] not in ":=":
            at += 1
            continue
        begin = end = skip("\"'", 1, skip(" ", -1, end + 1))
        while end < len(text) and text[end] in VALUE:
            end += 1
        if end == begin:
            at += 1
            continue
        if end - begin >= 6:
            found.append((at, end))
        at = end
    return found


def _runs(text: str, chars: str) -> list[tuple[int, int]]:
    at, out = 0, []
    for inside, run in groupby(text, lambda c: c in chars):
        n = len(list(run))
        out += [(at, at + n)] if inside else []
        at += n
    return out


def test_document_secrets(spark, folder, texts):
    want = {}
    for i, text in texts.items():
        text = text or ""
        access = [(a + text[a:b].index("AKIA"), b) for a, b in _runs(text, string.ascii_uppercase + string.digits) if "AKIA" in text[a:b]]
        spans = {"assign": _assigned(text), "access": [s for s in access if s[1] - s[0] >= 20],
                 "hex": [s for s in _runs(text, "0123456789abcdef") if s[1] - s[0] >= 24]}
        listed = sorted((a, rank, f"{kind}:{a}:{b}") for rank, (kind, found) in enumerate(spans.items()) for a, b in found)
        want[i] = (*map(len, spans.values()), hashlib.sha256(",".join(s for _, _, s in listed).encode()).hexdigest())
    rows = queries.document_secrets(spark, folder).collect()
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows}
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert all(sum(v[k] for v in want.values()) > 5 for k in range(3))


def test_mixed_documents(spark, folder, texts):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    names = ["Z", "a", "b", "é", None]
    source = {i: ["b", "a", "é", "Z", None][i % 5] for i in texts}
    total = {s: sum(size[i] for i in texts if source[i] == s) for s in names}
    weight, target, rest = {s: 1 + k % 3 for k, s in enumerate(names)}, {}, Fraction(sum(size.values()))
    while len(target) < len(names):
        open_ = {s: rest * weight[s] / sum(w for n, w in weight.items() if n not in target) for s in names if s not in target}
        over = [s for s, share in open_.items() if share > 3 * total[s]]
        target |= {s: Fraction(3 * total[s]) for s in over} if over else open_
        rest = sum(size.values()) - sum(target[s] for s in target)
    rows = {r.doc_id: r for r in queries.mixed_documents(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert (r["size"], r.source_size) == (size[i], total[source[i]]) and 0 <= r.taken <= 3 * size[i]
        assert r.target == pytest.approx(float(target[source[i]]), abs=1)


def test_random_strings_are_told_from_held_out_names(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("bcdfglmnprstvw") + rng.choice("aeiou") for _ in range(rng.randrange(2, 5))) for _ in range(400)]
    letters = string.ascii_letters + string.digits

    def name() -> str:
        parts = rng.choices(words, k=5)
        return rng.choice(["_".join(parts), "/".join(parts), "-".join(parts), parts[0] + "".join(map(str.title, parts[1:])), "_".join(parts).upper()])

    model = fit_ratio(transitions(["".join(rng.choices(letters, k=32)) for _ in range(2_000)]), transitions([name() for _ in range(20_000)]))
    rows = [(i, name()) for i in range(1_000)] + [(i, "".join(rng.choices(letters, k=24))) for i in range(1_000, 2_000)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model).where("exists(spans, s -> s.kind = 'random')")
    caught = {r.doc_id for r in found.collect()}
    assert sum(i < 1_000 for i in caught) <= 2 and sum(i >= 1_000 for i in caught) >= 980
