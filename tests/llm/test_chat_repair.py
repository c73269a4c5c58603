"""The cheapest repair of a conversation, against a search through all lists of edits.

All chats here are made up for the test.
"""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm.chat_repair import cheapest_edits, repair_conversations
from pitwall.llm.queries import repaired_digests

SCHEMA = "conv_id bigint, turn int, role string, text string"


def brute_force(pattern: str) -> tuple[int, str]:
    """All lists of edits with up to two inserts between rows, by (cost, edits)."""
    best = None
    inserts = ["", "I", "II"]
    for choice in itertools.product("DKR", repeat=len(pattern)):
        for added in itertools.product(inserts, repeat=len(pattern) + 1):
            edits = added[0] + "".join(c + a for c, a in zip(choice, added[1:]))
            cost, roles, at = 0, "", 0
            for e in edits:
                row = "" if e == "I" else pattern[at]
                at += e != "I"
                if e == "D":
                    cost += 3
                    continue
                if row == "x":
                    break
                cost += (e in "IR") * 2 + row.isupper()
                roles += row.lower() if e == "K" else "ua"[roles[-1:] == "u"]
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, edits) < best):
                    best = (cost, edits)
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_of_every_short_pattern(length):
    for rows in itertools.product("uasoUASOx", repeat=length):
        pattern = "".join(rows)
        assert cheapest_edits(pattern) == brute_force(pattern), pattern


@pytest.mark.parametrize("pattern", ["uuas", "suxa", "aauU", "osua", "uAuA", "xuuo"])
def test_cheapest_edits_of_longer_patterns(pattern):
    assert cheapest_edits(pattern) == brute_force(pattern)


def test_long_conversations_are_solved():
    assert cheapest_edits("u" * 4000)[0] == 4000
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10001)
    assert cheapest_edits("aU" * 2500)[0] < 5010


def test_faults_and_repair(spark):
    turns = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello."),
        (1, 1, "assistant", "Hello."), (1, 4, "user", "And then"), (1, 5, "user", " \t"),
        (2, None, None, None), (2, None, "user", "é!"),
        (3, 3, "tool", "Result 7."), (3, 4, "assistant", "Seven."),
        (None, 1, "user", "Who am I?"), (None, 2, "assistant", "No id."),
    ]
    rows = spark.createDataFrame(turns, SCHEMA).withColumns({"rows": F.lit(1), "_again": F.lit(True)})
    others = spark.createDataFrame([(1,), (4,)], "conv_id bigint")
    got = {r.conv_id: r for r in repair_conversations(rows, others).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    # Keeping the cut-off question costs 1 and needs an answer for 2; dropping it costs 3.
    assert (one.cost, one.audit) == (9, "KKKDDD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 5, "DKI")
    assert [tuple(t) for t in got[2].repaired] == [("user", "é!"), ("assistant", "")]
    assert (got[3].cost, got[3].audit) == (2, "RK") and got[3].repaired[0].role == "user"
    assert (got[4].cost, got[4].audit, got[4].repaired, got[4].gaps) == (0, "", [], 0)
    assert (got[None].cost, got[None].audit) == (0, "KK")


def test_digests_of_many_conversations(spark):
    import hashlib

    turns = [(c, t, ("user", "assistant")[t % 2], f"Text {t} of {c}.") for c in range(50) for t in range(4)]
    rows = spark.createDataFrame(turns, SCHEMA)
    got = {r.conv_id: r for r in repaired_digests(rows, rows).collect()}
    for c in range(50):
        text = "\n".join(f"{r}:{x}" for k, _, r, x in turns if k == c)
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    empty = repaired_digests(rows.limit(0), rows.select("conv_id").limit(1)).first()
    assert (empty.audit, empty.cost, empty.repaired_sha256) == ("", 0, hashlib.sha256(b"").hexdigest())
    assert repair_conversations(rows.limit(0)).count() == 0
