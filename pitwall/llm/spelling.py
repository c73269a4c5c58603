"""Spelling variants: rare words one edit away from a much more frequent word.

The vocabulary is searched by finite-state composition. An acceptor of words is composed with
a transducer that makes one edit and with an acceptor again: a pair of words that the result
accepts is one edit apart.

One acceptor of all words would not fit a large vocabulary, so the composition is divided by
its initial states. One edit leaves either the first or the last half of a word as it is.
Words of one length that share a half are accepted from the same state, that after the shared
half, read forwards or backwards. Each such group gets its own small minimal acceptors.
A group holds a word at most once, however often it is written; frequent words weigh nothing
extra, and longer words share longer halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize

# A run of the basic and accented Latin letters.
LETTERS = "A-Za-z\\u00C0-\\u00FF"

State = tuple[bool, dict[str, int]]  # whether a word may end here, and the next states

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: how often each word occurs in all texts. Words are maximal runs of Latin
    letters with A-Z lower-cased; shorter and rarer ones are left out."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", _UPPER, _UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def minimal_acceptor(words: list[str]) -> list[State]:
    """The states of the smallest automaton that accepts just ``words`` (sorted, distinct);
    the last state is the initial one."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
    last = ""

    def close(depth: int) -> None:
        """Settle the states of the last word below ``depth``; equal ones become one."""
        while len(path) > depth + 1:
            (final,), arcs = path.pop()
            state = known.setdefault((final, *arcs.items()), len(states))
            if state == len(states):
                states.append((final, arcs))
            path[-1][1][last[len(path) - 1]] = state

    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared)
        path += [([False], {}) for _ in word[shared:]]
        path[-1][0][0] = True
        last = word
    close(0)
    states.append((path[0][0][0], path[0][1]))
    return states


def one_edit_pairs(short: list[str], words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs (a, b) with ``a`` in ``short`` and ``b`` in ``words`` that differ by one replaced
    character, or by one more in ``b``. Both lists are sorted and distinct, ``words`` holds all
    of ``short``, and a replacement is listed once, the smaller character first.
    """
    left, right = minimal_acceptor(short), minimal_acceptor(words)
    # States of the composition: both words' states, and whether the edit was made. An added
    # character may not repeat right after it, so that a pair is found at one place only.
    stack: list[tuple[int, int, bool, str, str, str]] = [(len(left) - 1, len(right) - 1, False, "", "", "")]
    while stack:
        a, b, edited, barred, said, heard = stack.pop()
        (a_ends, a_arcs), (b_ends, b_arcs) = left[a], right[b]
        if edited and a_ends and b_ends:
            yield said, heard
        for c, to in a_arcs.items():
            if c in b_arcs and c != barred:
                stack.append((to, b_arcs[c], edited, "", said + c, heard + c))
            if not edited:
                stack += [(to, other, True, "", said + c, heard + d) for d, other in b_arcs.items() if c < d]
        if not edited:
            stack += [(a, other, True, d, said, heard + d) for d, other in b_arcs.items()]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of each group: its near words there, and the most frequent of them."""
    for batch in batches:
        out: list[tuple[str, int, int, str]] = []
        for group in batch.to_pylist():
            length, half, backwards = group["length"], group["length"] // 2, group["backwards"]
            counts = {w["word"]: w["n"] for w in group["words"]}
            shared = length - half if backwards else half
            # What is left of each word after the shared half, in reading direction.
            rest = {(w[::-1] if backwards else w)[shared:]: w for w in counts}
            words = sorted(rest)
            best: dict[str, list] = {}
            for a, b in one_edit_pairs([r for r in words if len(r) == length - shared], words):
                a, b = rest[a], rest[b]
                # Pairs with the same first half belong to the forward group.
                if backwards and a[:half] == b[:half]:
                    continue
                for word, other in ((a, b), (b, a)):
                    found = best.setdefault(word, [0, (0, "")])
                    found[0] += 1
                    found[1] = min(found[1], (-counts[other], other))
            out += [(word, near, -n, form) for word, (near, (n, form)) in best.items()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """``word, n_near, form_n, form`` for every word of ``words`` (word, n) with another one
    edit away: how many there are, and the most frequent (of ties, the smallest)."""
    size = F.char_length("word")
    # With words of its own length and one more; and as the longer one of a pair.
    placed = words.withColumn("length", F.explode(F.array(size, size - 1))).where(F.col("length") >= least_length)
    half = F.floor(F.col("length") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(False).alias("backwards"), F.left("word", half).alias("shared")),
        F.struct(F.lit(True).alias("backwards"), F.right("word", F.col("length") - half).alias("shared")),
    )
    groups = (
        placed.select("word", "n", "length", F.explode(sides).alias("side"))
        .groupBy("length", "side.backwards", "side.shared")
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
        .where(F.size("words") > 1).select("length", "backwards", "words")
    )
    found = groups.mapInArrow(_near, "word string, n_near bigint, form_n bigint, form string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    ).select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Every word of the texts with the form it is a variant of.

    Words are counted by :func:`count_words`. A word's ``form`` is the most frequent word one
    inserted, deleted or replaced character away (of ties, the smallest), if that is at least
    ``ratio`` times as frequent, else null. ``root`` follows forms to the last one; it is the
    word itself without a form. ``n`` and ``form_n`` are occurrences, ``n_near`` the number of
    words one edit away. Null and empty texts hold no words; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = materialize(count_words(docs, text_col, least_length, least_count))
    near = near_words(words, least_length).withColumnRenamed("form", "_form").withColumnRenamed("form_n", "_form_n")
    is_form = F.col("_form_n") >= F.col("n") * ratio
    rows = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("_form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("_form_n")).alias("form_n"),
    ))
    # Counts grow by the ratio with every step, so chains are short; each round doubles the
    # steps that a root is away.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    steps, most = 1, rows.agg(F.max("form_n")).first()[0] or 0
    while ratio**steps * least_count <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
