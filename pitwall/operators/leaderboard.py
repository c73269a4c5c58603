"""Leaderboards as tables: ``(board, member, score)``, unique on (board, member).

Calls are rows with ``seq`` (call order) and ``kind`` ``set_score``, ``add_score``
or ``drop_board``. Board order is score descending, then member descending by
bytes; tied scores still get distinct ranks. Text compares byte for byte.

Replaying calls in order is expressed with aggregations: a member's final score is
its last set (or 0) plus the increments after it, counting only calls after the
board's last drop. Every step is a grouped aggregation with partial aggregation or
a join on unique keys, so one board holding a third of all calls is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.numbering import number_rows

SCORE_KINDS = ("set_score", "add_score")


def score_calls(requests: DataFrame) -> DataFrame:
    """Set and add calls that take effect: board, member and score all given."""
    return requests.where(
        F.col("kind").isin(*SCORE_KINDS)
        & F.col("board").isNotNull()
        & F.col("member").isNotNull()
        & F.col("score").isNotNull()
    ).select("seq", "kind", "board", "member", "score")


def drop_calls(requests: DataFrame) -> DataFrame:
    """Whole-board deletions with a board given."""
    return requests.where((F.col("kind") == "drop_board") & F.col("board").isNotNull()).select("seq", "board")


def set_scores(requests: DataFrame) -> DataFrame:
    """Each (board, member) with the score of its latest set call."""
    sets = score_calls(requests).where(F.col("kind") == "set_score")
    return sets.groupBy("board", "member").agg(F.max_by("score", "seq").alias("score"))


def add_scores(requests: DataFrame) -> DataFrame:
    """Each (board, member) with the sum of its increments, starting at 0."""
    adds = score_calls(requests).where(F.col("kind") == "add_score")
    return adds.groupBy("board", "member").agg(F.sum("score").alias("score"))


def fold_calls(calls: DataFrame, drops: DataFrame) -> DataFrame:
    """Summarise a run of calls per (board, member), for replay and for merging.

    Returns ``board, member, last_set_seq, last_set_score, adds`` over the calls
    after the board's last drop in ``drops``, where ``adds`` sums the increments
    after the last set (all increments when there is none). Two grouped passes: the
    first finds each key's last set, the second sums the increments after it.
    """
    last_drop = drops.groupBy("board").agg(F.max("seq").alias("_drop_seq"))
    live = calls.join(last_drop, "board", "left").where(
        F.col("_drop_seq").isNull() | (F.col("seq") > F.col("_drop_seq"))
    ).drop("_drop_seq")
    is_set = F.col("kind") == "set_score"
    sets = live.groupBy("board", "member").agg(
        F.max(F.when(is_set, F.col("seq"))).alias("last_set_seq"),
        F.max_by(F.col("score"), F.when(is_set, F.col("seq"))).alias("last_set_score"),
    )
    adds = (
        live.where(~is_set)
        .join(sets.select("board", "member", "last_set_seq"), ["board", "member"])
        .where(F.col("last_set_seq").isNull() | (F.col("seq") > F.col("last_set_seq")))
        .groupBy("board", "member")
        .agg(F.sum("score").alias("adds"))
    )
    return sets.join(adds, ["board", "member"], "left")


def replay(requests: DataFrame) -> DataFrame:
    """Final boards after replaying every set, add and drop call in seq order."""
    folded = fold_calls(score_calls(requests), drop_calls(requests))
    return folded.select(
        "board", "member",
        (F.coalesce("last_set_score", F.lit(0.0)) + F.coalesce("adds", F.lit(0.0))).alias("score"),
    )


def board_sizes(boards: DataFrame) -> DataFrame:
    """Boards that hold members, with their member counts."""
    return boards.groupBy("board").agg(F.count(F.lit(1)).alias("members"))


def board_order() -> list:
    return [F.col("score").desc(), F.col("member").desc()]


def top_range(boards: DataFrame, start: int = 0, stop: int = 2) -> DataFrame:
    """Ranks ``start`` to ``stop`` (zero-based, inclusive) of every board, numbered
    from 1 as ``position``.

    ``row_number() <= stop + 1`` plans as a window group limit: every task keeps
    only its top rows per board before the shuffle, so a huge board sends little.
    """
    w = Window.partitionBy("board").orderBy(*board_order())
    ranked = boards.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where((F.col("position") >= start + 1) & (F.col("position") <= stop + 1)).select(
        "board", "position", "member", "score"
    )


def ranks(boards: DataFrame) -> DataFrame:
    """Every member with its zero-based rank on its board.

    Numbered with range partitioning on (board, score, member), so a board with a
    third of all members is spread over many tasks instead of one window task.
    """
    return number_rows(boards, board_order(), partition_by=["board"], out="rank", start=0)


def member_requests(requests: DataFrame) -> DataFrame:
    """Distinct (board, member) pairs ever named by a set or add call."""
    return (
        requests.where(F.col("kind").isin(*SCORE_KINDS) & F.col("board").isNotNull() & F.col("member").isNotNull())
        .select("board", "member")
        .distinct()
    )


def member_rank(boards: DataFrame, members: DataFrame) -> DataFrame:
    """Zero-based rank of each requested (board, member); NULL when absent."""
    return members.join(ranks(boards).select("board", "member", "rank"), ["board", "member"], "left")


def member_score(boards: DataFrame, members: DataFrame) -> DataFrame:
    """Score of each requested (board, member); NULL when absent."""
    return members.join(boards.select("board", "member", "score"), ["board", "member"], "left")


def drop_boards(boards: DataFrame, keys: DataFrame) -> DataFrame:
    """``boards`` without the boards named in ``keys`` (column ``board``)."""
    return boards.join(keys.select("board"), "board", "left_anti")
