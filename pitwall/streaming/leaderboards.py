"""Leaderboards kept current while set, add and drop calls stream in.

Each micro-batch folds its calls into the boards they name: the stored scores enter as set
calls that precede every call of the batch, so a drop in the batch removes them and later
sets and adds apply on top, as a replay of all calls in order would. Only members whose score
changes and the top of the boards they are on are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.leaderboard import SCORE_KINDS, drop_calls, fold_calls, score_calls, top_range
from pitwall.sources.committed import REMOVED, CommittedTables, Table
from pitwall.streaming.state import run_available

BOARDS = T.StructType([
    T.StructField("board", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

_RANKED = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("member", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
TOP = T.StructType([T.StructField("board", T.StringType()), T.StructField("top", T.ArrayType(_RANKED))])

# Seq given to stored scores when they are folded with a batch: before any call.
_BEFORE_ALL = -(2**63)


def fold_batch(boards: DataFrame, calls: DataFrame) -> DataFrame:
    """Boards after applying ``calls`` (rows with seq, kind, board, member, score)
    to ``boards`` (board, member, score)."""
    stored = boards.select(
        F.lit(_BEFORE_ALL).cast("bigint").alias("seq"), F.lit("set_score").alias("kind"), "board", "member", "score"
    )
    folded = fold_calls(stored.unionByName(score_calls(calls)), drop_calls(calls))
    return folded.select(
        "board", "member",
        (F.coalesce("last_set_score", F.lit(0.0)) + F.coalesce("adds", F.lit(0.0))).alias("score"),
    )


def changed_members(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members of ``after`` that are new or have another score, and those that are gone."""
    key = ["board", "member"]
    both = before.withColumnRenamed("score", "_old").join(after, key, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("score"))).select(*key, "score", F.col("score").isNull().alias(REMOVED))


def run_live_leaderboard(spark: SparkSession, requests: DataFrame, root: str, top: int = 10) -> tuple[DataFrame, DataFrame]:
    """Process the leaderboard calls available in ``requests`` (a stream); return the
    current ``(boards, top)`` where ``top`` holds each board's first ``top`` members."""
    state = CommittedTables(spark, f"{root}/tables", {"boards": Table(BOARDS, ("board", "member")), "top": Table(TOP, ("board",))})
    calls = requests.where(F.col("kind").isin(*SCORE_KINDS, "drop_board") & F.col("board").isNotNull())

    def changes(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        named = batch.select("board").distinct()
        before = state.read("boards", number).join(named, "board", "left_semi")
        after = fold_batch(before, batch)
        ranked = top_range(after, 0, top - 1).groupBy("board").agg(
            F.sort_array(F.collect_list(F.struct("position", "member", "score"))).alias("top")
        )
        tops = named.join(ranked, "board", "left").withColumn(REMOVED, F.col("top").isNull())
        return {"boards": changed_members(before, after), "top": tops}

    run_available(calls.select("seq", "kind", "board", "member", "score"), state, changes, f"{root}/checkpoints/leaderboard")
    return state.read("boards"), state.read("top").select("board", F.inline("top"))
