"""Session results and driver standings kept current while submissions stream in.

One stream feeds both tables. Each micro-batch is summed up per driver, added to the stored
rows of just those drivers, and committed to both tables at once, so that results and
standings always tell of the same submissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import points_for
from pitwall.operators.results import accumulate_standings, submissions
from pitwall.schemas import SESSION_RESULTS, STANDINGS_DRIVERS
from pitwall.sources.committed import CommittedTables, Table
from pitwall.streaming.state import run_available

# ``last_seq`` is the submission that gave the position.
RESULTS = T.StructType([
    *SESSION_RESULTS.fields, T.StructField("submissions", T.LongType()), T.StructField("last_seq", T.LongType()),
])

RESULT_KEY = ("session_id", "driver_id")


def merge_results(stored: DataFrame, subs: DataFrame) -> DataFrame:
    """Results of the drivers in ``subs`` after these submissions: the latest position, the
    first constructor, and the first submission's seq as id."""
    fresh = subs.select(*RESULT_KEY, F.col("seq").alias("id"), "constructor_id", "position", F.lit(1).alias("submissions"),
                        F.col("seq").alias("last_seq"))
    known = stored.join(subs.select(*RESULT_KEY).distinct(), list(RESULT_KEY), "left_semi")
    return known.select(*fresh.columns).unionByName(fresh).groupBy(*RESULT_KEY).agg(
        F.min_by("constructor_id", "id").alias("constructor_id"), F.min("id").alias("id"),
        F.max_by("position", "last_seq").alias("position"), F.sum("submissions").alias("submissions"), F.max("last_seq").alias("last_seq"),
    ).withColumn("points", points_for("position"))


def run_live_standings(
    spark: SparkSession,
    requests: DataFrame,
    sessions: DataFrame,
    grand_prix: DataFrame,
    root: str,
) -> tuple[DataFrame, DataFrame]:
    """Process the submissions available in ``requests`` (a stream) and return the
    current ``(standings, session_results)``. ``root`` holds checkpoints and state;
    running again with the same root continues where the last run stopped."""
    state = CommittedTables(spark, f"{root}/tables", {
        "standings": Table(STANDINGS_DRIVERS, ("season_id", "driver_id")), "session_results": Table(RESULTS, RESULT_KEY),
    })

    def changes(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        subs = submissions(batch, sessions)
        drivers = subs.select("driver_id").distinct()
        stored = state.read("standings", number).join(drivers, "driver_id", "left_semi")
        return {
            "standings": accumulate_standings(stored, subs, sessions, grand_prix),
            "session_results": merge_results(state.read("session_results", number), subs),
        }

    run_available(requests.where("kind = 'record_result'"), state, changes, f"{root}/checkpoints/standings")
    return state.read("standings"), state.read("session_results").drop("last_seq")
