"""Comparing drivers who never met: the driver's share of a lap time and the session's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import Scratch

# Seconds by which the offsets of all drivers together may miss the exact solution.
TOLERANCE = 1e-6


def _join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """An inner join without a broadcast, which would collect one side on the driver every round."""
    return left.join(right.hint("merge"), key)


def _met(times: DataFrame, values: DataFrame) -> DataFrame:
    """Per driver, ``met``: the sum over their sessions of the session's mean ``value``."""
    means = _join(times, values, "driver_id").groupBy("session_id").agg(F.avg("value").alias("mean"))
    return _join(times, means, "session_id").groupBy("driver_id").agg(F.sum("mean").alias("met"))


def pace_ratings(best: DataFrame) -> DataFrame:
    """Every driver's typical lap on one scale: ``driver_id, sessions, typical_lap``.

    ``best`` has one time (``best_lap``, in seconds) per ``session_id`` and ``driver_id``. A
    time is taken as a base of the session plus an offset of the driver. The offsets and bases
    are those with the smallest sum of squared errors plus squared offsets. ``typical_lap`` is
    the driver's offset plus the mean base of all sessions.

    The bases follow from the offsets, which leaves one linear equation per driver. Conjugate
    gradients solve them: a round joins the times with one number per driver and sums up, so
    no matrix of drivers is built and nothing but two sums leaves the cluster. No equation
    shrinks an error, so the rest that is left bounds the error of the offsets.
    """
    fixed, steps = Scratch(best.sparkSession), Scratch(best.sparkSession)
    times = fixed.write(best.select("session_id", "driver_id", F.col("best_lap").cast("double").alias("time")))
    means = times.groupBy("session_id").agg(F.avg("time").alias("mean"))
    start = _join(times, means, "session_id").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("time") - F.col("mean")).alias("rest"))
    weight = F.col("sessions") + 1
    state = steps.write(start.select("driver_id", "sessions", F.lit(0.0).alias("offset"), "rest", (F.col("rest") / weight).alias("step")))

    def size(df: DataFrame) -> tuple[float, float]:
        """The squared length of the rest, weighted and plain; 0 without drivers."""
        row = df.agg(F.sum(F.col("rest") * F.col("rest") / weight), F.sum(F.col("rest") * F.col("rest"))).first()
        return row[0] or 0.0, row[1] or 0.0

    scaled, plain = size(state)
    while plain > TOLERANCE**2:
        met = _met(times, state.select("driver_id", F.col("step").alias("value")))
        turned = steps.write(_join(state, met, "driver_id").withColumn("image", weight * F.col("step") - F.col("met")).drop("met"))
        steps.clear(keep=1)
        length = scaled / turned.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = turned.select("driver_id", "sessions", (F.col("offset") + length * F.col("step")).alias("offset"),
                              (F.col("rest") - length * F.col("image")).alias("rest"), "step")
        before = scaled
        scaled, plain = size(moved)
        state = moved.withColumn("step", F.col("rest") / weight + (scaled / before) * F.col("step"))

    bases = _join(times, state.select("driver_id", "offset"), "driver_id").groupBy("session_id").agg(
        F.avg(F.col("time") - F.col("offset")).alias("base"))
    mean = bases.agg(F.avg("base")).first()[0]
    rated = fixed.result(state.select("driver_id", "sessions", (F.col("offset") + F.lit(mean).cast("double")).alias("typical_lap")))
    steps.clear()
    return rated
