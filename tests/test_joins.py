"""Lookup joins give the same rows as the plain join, without one task for all missing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join

from .frames import rows_of_spark


@pytest.fixture(scope="module")
def sides(spark):
    # One key holds most rows, one key has no right row, and some keys are NULL.
    left = spark.createDataFrame(
        [(i, 7 if i % 3 else i % 11, f"r{i}") for i in range(300)] + [(1000 + i, None, "n") for i in range(5)],
        "seq bigint, k bigint, note string",
    )
    right = spark.createDataFrame([(k, k * 10) for k in range(1, 11) if k != 5], "k bigint, v bigint")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(sides, how):
    left, right = sides
    plain = left.join(right, "k", how)
    split = lookup_join(left, right, "k", how)
    assert sorted(split.columns) == sorted(plain.columns)
    assert rows_of_spark(split, plain.columns) == rows_of_spark(plain)


def test_rows_without_a_key_are_dealt_to_many_tasks(spark):
    left = spark.range(4000).select(F.col("id").alias("seq"), F.when(F.col("id") < 40, F.col("id")).alias("k"))
    right = spark.range(40).select(F.col("id").alias("k"), F.lit(True).alias("found"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(left, right, "k").where("found is null").groupBy(F.spark_partition_id().alias("task")).count()
        rows = [r[1] for r in joined.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(rows) == 3960 and max(rows) < 1000
