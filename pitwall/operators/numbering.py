"""Dense, deterministic row numbering without a single-task window.

A window with no partition, or one partitioned by a hot key, sorts everything in
one task. Instead the rows are range-partitioned on the full sort key, so that even
one huge group is split across many tasks; each task numbers its own rows, and a
small table of per-task counts turns those local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import materialize

_LOCAL_MASK = (1 << 33) - 1


def _sort_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    out: str = "row_number",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``out`` numbering its rows ``start, start + 1, ...`` by ``order_by``.

    With ``partition_by`` the numbering restarts in every group, like
    ``row_number()`` over a partitioned window, but no group is ever held by one
    task. ``order_by`` together with ``partition_by`` must order rows totally, or
    ties are numbered in an unspecified (yet repeatable) order.

    The range-partitioned rows are checkpointed before counting, because sampled
    range boundaries could differ between the counting job and the numbering job.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + _sort_columns(order_by)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_nr_part", F.spark_partition_id())
        .withColumn("_nr_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    ranged = materialize(ranged)
    group = list(partition_by)
    # One row per (task, group): how many rows the task holds of the group and the
    # local number of the first of them. Its size is bounded by tasks + groups.
    spans = ranged.groupBy("_nr_part", *group).agg(
        F.count(F.lit(1)).alias("_nr_count"), F.min("_nr_local").alias("_nr_first")
    )
    ahead = Window.partitionBy(*group).orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_nr_offset", F.coalesce(F.sum("_nr_count").over(ahead), F.lit(0)))
    numbered = ranged.join(spans.drop("_nr_count"), ["_nr_part", *group], "inner")
    return numbered.withColumn(
        out, (F.col("_nr_offset") + F.col("_nr_local") - F.col("_nr_first") + F.lit(start)).cast("bigint")
    ).drop("_nr_part", "_nr_local", "_nr_first", "_nr_offset")


def assign_ids(rows: DataFrame, order_by: Sequence[Column | str], above: int = 0, out: str = "id") -> DataFrame:
    """New ids for ``rows``: ``above + 1``, ``above + 2``, ... ascending by ``order_by``.

    ``above`` is the current maximum id of the target table, so new ids never clash
    with stored ones. The same input always gives the same ids.
    """
    return number_rows(rows, order_by, out=out, start=above + 1)


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest value of ``column``, or 0 for an empty table (one scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
