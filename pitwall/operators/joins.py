"""Lookup joins in which many rows have nothing to look up.

Calls of one kind have no ticket, those of another no session. A plain join deals all rows
with a NULL key to one task, although they can match nothing. Here they are dealt evenly.
Keys that many rows share are left to adaptive execution, which splits their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts into which the rows without a key are dealt.
PARTS = 4096


def lookup_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", spread_by: str = "seq") -> DataFrame:
    """``left.join(right, key, how)`` with the rows of ``left`` that have a NULL key dealt by
    ``spread_by``, a column of ``left`` with many values; ``key`` is an integer. Rows and columns are the same."""
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(PARTS))).otherwise(F.lit(0).cast("bigint"))
    # The remainder is 0 for every id, but no constant: the optimiser keeps it as a join key.
    zero = F.pmod(F.col(key), F.lit(1).cast("bigint"))
    found = left.withColumn("_part", part).join(right.withColumn("_part", zero), [key, "_part"], how)
    return found.drop("_part")
