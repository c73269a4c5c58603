"""Mixing sources to target weights by fitting exact word budgets.

Documents are counted by source and exact length. Each source's budget is spent on
whole passes over the source, then on an even share of every length, and the rest by
subset-sums over the remaining lengths, in coarse units while the rest is large. Documents are then picked by a seeded hash, as
many of each length as the plan says. The plan works on length counts only, so its size
follows the number of distinct lengths, not of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators.numbering import number_rows

# Units that one subset-sum places at most; a unit is one word unless the rest is larger.
SUBSET_UNITS = 65_536


def share_targets(sizes: Sequence[float], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Targets that share ``sum(sizes)`` by ``weights``, none above ``most`` times its
    size; what a source cannot take is shared again by weight among the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= most * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = most * sizes[full]
        left -= float(targets[full].sum())
        open_ &= ~full
    return targets.tolist()


def subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their sum comes as close to
    ``budget`` as it can without passing it (bounded knapsack over reachable sums)."""
    taken = np.zeros(len(lengths), np.int64)
    reachable, mask, steps = 1, (1 << (budget + 1)) - 1, []
    for i in np.argsort(-counts, kind="stable"):
        length, copies, size = int(lengths[i]), int(min(counts[i], budget // max(1, lengths[i]))), 1
        while length and copies > 0 and not reachable >> budget & 1:
            size = min(size, copies)
            steps.append((i, size, reachable))
            reachable = (reachable | reachable << size * length) & mask
            copies, size = copies - size, size * 2
        if reachable >> budget & 1:
            break
    at = reachable.bit_length() - 1
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += size
            at -= size * int(lengths[i])
    return taken


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, room: int) -> np.ndarray:
    """Documents of each length to take for ``budget`` words, until no other fits.

    A budget of more than SUBSET_UNITS words is placed in units of several words, with
    lengths rounded up so that it is never passed. What rounding leaves is placed again in
    smaller units. ``room`` words are held back for the last step, which counts in words.
    """
    taken = np.zeros(len(lengths), np.int64)
    while budget > SUBSET_UNITS:
        unit = -(-budget // SUBSET_UNITS)
        more = subset_sum(-(-lengths // unit), counts - taken, (budget - room) // unit)
        if not more.any():
            break
        taken += more
        budget -= int((more * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if budget <= SUBSET_UNITS:
            return taken + subset_sum(lengths, counts - taken, budget)
        more = min(int(counts[i] - taken[i]), budget // max(1, int(lengths[i])))
        taken[i] += more
        budget -= more * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents of each length to take for ``budget`` words, below the total: an even
    share of every length first, then the rest by :func:`fill`."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    rest = budget - int((taken * lengths).sum())
    # Room lets short documents meet the budget exactly; a few long ones may need all of it.
    plans = [fill(lengths, counts - taken, rest, room) for room in (SUBSET_UNITS // 2, 0)]
    return taken + max(plans, key=lambda plan: int((plan * lengths).sum()))


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")  # the same plan in whatever order the rows arrive
    lengths, counts = rows["size"].to_numpy(np.int64), rows["documents"].to_numpy(np.int64)
    total, target = int((lengths * counts).sum()), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    extra = fit_budget(lengths, counts, round(target) - passes * total)
    return pd.DataFrame({"key": rows["key"], "size": lengths, "passes": passes, "extra": extra})


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", carry: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``carry`` columns, ``size``,
    ``source_size``, ``target``, ``taken`` and ``copies``.

    ``size`` is the number of words (runs without space, tab or line breaks; a null text
    has 0). Sources, ordered by code point with null last, take ``weights`` in turn and
    share as many words as there are; no source exceeds three times its size. ``copies``
    says how often the mix repeats the document (0 to 3) and ``taken`` = copies * size.

    The choice depends on ids and ``seed`` only, so reruns agree. Repeated rows are
    separate documents. Documents without words are never needed and take 0 copies. An
    empty table gives an empty result. One row per source, its word count, is planned on
    the driver: a mix names a curated list of sources.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("-"))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("_id"), F.struct(*carry).alias("_carry") if carry else F.lit(None).alias("_carry"),
            key.alias("key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    counts = materialize(sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("documents")))
    totals = counts.groupBy("key").agg(F.sum(F.col("size") * F.col("documents"))).collect()
    totals.sort(key=lambda r: (r[0] == "-", r[0]))
    targets = share_targets([r[1] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    sources = spark.createDataFrame(
        [(r[0], r[1], t) for r, t in zip(totals, targets, strict=True)], "key string, source_size long, target double"
    )
    plan = counts.join(F.broadcast(sources), "key").groupBy("key").applyInPandas(
        _plan, "key string, size long, passes long, extra long"
    )
    ranked = number_rows(sized, [F.xxhash64(F.col("_id"), F.lit(seed)), "_id"], ["key", "size"], "_rank")
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("_rank") <= F.col("extra")).cast("long")).otherwise(0)
    return (
        ranked.join(materialize(plan), ["key", "size"]).join(F.broadcast(sources), "key")
        .withColumn("copies", copies)
        .select(
            F.col("_id").alias(id_col), *[F.col(f"_carry.{c}").alias(c) for c in carry],
            "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
        )
    )
