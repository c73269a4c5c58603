"""Exact duplicates by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize

# Characters of a text that the prefix hash covers.
PREFIX_CHARS = 256
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z; a null text counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``carry`` columns, ``keep_id``,
    ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id is kept; of repeated rows with that id, one.
    Null ids sort below all others.

    Rows are grouped by length in bytes and, within a length, by a hash of their first
    characters. Only texts that share both are read to the end and hashed in full.
    Groups are counted with partial aggregation and joined back, so a text that a third
    of all rows repeat is never gathered in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("_id"), F.struct(*carry).alias("_carry") if carry else F.lit(None).alias("_carry"),
        text.alias("_text"), F.octet_length(text).alias("_bytes"),
        F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS))).alias("_head"),
    )
    # Both refinements count rows before they are dealt out, however common a length is.
    heads = sized.groupBy("_bytes", "_head").count().where("count > 1")
    heads = materialize(heads.select("_bytes", "_head", F.lit(True).alias("_open")))
    rows = materialize(
        sized.join(heads, ["_bytes", "_head"], "left")
        .select(
            "_id", "_carry", "_bytes",
            F.when(F.col("_open"), text_digest(F.col("_text"))).alias("_digest"),
        )
        .withColumn("_row", F.monotonically_increasing_id())
    )
    best = rows.where("_digest is not null").groupBy("_bytes", "_digest").agg(
        F.max(F.struct("_id", "_row")).alias("_best"), F.count(F.lit(1)).alias("_size")
    )
    out = rows.join(best, ["_bytes", "_digest"], "left")
    return out.select(
        F.col("_id").alias(id_col), *[F.col(f"_carry.{c}").alias(c) for c in carry],
        F.when(F.col("_best").isNull(), F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_best._row") == F.col("_row"), F.lit(True)).alias("kept"),
    )
