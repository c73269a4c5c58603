"""Calendar lookups and name search.

Substring search evaluates a bounded list of terms inside one projection, with no
join. Similarity search is an exact set-similarity join on trigrams with prefix
filtering: every text indexes only its rarest trigrams, enough that any pair at or
above the threshold shares one, so common trigrams do not explode into all pairs.
Candidates are then verified on their full trigram sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import trigrams


def sessions_of(sessions: DataFrame, grand_prix_ids: DataFrame) -> DataFrame:
    """Sessions whose grand prix is among ``grand_prix_ids`` (column ``id``)."""
    return sessions.join(grand_prix_ids.select(F.col("id").alias("grand_prix_id")), "grand_prix_id", "left_semi")


def active_grand_prix(grand_prix: DataFrame, seasons: DataFrame) -> DataFrame:
    """Grand prix of seasons flagged active (NULL is not active)."""
    active = seasons.where(F.col("is_active") == F.lit(True)).select(F.col("id").alias("season_id"))
    return grand_prix.join(active, "season_id", "left_semi")


def search_names(names: DataFrame, terms: Sequence[str], id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Rows whose name contains a term, ignoring case: ``term, track_id, name``.

    Names and terms are lower-cased by Unicode rules and compared as written, spaces
    included. NULL names match nothing. The term list is part of the expression, so
    the scan is a single pass with no join.
    """
    lowered = F.lower(F.col(name_col))
    hits = F.filter(
        F.array(*[F.lit(t) for t in terms]),
        lambda term: F.contains(lowered, F.lower(term)),
    )
    return names.where(F.col(name_col).isNotNull()).select(
        F.explode(hits).alias("term"), F.col(id_col).alias("track_id"), F.col(name_col).alias("name")
    )


def _prefix_length(size: F.Column, threshold: Fraction) -> F.Column:
    """How many of a set's rarest tokens to index for a Jaccard threshold ``t``:
    ``|A| - ceil(t * |A|) + 1``, in exact integer arithmetic."""
    p, q = threshold.numerator, threshold.denominator
    need = F.floor((size * p + (q - 1)) / q)
    return (size - need + 1).cast("int")


def similar_names(
    terms: DataFrame,
    names: DataFrame,
    threshold: float = 0.3,
    id_col: str = "id",
    name_col: str = "name",
) -> DataFrame:
    """Trigram similarity search: ``term, track_id, similarity`` for every term and
    named row whose similarity is at least ``threshold``.

    Similarity is shared trigrams over the union of both sets (0 when both are
    empty). ``terms`` has one column ``term``.
    """
    t = Fraction(threshold).limit_denominator(1000)
    term_sets = terms.where(F.col("term").isNotNull()).distinct().select("term", trigrams("term").alias("grams"))
    name_rows = names.where(F.col(name_col).isNotNull()).select(F.col(id_col).alias("track_id"), F.col(name_col).alias("name"))
    # Distinct texts on both sides share one global token order: rarest first.
    texts = term_sets.select(F.col("term").alias("text"), "grams").unionByName(
        name_rows.select(F.col("name").alias("text")).distinct().select("text", trigrams("text").alias("grams"))
    ).distinct()
    freq = texts.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (
        texts.select("text", F.explode("grams").alias("gram"))
        .join(freq, "gram")
        .groupBy("text")
        .agg(F.sort_array(F.collect_list(F.struct("freq", "gram"))).alias("_order"))
        .select("text", F.transform("_order", lambda x: x["gram"]).alias("ordered"))
    )
    prefixes = ranked.select(
        "text", F.size("ordered").alias("n"), F.explode(F.slice("ordered", 1, F.greatest(_prefix_length(F.size("ordered"), t), F.lit(1)))).alias("gram")
    )
    term_prefix = prefixes.join(term_sets.select(F.col("term").alias("text")), "text", "left_semi").select("gram", F.col("text").alias("term"), F.col("n").alias("n_term"))
    name_prefix = prefixes.join(name_rows.select(F.col("name").alias("text")), "text", "left_semi").select(
        F.col("gram").alias("_gram"), F.col("text").alias("name"), F.col("n").alias("n_name"))
    # A set can't be similar to one of very different size, however common the trigram.
    near_size = F.least("n_term", "n_name") * t.denominator >= F.greatest("n_term", "n_name") * t.numerator
    candidates = term_prefix.join(name_prefix, (F.col("gram") == F.col("_gram")) & near_size).select("term", "name").distinct()
    sets = texts.select("text", "grams")
    verified = (
        candidates.join(sets.withColumnRenamed("text", "term").withColumnRenamed("grams", "a"), "term")
        .join(sets.withColumnRenamed("text", "name").withColumnRenamed("grams", "b"), "name")
        .withColumn("_shared", F.size(F.array_intersect("a", "b")))
        .withColumn("_union", F.size("a") + F.size("b") - F.col("_shared"))
        .where((F.col("_union") > 0) & (F.col("_shared") * t.denominator >= F.col("_union") * t.numerator))
        .select("term", "name", (F.col("_shared") / F.col("_union")).cast("double").alias("similarity"))
    )
    return verified.join(name_rows, "name").select("term", "track_id", "similarity")
