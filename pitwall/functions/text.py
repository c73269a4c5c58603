"""Text expressions for name search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams(text: Column | str) -> Column:
    """The distinct trigrams of a text, as an array.

    The text is lower-cased and split into words of Unicode letters and digits; each
    word is padded with two spaces before and one after, and every run of three
    characters of a padded word is a trigram. A NULL text gives NULL; a text with no
    word gives an empty array.
    """
    col = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(col), F.lit(r"([\p{L}\p{N}]+)"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2),
            lambda i: F.substring(p, i, 3),
        ),
    )
    return F.array_distinct(F.flatten(grams))
