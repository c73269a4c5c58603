"""Near-duplicate lines: an exact set-similarity join that removes later matches.

A line's tokens are its distinct five-word shingles; a shorter line has one token, its whole
word sequence, so it matches only lines of the same words. Tokens are ordered by rarity in the
corpus. Two lines whose token sets are similar enough share a token among the first few
of both, so only those prefixes are joined, a still shorter one for the shorter line of a
pair. Lengths, the positions of a shared token and a 64-bit sketch of each set bound the
overlap that is still possible, within the join, so lines that share a token by chance make
no pair; the pairs that pass are verified on their whole token sets.

A line goes if an earlier line matches it. So most later lines are settled by verifying
them against one common holder of a shared token, and only lines that this leaves open
are verified against other earlier ones. Where many lines share a token, the open ones meet
a small sample of its holders first, then larger ones, and at last all the rest. A line with
many matches is settled by a small sample, so a family of near copies does not make all its
pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import Scratch
from pitwall.llm.membership import key_filter

# Words in a token, unless the line has fewer.
WIDTH = 5
# Hash buckets in which token frequencies are counted, by their order of magnitude. More
# buckets tell more of the frequent tokens from the rest; any power of two gives the same result.
BUCKETS = 65_536
# Parts in which tokens are matched, one after the other. More need less disk at a time.
PARTS = 2
# Lines that may share a token and still be paired all at once.
FEW = 16
# Of more lines, one in so many is compared first; the last step takes all that are left.
SAMPLES = (4096, 256, 16, 1)
# Words of 64 bits in the sketches of such lines; any power of two gives the same result.
WIDE = 8


def line_tokens(line: Column) -> Column:
    """Hashes of the distinct shingles of a line: one for a line of fewer words, none for
    a line without words."""
    spaced = F.lower(line)
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    # Splitting at a plain character is much faster than at a pattern.
    words = F.array_remove(F.split(spaced, " "), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - WIDTH, F.lit(0))
        at = F.when(F.size(h) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        # Places after the end of a short line are null, which the hash passes over.
        return F.array_distinct(F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WIDTH)])))

    # The hashes are bound to a lambda variable so that they are computed once.
    return F.get(F.transform(F.array(hashes), shingles), F.lit(0))


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit(BUCKETS - 1))


def _numbered_lines(docs: DataFrame) -> DataFrame:
    return docs.select("_doc", "_id", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))


def _may_match(x: str, y: str, per_cent: int) -> Column:
    """Whether the token that ``x`` and the shorter line ``y`` share leaves room for a match."""
    both = F.expr(f"{x}.n + {y}.n")
    longer = F.expr(f"{y}.leads and ({x}.n > {y}.n or ({x}.n = {y}.n and {x}.line > {y}.line))") & (F.col(f"{y}.n") * 100 >= F.col(f"{x}.n") * per_cent)
    follow = F.least(F.expr(f"{x}.n - {x}.at"), F.expr(f"{y}.n - {y}.at"))
    # Where two sketches differ, one of the sets has a token that the other lacks.
    apart = F.bit_count(F.col(f"{x}.sketch").bitwiseXOR(F.col(f"{y}.sketch")))
    return longer & (follow * (100 + per_cent) >= both * per_cent) & ((both - apart) * (100 + per_cent) >= both * 2 * per_cent)


def _wide_sketch(tokens: Column) -> list[Column]:
    """A sketch of ``WIDE`` times 64 bits, which tells most near misses from matches."""

    def word(i: int) -> Column:
        def flip(bits: Column, t: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(63)).cast("int"))
            return F.when(F.shiftright(t, 6).bitwiseAND(F.lit(WIDE - 1)) == i, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(tokens, F.lit(0).cast("long"), flip).alias(f"wide_{i}")

    return [word(i) for i in range(WIDE)]


def _verified(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """The later lines of ``pairs`` (later, earlier) that match."""
    left = sets.select(F.col("line").alias("later"), F.col("tokens").alias("a"))
    right = sets.select(F.col("line").alias("earlier"), F.col("tokens").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "later").join(right, "earlier").withColumn("common", common)
        .where(F.col("common") * 100 >= (F.size("a") + F.size("b") - F.col("common")) * per_cent)
        .select(F.col("later").alias("line")).distinct()
    )


def drop_near_lines(docs: DataFrame, per_cent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later near copies of lines taken out of their texts, and two more
    columns, ``n_lines`` and ``n_removed``.

    Lines are separated by line feeds and come in the order of document id (null first),
    then line number. A line is removed when the Jaccard similarity of its token set with
    that of any earlier line is ``per_cent`` / 100 or more; a line of fewer than five words,
    when an earlier line has the same words. All other lines, and those without words, stay
    as they are. A document that loses every line keeps its row with an empty
    text; null texts stay null. Repeated rows with the same id and text count as one
    document, so both keep the same lines. ``docs`` must not have columns of the names
    ``n_lines`` and ``n_removed``.
    """
    halves, tables = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("_doc"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    lines = _numbered_lines(texts.where("_text is not null")).withColumn("_tokens", line_tokens(F.col("_line")))

    # Half of each hash is enough to find candidates, and takes half the disk.
    half = F.transform("_tokens", lambda t: F.shiftrightunsigned(t, 33).cast("int"))
    lines = halves.write(
        lines.select("_doc", "_id", "_at", F.size("_tokens").alias("n"), F.xxhash64(F.sort_array("_tokens")).alias("_sig"), half.alias("half"))
        .withColumn("line", F.monotonically_increasing_id())
    ).where("n > 0")
    totals = lines.select(F.explode("half").alias("t")).groupBy(_bucket(F.col("t")).alias("b")).count().collect()
    order = ["0"] * BUCKETS
    for bucket, n in totals:
        order[bucket] = str(int(4 * n).bit_length() * 4 + (int(n) >> max(0, int(n).bit_length() - 3) & 3) << 32)
    rarity = F.split(F.lit(",".join(order)), ",").cast("array<bigint>")

    # Frequency in the upper bits, so sorting puts rare tokens first.
    ranked = F.transform("half", lambda t: F.get(rarity, _bucket(t)).bitwiseOR(t.cast("long")))
    prefix = F.slice(F.sort_array(ranked), 1, F.col("n") - F.ceil(F.col("n") * per_cent / 100).cast("int") + 1)
    # One bit per hash bucket: whether it holds an odd number of the tokens.
    sketch = F.aggregate("half", F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), t)))
    # Equal token sets are one line, named by the first place it occurs.
    first = F.min(F.struct("_id", "_doc", "_at", "line")).alias("first")
    places = tables.write(
        lines.select("_id", "_doc", "_at", "line", "_sig", "n", prefix.alias("prefix"), sketch.alias("sketch")).groupBy("_sig")
        .agg(first, F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("n", "prefix", "sketch")])
        .select("_sig", "first.line", "first", "copies", "n", "prefix", "sketch")
    )
    placed = tables.write(lines.select("_doc", "_at", "_sig"))
    halves.clear()

    # Similar lines share a token whose place leaves enough tokens behind it in both. For the
    # shorter of the two, that place is among fewer tokens than the prefix holds: it leads.
    index = places.select("line", "n", "sketch", F.posexplode("prefix").alias("at", "token"))
    index = index.withColumn("leads", (F.col("n") - F.col("at")) * (100 + per_cent) >= 2 * F.col("n") * per_cent)

    def shared_part(part: int) -> DataFrame:
        """Tokens of one part that several different lines share."""
        some = index.where(F.pmod("token", F.lit(PARTS)) == part)
        heads = some.groupBy("token").agg(
            F.min("line").alias("head"), F.max("line").alias("other"), F.max("leads").alias("led"), (F.count(F.lit(1)) <= FEW).alias("few")
        )
        return tables.write(some.join(heads.where("head < other and led").select("token", "head", "few"), "token"))

    shared = reduce(DataFrame.union, [shared_part(part) for part in range(PARTS)])

    # All pairs of the few lines that share a token; of many lines, only those with its head.
    near = (F.col("x.token") == F.col("y.token")) & F.expr("x.few or x.line = x.head or y.line = x.head") & _may_match("x", "y", per_cent)
    pairs = shared.alias("x").join(shared.where("leads").alias("y"), near).groupBy(F.col("x.line").alias("a"), F.col("y.line").alias("b"))
    pairs = pairs.agg(F.max(F.expr("x.line = x.head or y.line = x.head")).alias("to_head"))
    # Places decide which line is the later one; they are looked up for pairs, not for tokens.
    for side in "ab":
        pairs = pairs.join(places.select(F.col("line").alias(side), F.col("first").alias(f"first_{side}")), side)
    later, earlier = (F.expr(f"if(first_a {sign} first_b, a, b)") for sign in "><")
    pairs = tables.write(pairs.select(later.alias("later"), earlier.alias("earlier"), "to_head"))
    # Of many lines, only those for which any other leaves room go on.
    many = shared.where("not few").drop("head", "few")
    near = (F.col("x.token") == F.col("y.token")) & (_may_match("x", "y", per_cent) | _may_match("y", "x", per_cent))
    crowded = many.alias("x").join(many.alias("y"), near, "left_semi").join(places.select("line", "first"), "line")
    turn = reduce(Column.__add__, [(F.pmod(F.xxhash64("line"), F.lit(s)) > 0).cast("int") for s in SAMPLES])
    crowded = tables.write(crowded.withColumn("turn", turn))

    # Token sets of lines that can match at all, from the first place each occurs.
    open_ = pairs.select(F.col("later").alias("line")).union(pairs.select("earlier")).union(crowded.select("line")).distinct()
    where = tables.write(places.join(open_, "line").select("line", "first._doc", "first._at").groupBy("_doc").agg(
        F.collect_list(F.struct("line", "_at")).alias("_wanted")
    ))
    wanted = texts.where(key_filter(where, "_doc")(F.col("_doc"))).join(where, "_doc").select(F.split("_text", "\n").alias("_lines"), F.explode("_wanted").alias("w"))
    sets = wanted.select("w.line", F.get("_lines", F.col("w._at")).alias("_line"))
    sets = tables.write(sets.select("line", line_tokens(F.col("_line")).alias("tokens")).dropDuplicates(["line"]))

    def still_open(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(matched.select(F.col("line").alias(name)), name, "left_anti")

    matched = tables.write(_verified(pairs.where("to_head"), sets, per_cent))
    matched = matched.union(tables.write(_verified(still_open(pairs.where("not to_head"), "later"), sets, per_cent)))
    steps = 0 if crowded.isEmpty() else len(SAMPLES)
    if steps:
        crowded = tables.write(crowded.join(sets.join(crowded, "line", "left_semi").select("line", *_wide_sketch(F.col("tokens"))), "line"))
        apart = reduce(Column.__add__, [F.bit_count(F.col(f"x.wide_{i}").bitwiseXOR(F.col(f"y.wide_{i}"))) for i in range(WIDE)])
        near = near & F.expr("x.first > y.first") & ((F.expr("x.n + y.n") - apart) * (100 + per_cent) >= F.expr("x.n + y.n") * 2 * per_cent)
    for step in range(steps):
        x, y = still_open(crowded, "line").alias("x"), crowded.where(F.col("turn") == step).alias("y")
        met = x.join(y, near).select(F.col("x.line").alias("later"), F.col("y.line").alias("earlier")).distinct()
        matched = matched.union(tables.write(_verified(met, sets, per_cent)))
    matched = matched.withColumn("matched", F.lit(True))
    settled = places.join(matched, "line", "left").where("matched or copies > 1")
    settled = settled.select("_sig", "matched", F.col("first._doc").alias("first_doc"), F.col("first._at").alias("first_at"))

    gone = tables.result(
        placed.join(settled, "_sig")
        .where("matched or _doc <> first_doc or _at <> first_at")
        .groupBy("_doc").agg(F.sort_array(F.collect_set("_at")).alias("_gone"))
    )
    return _without(docs, key, gone, text_col)


def _without(docs: DataFrame, key: Column, gone: DataFrame, text_col: str) -> DataFrame:
    """Texts without the lines that ``gone`` (_doc, _gone) numbers for their key."""
    # Columns of docs are kept apart, whatever their names.
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"), key.alias("_doc")).join(gone, "_doc", "left")
    text = F.col("_row")[text_col]
    lines = F.split(text, "\n")
    gap = F.transform(
        "_gone",
        lambda at, i: F.concat(
            F.array_repeat(F.lit(False), at - F.when(i > 0, F.get("_gone", i - 1)).otherwise(F.lit(-1)) - 1), F.array(F.lit(True))
        ),
    )
    flags = F.flatten(gap)
    kept = F.get(
        F.transform(F.array(flags), lambda f: F.filter(lines, lambda _, i: ~F.coalesce(F.get(f, i), F.lit(False)))), F.lit(0)
    )
    left = F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *[(left if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
