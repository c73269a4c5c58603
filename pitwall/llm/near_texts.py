"""Near-duplicate texts: a Jaccard join of word-shingle sets over a token-group matrix.

Documents that share rare shingles are partitioned into groups of similar documents.
A group stores the union of its members' shingles. A document can only resemble a
member if enough of its own shingles are in that union, so this bound is evaluated
first and only groups that pass it are opened and compared exactly.

How the join stays distributed and exact:

* Equal sets are one node. Thousands of copies cost as much as one text.
* Shingles are ordered by corpus frequency, rarest first. Two sets as similar as the
  threshold share at least ``SHARED`` shingles among the first few of both, so only
  those short prefixes are shuffled. Frequencies are counted in a fixed number of hash
  buckets; any common order is right, a rough one only makes some prefixes less rare.
* Groups are capped by their number of shingles, and compared group against group.
* In a large corpus, many texts share a few rare shingles by chance. A sketch of about one
  bit a shingle bounds how much two sets can share, so whole texts are read again only for
  groups in which that bound leaves room for a link.
  First each group meets itself and the first group of its family; what is connected
  by then needs no further comparison, so a large family of near copies does not cost
  all its pairs.
* Only links that join something new are emitted, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import Scratch
from pitwall.llm.graph import connected_components
from pitwall.llm.membership import key_filter
from pitwall.llm.shingles import mix, shingle_sets

# Hash buckets in which shingle frequencies are counted.
BUCKET_BITS = 14
# Rare shingles that two similar sets must share.
SHARED = 3
# Shingles a group holds on average at most, unless one document alone has more.
GROUP_SHINGLES = 32_768

_U = np.uint64


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _U(64 - BUCKET_BITS)).astype(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles."""
    if not len(shingles):
        return 0
    total = np.add.reduce(shingles, keepdims=True) * _U(3) + _U(len(shingles))
    return int(mix(total + np.bitwise_xor.reduce(mix(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of the shingles. There are
    as many buckets as shingles, rounded up to a power of two."""
    buckets = max(64, 1 << (len(shingles) - 1).bit_length())
    held = np.bincount((shingles & _U(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def _folded(sketches: np.ndarray, size: int) -> np.ndarray:
    """Rows of sketches as they would be with ``size`` bytes each."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, size), axis=1)


def _may_link(left: list[dict], right: list[dict] | None, per_cent: int) -> bool:
    """Whether sketches leave room for a link between two groups, or within one (no ``right``).

    Each bucket in which two sketches differ holds a shingle that only one of the sets has.
    """
    members = left if right is None else right
    kinds: dict[int, list[int]] = {}
    for i, m in enumerate(members):
        kinds.setdefault(len(m["sketch"]), []).append(i)
    tables = [
        (np.array(at), np.array([members[i]["n"] for i in at]), np.frombuffer(b"".join(members[i]["sketch"] for i in at), np.uint8).reshape(len(at), size))
        for size, at in kinds.items()
    ]
    for i, m in enumerate(left):
        own = np.frombuffer(m["sketch"], np.uint8)[None]
        for at, n, sketches in tables:
            size = min(own.shape[1], sketches.shape[1])
            apart = np.bitwise_count(_folded(own, size) ^ _folded(sketches, size)).sum(axis=1, dtype=np.int64)
            both = n + m["n"]
            room = (both - apart) * (100 + per_cent) >= 2 * per_cent * both
            if (room & (at != i)).any() if right is None else room.any():
                return True
    return False


def _ceil_share(n, per_cent: int):
    return -((-n * per_cent) // 100)


def _measure(width: int):
    """Per document its set size, node and sketch; per task one array of bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                nodes.append(_node(s) if len(s) else None)
                sketches.append(_sketch(s) if len(s) else None)
                counts += np.bincount(_bucket(s), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.nulls(len(sizes), pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "sketch", "counts"],
            )
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.binary()), pa.array([counts], pa.list_(pa.int64()))],
            ["id", "n_shingles", "node", "sketch", "counts"],
        )

    return run


def _prefixes(width: int, per_cent: int, frequency: np.ndarray):
    """The rarest shingles of every document, as (token, node, n) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are sent once
        for batch in batches:
            tokens, nodes, sizes, held = [], [], [], 0
            for s in shingle_sets(batch.column("text"), width):
                node = _node(s)
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                keep = min(len(s), len(s) - _ceil_share(len(s), per_cent) + SHARED)
                tokens.append(s[np.lexsort((s, frequency[_bucket(s)]))[:keep]])
                nodes.append(np.full(keep, node, np.int64))
                sizes.append(np.full(keep, len(s), np.int64))
                held += keep
                if held > 200_000:
                    yield _rows(tokens, nodes, sizes)
                    tokens, nodes, sizes, held = [], [], [], 0
            if held:
                yield _rows(tokens, nodes, sizes)

    def _rows(tokens: list, nodes: list, sizes: list) -> pa.RecordBatch:
        columns = [np.concatenate(tokens).view(np.int64), np.concatenate(nodes), np.concatenate(sizes)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "n"])

    return run


def _sets(width: int):
    """(grp, node, shingles) of documents whose set is still the wanted one."""

    def rows(found: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.binary()
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["grp", "node", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            groups, nodes = batch.column("grp").to_pylist(), batch.column("node").to_pylist()
            for grp, node, s in zip(groups, nodes, shingle_sets(batch.column("text"), width), strict=True):
                if _node(s) == node:
                    found.append((grp, node, s.tobytes()))
                    held += s.nbytes
                if held > 8_000_000:
                    yield rows(found)
                    found, held = [], 0
            yield rows(found)

    return run


def _links(queries: dict[int, np.ndarray], members: dict[int, np.ndarray], per_cent: int) -> Iterator[tuple[int, int]]:
    """Links between the sets of two groups that connect something new."""
    names = list(members)
    sizes = np.array([len(members[k]) for k in names])
    tokens = np.concatenate([members[k] for k in names])
    order = np.argsort(tokens, kind="stable")
    owners = np.repeat(np.arange(len(names)), sizes)[order]
    union, first = np.unique(tokens[order], return_index=True)
    last = np.append(first[1:], len(tokens))
    root = {k: k for k in [*queries, *names]}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for name, query in queries.items():
        at = np.searchsorted(union, query)
        at[at == len(union)] = 0
        at = at[union[at] == query]
        if 100 * len(at) < per_cent * len(query):
            continue  # no member can be similar enough
        spans = last[at] - first[at]
        where = np.repeat(first[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        common = np.bincount(owners[where], minlength=len(names))
        for k in np.flatnonzero(100 * common >= per_cent * (len(query) + sizes - common)):
            a, b = find(name), find(names[k])
            if a != b:
                root[a] = b
                yield name, names[k]


def _open(per_cent: int):
    """Compare the two groups of each row, or one group with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for i in range(batch.num_rows):
                left, right = (
                    {m["node"]: np.frombuffer(m["shingles"], _U) for m in batch.column(c)[i].as_py() or []}
                    for c in ("left_sets", "right_sets")
                )
                found.extend(_links(left, right or left, per_cent))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], ["a", "b"]
            )

    return run


def _promising(per_cent: int):
    """The rows (left, right, first) whose groups may hold a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left_sketches"), batch.column("right_sketches")
            keep = [_may_link(left[i].as_py(), right[i].as_py(), per_cent) for i in range(batch.num_rows)]
            yield batch.select(["left", "right", "first"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare(pairs: DataFrame, groups: DataFrame, per_cent: int) -> DataFrame:
    """Links (a, b) between the nodes of the groups paired in ``pairs`` (left, right)."""
    left = groups.select(F.col("grp").alias("left"), F.col("sets").alias("left_sets"))
    right = groups.select(F.col("grp").alias("right"), F.col("sets").alias("right_sets"))
    rows = pairs.join(left, "left").join(right, "right").select("left_sets", "right_sets")
    return rows.mapInArrow(_open(per_cent), "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, per_cent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of ``per_cent`` / 100 or more. ``component_id`` is the smallest
    id reachable over links, the document's own included, so keeping the rows where it
    equals the id keeps one document of every group.

    A text with fewer words has one shingle, its whole sequence. Null, empty and blank
    texts have none and link with nothing. Repeated rows stay repeated; rows with a null
    id take part in links but never name a component that has another id. An empty table
    gives an empty result. Other columns are ignored.
    """
    tables = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = tables.write(
        texts.mapInArrow(_measure(width), "id long, n_shingles long, node long, sketch binary, counts array<long>")
    )
    rows = measured.where("counts is null").select("id", "n_shingles", "node")
    frequency = np.zeros(1 << BUCKET_BITS, np.int64)
    totals = measured.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n"))
    for bucket, n in totals.groupBy("bucket").agg(F.sum("n")).collect():
        frequency[bucket] = n

    prefixes = texts.mapInArrow(_prefixes(width, per_cent, frequency), "token long, node long, n long")
    first = prefixes.groupBy("token").agg(F.min("node").alias("family"), F.max("node").alias("other"))
    first = first.where("family < other").drop("other")
    shared = tables.write(prefixes.join(first, "token").select("token", "node", "n", "family").distinct())

    # The family of a document: the first holder of most of its shared shingles, or
    # itself if it shares too few with any.
    votes = shared.groupBy("node", "n", "family").agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.groupBy("node", "n").agg(F.max(F.struct("votes", "family")).alias("best"))
    enough = F.col("best.votes") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * per_cent / 100))
    family = votes.select("node", "n", F.when(enough, F.col("best.family")).otherwise(F.col("node")).alias("family"))
    parts = family.groupBy("family").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    member = tables.write(
        family.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .select("node", "n", "family", F.xxhash64("family", "part").alias("grp"))
    )
    sizes = member.groupBy("grp").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    matrix = shared.select("token", "node").join(member.select("node", "grp"), "node").select("token", "grp").distinct()
    matrix = matrix.join(sizes, "grp")
    other = matrix.select("token", *[F.col(c).alias(f"{c}_2") for c in ("grp", "least", "most")])
    needed = F.least(F.lit(SHARED), F.ceil(F.least("least", "least_2") * per_cent / 100))
    pairs = tables.write(
        matrix.join(other, "token")
        .where("grp < grp_2")
        .where((F.col("most") * 100 >= F.col("least_2") * per_cent) & (F.col("most_2") * 100 >= F.col("least") * per_cent))
        .groupBy(F.col("grp").alias("left"), F.col("grp_2").alias("right"))
        .agg(F.count(F.lit(1)).alias("common"), F.first(needed).alias("needed"))
        .where("common >= needed")
        .select("left", "right")
    )

    # First every group by itself and against the first group of its family.
    own = member.groupBy("grp").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select(F.col("grp").alias("left"), F.col("grp").alias("right"))
    heads = member.groupBy("family").agg(F.min("grp").alias("left"))
    stars = member.select("family", F.col("grp").alias("right")).distinct().join(heads, "family")
    stars = stars.where("left <> right").select("left", "right")
    other = pairs.join(stars, ["left", "right"], "left_anti").withColumn("first", F.lit(False))
    asked = own.union(stars).withColumn("first", F.lit(True)).union(other)
    texts_of = measured.where("node is not null").groupBy("node").agg(F.min("id").alias("source_id"), F.min("sketch").alias("sketch"))
    source = tables.write(member.select("grp", "node", "n").join(texts_of, "node"))
    sketches = source.groupBy("grp").agg(F.collect_list(F.struct("n", "sketch")).alias("sketches"))
    asked = asked.join(sketches.select(F.col("grp").alias("left"), F.col("sketches").alias("left_sketches")), "left")
    asked = asked.join(sketches.select(F.col("grp").alias("right"), F.col("sketches").alias("right_sketches")), "right")
    asked = asked.withColumn("right_sketches", F.when(F.col("left") != F.col("right"), F.col("right_sketches")))
    compared = tables.write(asked.mapInArrow(_promising(per_cent), "left long, right long, first boolean"))

    # Whole texts are read again only for the documents of these groups.
    opened = compared.select(F.col("left").alias("grp")).union(compared.select("right"))
    source = tables.write(source.join(opened, "grp", "left_semi").select("grp", "node", "source_id"))
    wanted = texts.where(key_filter(source, "source_id")(F.col("id"))).join(source, F.col("id").eqNullSafe(F.col("source_id")))
    sets = wanted.select("grp", "node", "text").mapInArrow(_sets(width), "grp long, node long, shingles binary")
    groups = tables.write(sets.groupBy("grp").agg(F.collect_list(F.struct("node", "shingles")).alias("sets")))

    alone = groups.join(compared.where("left = right").select(F.col("left").alias("grp")), "grp", "left_semi")
    alone = alone.select(F.col("sets").alias("left_sets"), F.lit(None).cast(groups.schema["sets"].dataType).alias("right_sets"))
    stars = compared.where("first and left <> right").select("left", "right")
    links = tables.write(alone.mapInArrow(_open(per_cent), "a long, b long").union(_compare(stars, groups, per_cent)))
    found = connected_components(links)

    # Then the other pairs of groups, unless all their members are connected already.
    placed = member.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = placed.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = (
        compared.where("not first").select("left", "right")
        .join(spread.select(F.col("grp").alias("left"), F.col("low").alias("l1"), F.col("high").alias("h1")), "left")
        .join(spread.select(F.col("grp").alias("right"), F.col("low").alias("l2"), F.col("high").alias("h2")), "right")
        .where("not (l1 = h1 and l2 = h2 and l1 = l2)")
        .select("left", "right")
    )
    links = links.union(_compare(rest, groups, per_cent))
    found = connected_components(links)

    placed = tables.write(
        rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return tables.result(placed.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    ))
