"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are assigned to the nearest of a set of unit centroids and compared within
their cell. A vector close to the border of another cell visits that cell as a guest,
so no pair at or above the threshold is missed: if the centroids' bisecting plane is
farther from a vector than the threshold's angle, nothing behind it can be similar.
Cells are cut into blocks of bounded size and every pair of blocks is one matrix
product, so a cell of any size is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.llm.graph import connected_components

# Vectors on which the centroids are fitted at most; every vector is assigned.
SAMPLE_VECTORS = 16_384
# Vectors a cell holds on average, up to MAX_CELLS cells; beyond that cells grow.
CELL_VECTORS = 4_096
MAX_CELLS = 4_096
# Vectors in a block: two blocks and their product fit in a task's memory.
BLOCK_VECTORS = 2_048


def fit_centroids(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Spherical k-means: ``k`` unit centroids of unit ``vectors``."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _matrix(blobs: list[bytes]) -> np.ndarray:
    """Unit rows in double precision from packed single-precision vectors."""
    x = np.frombuffer(b"".join(blobs), np.float32).reshape(len(blobs), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(centres: dict[int, np.ndarray], threshold: float):
    """Each vector at home in its cell and as a guest in later cells it borders on."""
    reach = math.sqrt(max(0.0, 1 - threshold * threshold)) + 1e-9 if threshold > 0 else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {size: _distances(c) for size, c in centres.items()}
        for batch in batches:
            lists = batch.column("embedding").to_pylist()
            nodes = batch.column("node").to_pylist()
            rows: list[tuple[int, int, bool, bytes]] = []
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(lists):
                by_size.setdefault(len(v), []).append(i)
            for size, where in by_size.items():
                blobs = [np.asarray(lists[i], np.float32).tobytes() for i in where]
                c = centres.get(size)
                if c is None:
                    rows += [(nodes[i], 0, False, b) for i, b in zip(where, blobs, strict=True)]
                    continue
                near = _matrix(blobs) @ c.T
                home = near.argmax(axis=1)
                for i, b, h, s in zip(where, blobs, home, near, strict=True):
                    rows.append((nodes[i], int(h), False, b))
                    guest = np.flatnonzero(s[h] - s <= reach * apart[size][h])
                    rows += [(nodes[i], int(g), True, b) for g in guest if g > h]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                    pa.array([r[2] for r in rows], pa.bool_()), pa.array([r[3] for r in rows], pa.binary()),
                ],
                ["node", "cell", "guest", "vector"],
            )

    return run


def _distances(centres: np.ndarray) -> np.ndarray:
    """Distances between all centres, never too small: rounding must not lose a guest."""
    c = centres.astype(np.float64)
    squares = np.einsum("ij,ij->i", c, c)
    return np.sqrt(np.maximum(squares[:, None] + squares - 2 * (c @ c.T), 0)) + 1e-6


def _stars(near: np.ndarray) -> list[tuple[int, int]]:
    """(row or column, its component's first row) of a block's link matrix; columns
    are numbered after the rows."""
    rows, cols = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    linked = near[np.ix_(rows, cols)]
    far = len(near)
    label = rows.copy()
    while len(rows):
        below = np.where(linked, label[:, None], far).min(axis=0)
        after = np.minimum(label, np.where(linked, below[None, :], far).min(axis=1))
        if (after == label).all():
            return [*zip(rows, label, strict=True), *zip(cols + far, below, strict=True)]
        label = after
    return []


def _products(threshold: float):
    """Links of two blocks: star edges (a, b), and (a, links) with each vector's count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left = batch.column("left_rows")[i].as_py()
                right = batch.column("right_rows")[i].as_py()
                same = batch.column("same")[i].as_py()
                near = _matrix([r["vector"] for r in left]) @ _matrix([r["vector"] for r in right]).T >= threshold
                names = [r["node"] for r in (*left, *right)]
                if same:
                    near = np.equal.outer(names[: len(left)], names[len(left) :]) < near
                copies = np.array([r["copies"] for r in (*left, *right)], np.int64)
                links = near @ copies[len(left) :]
                if not same:
                    links = np.concatenate([links, copies[: len(left)] @ near])
                edges = [(names[a], names[b]) for a, b in _stars(near)]
                counted = np.flatnonzero(links)
                a = [e[0] for e in edges] + [names[k] for k in counted]
                b = [e[1] for e in edges] + [None] * len(counted)
                n = [0] * len(edges) + links[counted].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, b, n)], ["a", "b", "links"])

    return run


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and their cosine, in double precision,
    is ``threshold`` (0 to 1) or more. ``n_links`` counts the other rows a vector links
    with, ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row whose id that is, one representative per group.

    Vectors that are null, empty, all zero or hold null or non-finite components, and
    rows without a label, link with nothing and are kept. Vectors of different lengths
    never link. Repeated rows count as separate vectors. Other columns are ignored.
    """
    base = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<float>").alias("embedding"),
    )
    sound = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")).cast("float")))
        & F.exists("embedding", lambda x: x != 0)
    )
    base = base.withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    rows = materialize(base.select("id", "node"))
    # Equal vectors are compared once and carry their number of copies.
    nodes = materialize(
        base.where("node is not null").groupBy("node")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
    )
    centres = {}
    for size, n in nodes.groupBy(F.size("embedding")).count().collect():
        k = min(MAX_CELLS, math.ceil(n / CELL_VECTORS))
        if k > 1:
            share = max(1, n // SAMPLE_VECTORS)
            some = nodes.where((F.size("embedding") == size) & (F.pmod(F.xxhash64("node"), F.lit(share)) == 0))
            sample = some.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).select("embedding").collect()
            centres[size] = fit_centroids(_matrix([np.asarray(r[0], np.float32).tobytes() for r in sample]), k)

    cells = nodes.select("node", "embedding").mapInArrow(
        _assign(centres, threshold), "node long, cell int, guest boolean, vector binary"
    )
    cells = cells.join(nodes.select("node", "label", "copies"), "node")
    cells = materialize(cells.withColumn("size", F.length("vector")))
    where = ["label", "size", "cell"]
    parts = cells.groupBy(*where, "guest").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts"))
    blocks = materialize(
        cells.join(parts, [*where, "guest"])
        .groupBy(*where, "guest", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows"))
        .withColumn("block", F.xxhash64(*where, "guest", "part"))
    )
    names = blocks.select(*where, "guest", "block")
    pairs = (
        names.where("not guest").withColumnRenamed("block", "left").drop("guest")
        .join(names.withColumnRenamed("block", "right"), where)
        .where("guest or left <= right").select("left", "right")
    )
    products = materialize(
        pairs.join(blocks.select(F.col("block").alias("left"), F.col("rows").alias("left_rows")), "left")
        .join(blocks.select(F.col("block").alias("right"), F.col("rows").alias("right_rows")), "right")
        .select("left_rows", "right_rows", F.expr("left = right").alias("same"))
        .mapInArrow(_products(threshold), "a long, b long, links long")
    )
    found = connected_components(products.where("b is not null").select("a", "b"))
    links = products.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "copies").join(links, "node", "left").join(found, "node", "left")
    placed = rows.join(placed, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    out = placed.join(least, "component", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
