"""Files of raw token ids with constant-time access by document key.

A stored table has one row per block of documents, in ascending order of their ids. A
block holds the raw ids of its documents back to back and a minimal perfect hash index:
a document's key hashes to a slot of its own, which names the place of its ids and a
fingerprint that tells foreign keys apart. Rows are written by Spark, so the files can
lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shingles import mix
from pitwall.llm.tokenizing import encoder

# A block is closed at this many ids or documents.
BLOCK_IDS = 2_000_000
BLOCK_DOCUMENTS = 8_192

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_NULL_KEY = 0x6E756C6C
BLOCKS = (
    "part int, before long, n_ids long, least long, most long, keys array<long>, repeats array<int>,"
    "seeds binary, prints binary, ends binary, width int, ids binary"
)


def key_hashes(keys: Iterable[int | None], repeats: Iterable[int]) -> np.ndarray:
    """64-bit hashes of document keys; ``repeats`` tells rows of the same key apart."""
    whole = np.array([_NULL_KEY if k is None else k & 0xFFFFFFFFFFFFFFFF for k in keys], _U)
    null = np.array([k is None for k in keys], _U)
    again = np.fromiter(repeats, np.int64).astype(_U)
    return mix(mix(whole) + _STEP * (again * _U(2) + null))


def build_index(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, slots): the minimal perfect hash of distinct ``hashes``.

    Keys fall into as many buckets as there are keys. For each bucket of several keys,
    largest first, a seed is searched that sends them all to free slots; a bucket with
    one key stores its slot directly, as a negative seed.
    """
    n = len(hashes)
    seeds, slots = np.zeros(n, np.int32), np.zeros(n, np.int64)
    bucket = (hashes % _U(max(1, n))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, first, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    used = np.zeros(n, bool)
    for k in np.argsort(-sizes, kind="stable"):
        if sizes[k] == 1:
            break
        own = order[first[k] : first[k] + sizes[k]]
        seed = 1
        while True:
            to = _slot(hashes[own], np.full(len(own), seed), n)
            if not used[to].any() and len(np.unique(to)) == len(to):
                break
            seed += 1
        seeds[names[k]], slots[own], used[to] = seed, to, True
    alone = sizes == 1
    free = np.flatnonzero(~used)
    seeds[names[alone]] = -free - 1
    slots[order[first[alone]]] = free
    return seeds, slots


def _slot(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + _STEP * seeds.astype(_U)) % _U(n)).astype(np.int64)


def find_slots(hashes: np.ndarray, seeds: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The slot of each hash, or -1 where the stored fingerprint belongs to another key."""
    n = len(seeds)
    seed = seeds[(hashes % _U(n)).astype(np.int64)]
    slot = np.where(seed < 0, -seed.astype(np.int64) - 1, _slot(hashes, np.maximum(seed, 0), n))
    return np.where(prints[slot] == (hashes >> _U(32)).astype(np.uint32), slot, -1)


def _write(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        repeats: list[int] = []
        held: list[bytes] = []
        n_ids, last, again = 0, object(), 0

        def block() -> pa.RecordBatch:
            hashes = key_hashes(keys, repeats)
            seeds, slots = build_index(hashes)
            prints, ends = np.zeros(len(keys), np.uint32), np.zeros((len(keys), 2), np.int64)
            prints[slots] = (hashes >> _U(32)).astype(np.uint32)
            stops = np.cumsum([len(b) // 4 for b in held])
            ends[slots] = np.stack([np.concatenate([[0], stops[:-1]]), stops], axis=1)
            ids = np.frombuffer(b"".join(held), "<u4").astype(f"<u{width}")
            known = [k for k in keys if k is not None]
            row = {
                "part": part, "before": before, "n_ids": n_ids, "least": min(known, default=None), "most": max(known, default=None),
                "keys": keys, "repeats": repeats, "seeds": seeds.tobytes(), "prints": prints.tobytes(), "ends": ends.tobytes(),
                "width": width, "ids": ids.tobytes(),
            }
            types = {"part": pa.int32(), "width": pa.int32(), "keys": pa.list_(pa.int64()), "repeats": pa.list_(pa.int32()),
                     "seeds": pa.binary(), "prints": pa.binary(), "ends": pa.binary(), "ids": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.int64())) for k, v in row.items()], list(row))

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for key, ids in zip(batch.column("id").to_pylist(), encode.encode(texts), strict=True):
                again = again + 1 if key == last else 0
                last = key
                keys.append(key)
                repeats.append(again)
                held.append(ids + end)
                n_ids += len(held[-1]) // 4
                if n_ids >= BLOCK_IDS or len(keys) >= BLOCK_DOCUMENTS:
                    yield block()
                    before += n_ids
                    keys, repeats, held, n_ids = [], [], [], 0
        if keys:
            yield block()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text of ``docs`` and store the ids under ``path``.

    ``tokenizer`` is a byte-level BPE file that every executor can read. ``end_id`` ends
    each document; a null text is just that id. Documents are stored in ascending order of
    their ids, null first, repeated ids next to each other. ``path`` must not exist.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranged = rows.repartitionByRange(n, "id").sortWithinPartitions("id", F.xxhash64("text"))
    ranged.mapInArrow(_write(tokenizer, end_id), BLOCKS).write.option("compression", "zstd").parquet(path)


def _asked(block: dict, wanted: list[int | None] | None) -> tuple[list[int | None], np.ndarray]:
    """Keys that the block holds, once per document, with their slots.

    Each wanted key is hashed to its slot; the fingerprint there turns most strangers away
    and the stored key the rest. Of a repeated key, the next document is tried until none is
    found.
    """
    seeds, prints = np.frombuffer(block["seeds"], np.int32), np.frombuffer(block["prints"], np.uint32)
    if wanted is None:
        return block["keys"], find_slots(key_hashes(block["keys"], block["repeats"]), seeds, prints)
    # Documents lie one after another and are never empty: their starts tell them apart.
    starts = np.frombuffer(block["ends"], np.int64).reshape(-1, 2)[:, 0]
    document = np.argsort(np.argsort(starts))
    tried, repeat, keys, slots = wanted, 0, [], []
    while tried:
        at = find_slots(key_hashes(tried, [repeat] * len(tried)), seeds, prints)
        found = [(k, s) for k, s in zip(tried, at, strict=True) if s >= 0 and (block["keys"][document[s]], block["repeats"][document[s]]) == (k, repeat)]
        keys += [k for k, _ in found]
        slots += [s for _, s in found]
        tried, repeat = [k for k, _ in found], repeat + 1
    return keys, np.array(slots, np.int64)


def _read(wanted: list[int | None] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                keys, slots = _asked(b, wanted)
                if (slots < 0).any():
                    raise ValueError(f"part {b['part']}: the index does not know one of the block's keys")
                spans = np.frombuffer(b["ends"], np.int64).reshape(-1, 2)[slots]
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()), pa.array(spans[:, 0] + b["before"] + b["base"]),
                        pa.array([ids[s:e].tobytes() for s, e in spans], pa.binary()),
                    ],
                    ["id", "start", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, path: str, keys: Iterable[int | None] | None = None, id_col: str = "doc_id") -> DataFrame:
    """Documents stored under ``path``: id, ``start`` (ids of all documents before it)
    and ``ids`` (little-endian unsigned 32-bit integers, the end id included).

    With ``keys`` (None among them asks for documents without an id), only blocks whose range
    holds one of them are read, and each document is found through its block's index.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written partition.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    bases, total = [], 0
    for part, n in sorted(parts):
        bases.append((part, total))
        total += n
    wanted = None if keys is None else list(set(keys))
    if wanted is not None:
        # The caller's keys are compared with the blocks' ranges, a few numbers each.
        asked = spark.createDataFrame([(k,) for k in wanted], "key long")
        inside = F.col("key").between(F.col("least"), F.col("most"))
        if None in wanted:
            inside |= F.col("key").isNull() & F.exists("keys", lambda k: k.isNull())
        blocks = blocks.join(F.broadcast(asked), inside, "left_semi")
    rows = blocks.join(F.broadcast(spark.createDataFrame(bases, "part int, base long")), "part")
    return rows.mapInArrow(_read(wanted), "id long, start long, ids binary").withColumnRenamed("id", id_col)
