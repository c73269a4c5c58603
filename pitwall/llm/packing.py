"""Packing tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and tokens that bear loss. The
next piece for an open sequence is the one whose demands point the same way as the room
that is left (the largest dot product). When nothing fits whole, the longest example is
cut to fill the rest, so sequences end full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tokenizing import encoder

# Examples among which a task chooses; more are read as these are placed.
POOL = 512


class Limits(NamedTuple):
    """Most tokens, segments and loss-bearing tokens of one sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of an example, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(examples: Iterable[tuple[int, int]], limits: Limits = Limits(), pool: int = POOL) -> Iterator[Piece]:
    """Pieces of ``examples``, given as (tokens, first token that bears loss).

    Every token lies in exactly one piece, and the pieces of a sequence follow each
    other without a gap. Only the last sequence can be short for want of examples.
    """
    source = enumerate(examples)
    caps = np.array(limits, float)
    # Columns: tokens left, one segment, loss-bearing tokens left.
    need = np.zeros((pool, 3))
    name, done, total, quiet = (np.zeros(pool, np.int64) for _ in range(4))
    empty, sequence = list(range(pool)), 0

    def refill() -> None:
        while empty:
            row = next(source, None)
            if row is None:
                return
            k, (tokens, first_loss) = row
            if tokens:
                i = empty.pop()
                name[i], done[i], total[i], quiet[i] = k, 0, tokens, min(first_loss, tokens)
                need[i] = tokens, 1, tokens - quiet[i]

    refill()
    while len(empty) < pool:
        room, offset = caps.copy(), 0
        while room.min() >= 0 and room[0] > 0 and room[1] > 0 and len(empty) < pool:
            live = need[:, 0] > 0
            fits = live & (need <= room).all(axis=1)
            if fits.any():
                i = int(np.argmax(np.where(fits, (need / caps) @ (room / caps), -1)))
                length = int(need[i, 0])
            else:
                i = int(np.argmax(need[:, 0]))
                length = int(min(room[0], max(0, quiet[i] - done[i]) + room[2]))
                if length == 0:
                    break
            loss = max(0, int(done[i]) + length - max(int(done[i]), int(quiet[i])))
            yield Piece(int(name[i]), int(done[i]), length, sequence, offset)
            offset += length
            room -= (length, 1, loss)
            done[i] += length
            need[i] = total[i] - done[i], 1, need[i, 2] - loss
            if done[i] == total[i]:
                need[i] = 0
                empty.append(i)
                refill()
        sequence += 1


def _pack(path: str, end_id: int, limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), np.array([end_id], "<u4").tobytes()
        held: dict[int, tuple[int | None, bytes, int]] = {}
        base = TaskContext.get().partitionId() << 33

        def examples() -> Iterator[tuple[int, int]]:
            k = 0
            for batch in batches:
                texts, quiet = batch.column("text").to_pylist(), batch.column("quiet").to_pylist()
                for key, ids, prompt in zip(batch.column("id").to_pylist(), encode.encode(texts), quiet, strict=True):
                    silent = len(next(encode.encode([prompt]))) // 4 if prompt else 0
                    held[k] = key, ids + end, len(ids) // 4 + 1
                    yield len(ids) // 4 + 1, silent
                    k += 1

        rows: list[tuple] = []
        for p in pack(examples(), limits):
            key, ids, tokens = held[p.example]
            rows.append((key, p.start, p.length, tokens, base + p.sequence, p.offset, ids[4 * p.start : 4 * (p.start + p.length)]))
            if p.start + p.length == tokens:
                del held[p.example]
            if len(rows) == 2048:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
    id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
) -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian
    unsigned 32-bit integers).

    Each document is encoded whole and ended by ``end_id``; a null text is just that id.
    ``prompt_col`` may name a column with the leading part of the text that bears no loss.
    Every task packs the rows it reads, without a shuffle, and leaves one short sequence at
    most. Repeated rows are separate documents; an empty table gives no pieces.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), prompt.alias("quiet"))
    schema = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(_pack(tokenizer, end_id, limits), schema).withColumnRenamed("id", id_col)
