"""Conversations formatted for training, assembled column by column.

Each turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. A
control string inside a text is escaped: ``<|`` gets a backslash between its characters,
and where there are some already, one more. Unescaping takes one away, so every text
comes back as it was and no text can open or close a turn.

A batch is built without a loop over turns: the lengths of headers, texts and endings
give offsets by cumulative sums, these give an index for every output byte, and one
copy fills the preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Role whose texts bear loss.
LEARNED_ROLE = "assistant"
# Conversations are assembled in blocks of about this many turns.
BLOCK_TURNS = 2_000

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n([^<]*(?:<(?!\|)[^<]*)*)<\|im_end\|>\n")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C"}


def escape(texts: pa.Array) -> pa.Array:
    """Texts without ``<|``."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def role_name(role: str) -> str:
    """A role as headers spell it: %, < and line breaks are percent-encoded."""
    return "".join(_ROLE_CODES.get(c, c) for c in role)


def _role_of(name: str) -> str:
    for char, code in reversed(_ROLE_CODES.items()):
        name = name.replace(code, char)
    return name


def _data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets into them) of a string array."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(formatted texts, loss starts, loss ends) of conversations given as lists of
    structs with ``role`` and ``text``, both without nulls; positions in characters."""
    flat = turns.flatten()
    roles, texts = flat.field("role").dictionary_encode(), escape(flat.field("text"))
    headers = pa.array([f"{OPEN}{role_name(r)}\n" for r in roles.dictionary.to_pylist()] + [CLOSE], pa.string())
    fixed, fixed_at = _data(headers)
    body, body_at = _data(texts)
    which = roles.indices.to_numpy(zero_copy_only=False)

    source = np.concatenate([fixed, body])
    start = np.empty((len(flat), 3), np.int64)
    size = np.empty((len(flat), 3), np.int64)
    start[:, 0], size[:, 0] = fixed_at[which], np.diff(fixed_at)[which]
    start[:, 1], size[:, 1] = len(fixed) + body_at[:-1], np.diff(body_at)
    start[:, 2], size[:, 2] = fixed_at[-2], len(CLOSE)
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    index = np.repeat(start.ravel() - ends + size.ravel(), size.ravel()) + np.arange(total)
    out = np.empty(total, np.uint8)
    np.take(source, index, out=out)

    turn_ends = np.concatenate([[0], ends[2::3]]).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(turns), [None, pa.py_buffer(turn_ends[bounds].copy()), pa.py_buffer(out)]
    )

    # The same sums in characters place the loss mask.
    chars = np.empty((len(flat), 3), np.int64)
    chars[:, 0] = pc.utf8_length(headers).to_numpy(zero_copy_only=False)[which]
    chars[:, 1] = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    chars[:, 2] = len(CLOSE)
    before = np.concatenate([[0], np.cumsum(chars.sum(axis=1))])
    first = np.repeat(before[bounds[:-1]], np.diff(bounds))
    begin = before[:-1] - first + chars[:, 0]
    learned = np.array([r == LEARNED_ROLE for r in roles.dictionary.to_pylist()] or [False])[which] if len(flat) else np.zeros(0, bool)
    at = np.concatenate([[0], np.cumsum(learned)])[bounds].astype(np.int32)
    spans = [pa.ListArray.from_arrays(pa.array(at), pa.array(x[learned])) for x in (begin, begin + chars[:, 1])]
    return formatted.cast(pa.string()), *spans


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            held = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, held + BLOCK_TURNS, side="right")))
            part = batch.slice(at, to - at)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *assemble(part.column("turns"))], ["id", "formatted", "loss_starts", "loss_ends"]
            )
            at = to


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_starts`` and ``loss_ends``.

    Turns follow each other by ``turn``, ties by role and text. The loss spans, in
    characters, cover each assistant text once and nothing else. Null roles and texts
    count as empty; repeated rows are repeated turns; rows with a null id form one
    conversation. An empty table gives an empty result.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "id long, formatted string, loss_starts array<long>, loss_ends array<long>"
    return chats.mapInArrow(_format, schema).withColumnRenamed("id", id_col)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, learned = [], []
        columns = (batch.column(c).to_pylist() for c in ("formatted", "loss_starts", "loss_ends"))
        for text, starts, ends in zip(*columns, strict=True):
            turns.append([{"role": _role_of(r), "text": unescape(t)} for r, t in _TURN.findall(text)])
            learned.append("".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(turns, kind), pa.array(learned, pa.string())], [*batch.schema.names, "turns", "loss_text"]
        )


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Rows of :func:`format_chats` with what they hold: ``turns`` (role and text of each)
    and ``loss_text``, all text under the loss mask, both unescaped."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema.fields)
    return formatted.mapInArrow(_parse, f"{kept}, turns array<struct<role:string,text:string>>, loss_text string")
