"""Hashed words and word shingles of whole texts, in numpy, one Arrow batch at a time.

A word is a run of bytes other than space, tab and the line and page breaks
(0x09-0x0D); A-Z are lower-cased, every other character keeps its bytes. Words and
shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes; one text always stays whole.
BLOCK_BYTES = 2_000_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) of ``texts`` holding about ``block_bytes`` each."""
    ends = _offsets(texts)[1:]
    at, n = 0, len(texts)
    base = _offsets(texts)[0]
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, base + block_bytes, side="right")))
        yield at, to
        at, base = to, ends[to - 1]


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


class _Powers:
    """Powers of the polynomial base and of its inverse, grown as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.full(n, _BASE, _U)
            self.down = np.full(n, _INVERSE, _U)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_powers = _Powers()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, index of each text's first word, plus the total).

    A null text counts as empty and has no words.
    """
    offsets = _offsets(texts)
    first = offsets[0]
    data = texts.buffers()[2]
    size = int(offsets[-1] - first)
    if data is None or size == 0:
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    raw = _LOWER[np.frombuffer(data, np.uint8, size, int(first))]
    edges = offsets - first
    inside = _IS_WORD[raw]
    # A word starts where the byte before is a separator or belongs to another text.
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = edges[(edges > 0) & (edges < size)]
    opens[cut] |= inside[cut]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cut - 1] |= inside[cut - 1]
    ends = np.flatnonzero(closes)
    up, down = _powers.upto(size + 1)
    sums = np.zeros(size + 1, _U)
    np.cumsum((raw.astype(_U) + _U(1)) * up[:size], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * down[starts] + (ends - starts).astype(_U))
    return hashes, np.searchsorted(starts, edges)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``width`` words as sorted hashes.

    A text of fewer words has one shingle, its whole sequence; one without words, or
    null, has none.
    """
    for at, to in text_blocks(texts):
        words, bounds = word_hashes(texts.slice(at, to - at))
        n = len(words)
        joined = np.zeros(max(0, n - width + 1), _U)
        for k in range(width):
            joined = joined * _U(_BASE) + words[k : k + len(joined)]
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                h = _U(b - a)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        h = h * _U(_BASE) + w
                yield mix(np.array([h], _U))
            else:
                yield np.zeros(0, _U)
