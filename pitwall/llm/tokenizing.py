"""Byte-level BPE encoding of whole texts with a per-process cache of word pieces."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import filterfalse

import numpy as np

# Pieces that a Python worker remembers at most.
CACHE_PIECES = 400_000
# Texts encoded together.
TEXTS = 64

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ſ"
_DIGITS = "0-9²³¹¼-¾"
# The split of byte-level BPE, written out for the characters of _PLAIN.
_PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+")
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e¡-ſ]*")

# Byte-level BPE spells printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLED = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PieceEncoder:
    """Encodes texts to the same ids as the tokenizer in ``path``.

    Byte-level BPE encodes each piece of its split on its own, so the ids of a piece
    can be reused wherever it occurs again. Texts with characters outside Latin
    scripts, or with a special token's string, go to the tokenizer as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, bytes] = {}

    def _raw(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece, from the merges alone, without the tokenizer's own split."""
        tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(_SPELLED))
        return array("I", [t.id for t in tokens]).tobytes()

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), TEXTS):
            some = [t or "" for t in texts[at : at + TEXTS]]
            plain = [bool(_PLAIN.fullmatch(t)) and not any(s in t for s in self.special) for t in some]
            pieces = [_PIECE.findall(t) if p else None for t, p in zip(some, plain, strict=True)]
            if len(self.cache) > CACHE_PIECES:
                self.cache.clear()
            unseen: set[str] = set()
            for p in pieces:
                if p:
                    unseen.update(filterfalse(self.cache.__contains__, p))
            self.cache.update((u, self._piece(u)) for u in unseen)
            known = self.cache.__getitem__
            for text, p in zip(some, pieces, strict=True):
                yield self._raw([text])[0] if p is None else b"".join(map(known, p))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for the tokenizer file ``path``."""
    return PieceEncoder(path)
