"""Words of many texts at once, as 64-bit keys.

The texts of a chunk lie behind one another as UTF-8 bytes, and numpy finds all
words and their keys in a few passes over the bytes, without a Python object
for each word. Equal words have equal keys; that different words share one is
about as likely as one in 2^64 for each pair.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Bytes of text handled at once, unless a single text is longer.
CHUNK = 250_000
WORD, GAP, END = 0, 1, 2
STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 1 << 64)


class Words(NamedTuple):
    """One entry for each word, in text order."""

    row: np.ndarray  # number of its text
    piece: np.ndarray  # number of its piece; texts never share a piece
    key: np.ndarray  # int64
    start: np.ndarray  # bytes of ``raw``
    end: np.ndarray
    raw: bytes

    def texts(self, at: np.ndarray) -> list[str]:
        return [self.raw[s:e].decode() for s, e in zip(self.start[at].tolist(), self.end[at].tolist())]


def byte_kinds(gaps: bytes, ends: bytes = b"\n") -> np.ndarray:
    """The kind of each byte: part of a word, a gap between words, or the end
    of a piece. A line feed always ends a piece."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[[*ends, 0x0A]] = END
    return kinds


def mixed(key: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; different keys stay different."""
    key = key.astype(np.uint64, copy=True)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        key ^= key >> np.uint64(shift)
        key *= np.uint64(factor)
    return key ^ key >> np.uint64(32)


@lru_cache(maxsize=1)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of the step and of its inverse."""
    rising, falling = np.full(size, STEP, np.uint64), np.full(size, INVERSE, np.uint64)
    rising[0] = falling[0] = 1
    letters = mixed(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * seed))
    return letters, np.cumprod(rising), np.cumprod(falling)


def find_words(texts: list[str | None], kinds: np.ndarray, seed: int = 0) -> Words:
    """All words of ``texts``, with A-Z in lower case; null texts have none."""
    encoded = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8).copy()
    raw[(raw >= 0x41) & (raw <= 0x5A)] += 32
    kind = kinds[raw]
    inside = kind == WORD
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    size = -(-len(raw) // CHUNK) * CHUNK
    letters, rising, falling = _powers(size, seed)
    total = np.cumsum(letters[raw] * rising[: len(raw)])
    key = mixed((total[end - 1] - total[start - 1]) * falling[start]).view(np.int64)
    piece = np.cumsum(kind == END, dtype=np.int32)[start]
    first = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    return Words(np.searchsorted(first, start, "right") - 1, piece, key, start, end, raw.tobytes())


def chunks(texts: list[str | None], size: int = CHUNK) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``size`` characters each."""
    first = held = 0
    for at, text in enumerate(texts):
        length = len(text or "") + 1
        if held and held + length > size:
            yield slice(first, at)
            first, held = at, 0
        held += length
    if len(texts) > first:
        yield slice(first, len(texts))
