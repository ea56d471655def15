"""Vectorised 64-bit hashes of the words and word shingles of a text.

Words are maximal runs of bytes other than the six ASCII white-space bytes
(0x20 and 0x09 to 0x0D) of the UTF-8 text.  A word's hash is a polynomial over
random byte values, taken from one running sum over the text, so a text costs a
few NumPy passes and no Python loop.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.RandomState(20240607)
_BYTE = _random.randint(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.randint(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Texts are hashed in pieces of about this many bytes, cut at white space, so scratch memory stays small.
PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for texts of up to n bytes."""
    if "up" not in _cache or len(_cache["up"]) < n:
        size = max(1 << 14, 1 << int(n - 1).bit_length())
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _cache["up"], _cache["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _pieces(data: bytes):
    """``data`` in pieces of about PIECE bytes that end at white space."""
    at = 0
    while len(data) - at > PIECE:
        end = at + PIECE
        step = 1 << 12
        while end < len(data):
            spaces = np.flatnonzero(SPACE[np.frombuffer(data, np.uint8, min(step, len(data) - end), end)])
            if len(spaces):
                end += int(spaces[0])
                break
            end += min(step, len(data) - end)
        yield data[at:end]
        at = end
    yield data[at:] if at else data


def _hash_piece(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    up, down = _tables(len(raw))
    inside = np.empty(len(raw) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    if len(data) <= PIECE:
        return _hash_piece(data)
    return np.concatenate([_hash_piece(p) for p in _pieces(data)])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter sequence, if not empty, counts as one run."""
    n = len(words)
    if n == 0:
        return words
    size, shift = min(size, n), np.uint64(min(size, n))
    out = np.full(n - size + 1, shift, np.uint64)
    for i in range(size):
        out += words[i : n - size + 1 + i] * (_PLACE[i % 64] + np.uint64(2 * (i // 64)))
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``size`` words, A-Z lower-cased."""
    return np.unique(window_hashes(word_hashes((text or "").encode("utf-8", "replace").lower()), size))
