"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A text is split over its UTF-8 bytes: a table says which bytes belong to
words, and A-Z count as a-z.  Bytes of non-ASCII characters are 128 and
more, so a pattern that names ASCII characters only is exact on bytes.
A word's hash depends on its bytes alone, never on its place, its text
or the Python process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed together; longer texts are taken alone.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(outside: str) -> np.ndarray:
    """Which bytes belong to words, given the ASCII characters that do not."""
    inside = np.ones(256, dtype=bool)
    inside[[ord(c) for c in outside]] = False
    return inside


#: Words are what white space parts.
NOT_SPACE = byte_class(" \t\n\x0b\x0c\r")
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_values = _values[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_up, _down = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values spread evenly over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in order, in blocks of limited bytes, with the place of the first.

    Null counts as the empty text.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(data) >= limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def hashed_words(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (and the last end)."""
    global _up, _down
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if len(data) > len(_up):
        _up, _down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    member = inside[data]
    edges = np.flatnonzero(np.diff(member, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_values[data] * _up[:len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mixed((sums[ends - 1] - before) * _down[starts])
    limits = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, limits)
