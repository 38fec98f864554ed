"""Words, lines and their hashes for whole batches of texts, as numpy arrays.

The texts of an Arrow batch are handled as one byte array, in slices of a quarter
megabyte (a longer text is a slice of its own), so no text is ever cut and
memory stays small. Words and lines are found and hashed with array
operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def byte_flags(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[list(chars)] = True
    return flags


SPACE = byte_flags(b" \t\n\x0b\x0c\r")
#: Everything of ASCII that is neither letter nor digit.
NOT_ALNUM = byte_flags(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Bytes that begin a character in UTF-8.
LEADING = np.array([b & 0xC0 != 0x80 for b in range(256)])
#: A-Z to a-z, the rest unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, the same in every process.
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


@lru_cache(maxsize=4)
def _powers_upto(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_upto(max(SLICE_BYTES * 2, 1 << (n + 1).bit_length()))


class Texts:
    """A slice of consecutive texts of a batch.

    ``first`` is the batch row of the first text, ``data`` their UTF-8 bytes,
    and text i covers ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs without separators, none across texts."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal content everywhere."""
        up, down = _powers(len(self.data))
        if lower not in self._sums:
            data = LOWER[self.data] if lower else self.data
            self._sums[lower] = np.concatenate(
                (np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64))
            )
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """For ascending byte positions: where each text's begin, and their number at the end."""
        return np.searchsorted(positions, self.bounds)


def text_slices(texts: pa.Array) -> Iterator[Texts]:
    """The texts of one Arrow column in slices; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    content = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        begin = offsets[first]
        yield Texts(first, data[begin : offsets[last]], offsets[first : last + 1] - begin)
        first = last


def windows(hashes: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` items, none across texts, and the index of their first item.

    ``at`` holds where each text's items begin, with the total at its end.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    left = np.repeat(at[1:], np.diff(at))[:n] - np.arange(n)
    first = np.flatnonzero(left >= width)
    return mix(total[first]), first
