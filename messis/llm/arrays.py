"""Arrow text columns as NumPy arrays: word boundaries, word hashes and hashes of word sequences.

Spark hands tasks Arrow batches. These helpers walk a batch in pieces of a few megabytes, so
memory stays bounded whatever the batch size, and treat all texts of a piece at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes of words made of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES[LOWER]


def _table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < size:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(size, PIECE_BYTES + 2), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= _STEP
    out ^= out >> np.uint64(29)
    out *= _STEP
    out ^= out >> np.uint64(32)
    return out


def text_pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) of consecutive texts; a null text is an empty one.

    A piece holds up to ``limit`` bytes, or one text that is longer.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary())
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        _, where, data = chunk.buffers()
        ends = np.frombuffer(where, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            yield first + row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]]
            row = stop
        first += len(chunk)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash of a byte array; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _table("up", len(data))[: len(data)], out=out[1:])
    return out


def scale(size: int) -> np.ndarray:
    """Factors that make differences of running hashes equal for equal bytes, by where these start."""
    return _table("down", size)


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes give equal hashes in every text."""
    return mix((prefix[ends] - prefix[starts]) * scale(len(prefix))[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes of the lower-cased bytes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of k consecutive words starting at each word, and whether these lie within one text."""
        n = len(self.hashes)
        out, inside = np.zeros(n, np.uint64), np.zeros(n, bool)
        if n >= k:
            for j in range(k):
                out[: n - k + 1] = out[: n - k + 1] * _STEP + self.hashes[j : n - k + 1 + j]
            last = np.repeat(self.bounds[1:], np.diff(self.bounds))
            inside[:] = np.arange(n) + k <= last
        return mix(out), inside


def find_words(offsets: np.ndarray, data: np.ndarray, letters: np.ndarray) -> Words:
    """Find the maximal runs of ``letters`` bytes within each text."""
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, span_hashes(prefix_hashes(data, lower=True), starts, ends), np.searchsorted(starts, offsets))


def spread(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given lengths, one after the other."""
    total = int(lengths.sum())
    return np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
