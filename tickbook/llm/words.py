"""Words of many texts at once: boundaries and 64-bit hashes, computed on Arrow string buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Texts are worked through in pieces of about a megabyte, so memory does
not grow with the batch or with a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
    values[65:91] = values[97:123]
    word = np.ones(256, bool)
    word[[32, *range(9, 14)]] = False
    return values, word


_VALUES, _IS_WORD = _tables()
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base, modulo 2**64."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[name] = have
    return have[:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; a null text has no bytes."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _hash_piece(raw: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word; no word runs over a break."""
    word = _IS_WORD[raw]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = breaks[(breaks > 0) & (breaks < len(raw))]
    starts[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _power("up", int(BASE), len(raw)), out=sums[1:])
    inverse = pow(int(BASE), -1, 1 << 64)
    return first, last, _mixed((sums[last] - sums[first]) * _power("down", inverse, len(raw) + 1)[first] + (last - first).astype(np.uint64))


def _cut(raw: np.ndarray, start: int, stop: int) -> int:
    """The first place from start + PIECE_BYTES on where no word is cut."""
    at = start + PIECE_BYTES
    while at < stop:
        gap = np.flatnonzero(~_IS_WORD[raw[at : at + 4096]])
        if len(gap):
            return min(stop, at + int(gap[0]))
        at += 4096
    return stop


def words_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of consecutive texts: the first text's index, offsets of each text's words, then starts, ends and hashes of the words.

    Starts and ends are byte positions within the column's whole buffer (see text_buffers).
    A group holds about PIECE_BYTES of text; a longer text makes a group of its own.
    """
    raw, at = text_buffers(column)
    row, n = 0, len(at) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1)
        lo, hi = int(at[row]), int(at[stop])
        found, here = [], lo
        while here < hi or not found:
            to = hi if hi - here <= PIECE_BYTES else _cut(raw, here, hi)
            first, last, value = _hash_piece(raw[here:to], at[row : stop + 1] - here)
            found.append((first + here, last + here, value))
            here = to
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True)) if len(found) > 1 else found[0]
        yield row, np.searchsorted(starts, at[row : stop + 1]), starts, ends, hashes
        row = stop


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, ascending, of all runs of `width` words; of the whole text if it has fewer; none without words."""
    if not len(hashes):
        return hashes
    n = min(width, len(hashes))
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k : len(hashes) - n + 1 + k]
    return np.unique(_mixed(total))
