"""Benchmark decontamination: benchmark items that stand in a text, edits allowed.

Texts and items are reduced to lower-case words with single spaces. Edits leave some stretches of an item
as they were. From an item's length and the share of edits follows how long a stretch stays whole with the
chance RECALL, edits being spread at random; every stretch of that length, from every place of an item, is
a key. Where a text has one of them, the item is a candidate. If the nearest SEGMENT bytes around the key
are alike too, thousands of candidates being compared at a time, the item-sized surroundings are compared
with the whole item by exact edit distance.

Stretches begin at every character, so scripts written without spaces are searched like others. Items too
short to be recognised by a part are looked up whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.words import _mixed, text_buffers

#: Share of occurrences with as many random edits as allowed that become candidates, for all items that are not looked up whole.
RECALL = 0.95
#: Least bytes of a key: shorter ones stand in every text. Items of fewer than WHOLE bytes are looked up whole.
LEAST, WHOLE = 5, 24
#: Candidates that are compared at a time, and bytes around a key that are compared first.
COMPARED, SEGMENT = 4096, 64
SPREAD, TABLE_BITS = np.uint64(0x9E3779B97F4A7C15), 22
PIECE_BYTES = 1 << 20
#: Characters of benchmark items that one pass over the documents searches for.
ITEM_CHARS = 6_000_000
FOUND = "array<struct<item_id:bigint,edits:int,start:bigint,length:int>>"


def _plain() -> np.ndarray:
    """Each byte in plain form: letters in lower case, digits and bytes of other characters as they are, the rest a space."""
    plain = np.full(256, 32, np.uint8)
    plain[128:] = np.arange(128, 256)
    plain[48:58], plain[97:123], plain[65:91] = np.arange(48, 58), np.arange(97, 123), np.arange(97, 123)
    return plain


PLAIN = _plain()


def reduced(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain bytes of all texts, each ending in a space, their offsets, and every kept byte's original place."""
    plain = PLAIN[raw]
    latin = np.flatnonzero((raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97) & (raw[:-1] == 0xC3)) + 1
    plain[latin] += 0x20  # capital letters of Latin-1 in UTF-8
    ends = at[1:] + np.arange(len(at) - 1)
    plain = np.insert(plain, at[1:], 32)
    word = plain != 32
    keep = word.copy()
    keep[1:] |= word[:-1]
    keep[ends] = True
    place = np.flatnonzero(keep)
    offsets = np.searchsorted(place, np.append(0, ends + 1))
    return plain[place], offsets, place - np.repeat(np.arange(len(ends)), np.diff(offsets))


@cache
def key_length(length: int, share: float) -> int:
    """The longest stretch that an item of `length` bytes keeps whole with nearly the chance RECALL where `share` of its bytes are edited."""
    if length < WHOLE:
        return length
    size, missed = LEAST, 0.8 * (1 - RECALL)
    while size < length:
        whole, none = (1 - share) ** (size + 1), [1.0] * (size + 1)
        none.append(1 - whole)  # chance of no whole stretch, by bytes read
        for i in range(size + 2, length + 1):
            none.append(none[-1] - share * whole * none[i - size - 2])
        if none[length] > missed:
            break
        size += 1
    return size - size % 2 if size > LEAST else size  # few different lengths: each is one more look at every place of a text


@cache
def most_in_segment(share: float) -> int:
    """Edits that SEGMENT bytes have at most, where `share` of all bytes are edited, but for a tenth of what RECALL lets go."""
    chance = [math.comb(SEGMENT, k) * share**k * (1 - share) ** (SEGMENT - k) for k in range(SEGMENT + 1)]
    return next(k for k in range(SEGMENT + 1) if sum(chance[: k + 1]) >= 1 - 0.1 * (1 - RECALL))


def _keys(plain: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, in rising order, a hash of the stretch of that many bytes from every place on."""
    width, hashes = 1, _mixed((plain.astype(np.uint64) + np.uint64(1)) * SPREAD)
    for size in sorted(sizes):
        while 2 * width <= size:
            hashes = hashes[:-width] * SPREAD + hashes[width:]
            hashes ^= hashes >> np.uint64(29)
            width *= 2
        if size <= len(plain):
            n = len(plain) - size + 1
            yield size, hashes[:n] * SPREAD + hashes[size - width :][:n]


@dataclass
class Items:
    """Benchmark items in plain form, also in one row; by key length, the sorted keys, whose they are and where they begin there."""

    ids: list[int]
    texts: list[bytes]
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    def tables(self) -> dict[int, np.ndarray]:
        """By key length, which leading bits any key has."""
        out = {}
        for size, (keys, _, _) in self.keys.items():
            out[size] = np.zeros(1 << TABLE_BITS, bool)
            out[size][keys >> np.uint64(64 - TABLE_BITS)] = True
        return out


def prepared(items: list[tuple[int, str]], share: float = 0.2) -> Items:
    """Keys of items (item_id, text); items without words match nothing."""
    plain, at, _ = reduced(*text_buffers(pa.array([t or "" for _, t in items], pa.string())))
    texts = [plain[a:b].tobytes().strip() for a, b in zip(at[:-1], at[1:], strict=True)]
    of_size: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        if text:
            of_size.setdefault(key_length(len(text), share), []).append(i)
    out = {}
    for size, some in of_size.items():
        lengths = np.array([len(texts[i]) for i in some])
        ends = np.cumsum(lengths)
        _, keys = next(_keys(np.frombuffer(b"".join(texts[i] for i in some), np.uint8), [size]))
        own = np.repeat(np.arange(len(some)), lengths)[: len(keys)]
        begin = np.arange(len(keys))
        inside = np.flatnonzero(begin + size <= ends[own])
        order = inside[np.argsort(keys[inside], kind="stable")]
        out[size] = (keys[order], np.array(some, np.int32)[own[order]], (begin - (ends - lengths)[own])[order].astype(np.int32))
    lengths = np.array([len(t) for t in texts], np.int64)
    return Items([i for i, _ in items], texts, np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths, out)


def least_edits(item: bytes, text: bytes, most: int) -> tuple[int, int]:
    """Fewest edits that turn item into some part of text, and where that part ends; most + 1 if there are more.

    One column of the edit table at a time, as bits of whole numbers.
    """
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    ones = (1 << len(item)) - 1
    up, down, score, top = ones, 0, len(item), 1 << len(item) - 1
    best, end = most + 1, 0
    for j, c in enumerate(text):
        equal = where.get(c, 0)
        across = equal | down
        equal |= (((equal & up) + up) ^ up)
        right, left = down | (ones & ~(equal | up)), up & equal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 & ones, left << 1 & ones
        up, down = left | (ones & ~(across | right)), right & across
        if score < best:
            best, end = score, j + 1
    return best, end


def least_edits_of_many(letters: np.ndarray, begin: np.ndarray, sizes: np.ndarray, plain: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fewest edits, as in `least_edits`, of letters[begin[i]:][:sizes[i]] in plain[first[i]:stop[i]], for all i at once.

    Sizes are 64 at most, so that a column of an edit table is one number; all columns advance together.
    """
    (begin, sizes), which = np.unique(np.stack([begin, sizes]), axis=1, return_inverse=True)
    which, one = which.ravel(), np.uint64(1)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    where = np.zeros(len(sizes) * 256, np.uint64)
    np.add.at(where, np.repeat(np.arange(len(sizes)) * 256, sizes) + letters[np.repeat(begin, sizes) + place], one << place.astype(np.uint64))
    at = first[:, None] + np.arange(int((stop - first).max()))
    text = np.where(at < stop[:, None], plain[np.minimum(at, len(plain) - 1)], 0).T + which * 256  # nothing matches a zero, so edits never fall there
    top = (sizes[which] - 1).astype(np.uint64)
    up, down = np.full(len(which), ~np.uint64(0)), np.zeros(len(which), np.uint64)
    best = score = sizes[which].astype(np.uint64)
    for column in text:
        equal = where[column]
        across = equal | down
        equal |= ((equal & up) + up) ^ up
        right, left = down | ~(equal | up), up & equal
        score = score + (right >> top & one) - (left >> top & one)
        right, left = right << one, left << one
        up, down = left | ~(across | right), right & across
        best = np.minimum(best, score)
    return best.astype(np.int64)


def _candidates(plain: np.ndarray, at: np.ndarray, items: Items, tables: dict[int, np.ndarray], share: float) -> np.ndarray:
    """Rows (text, item, first place, last place) where an item may begin, sorted.

    Places come in steps of 16, and neighbouring ones in one row, but for items that are looked up whole.
    """
    found = []
    for size, hashes in _keys(plain, list(items.keys)):
        keys, item, offset = items.keys[size]
        begun = np.flatnonzero(tables[size][hashes >> np.uint64(64 - TABLE_BITS)])
        lo, hi = np.searchsorted(keys, hashes[begun]), np.searchsorted(keys, hashes[begun], "right")
        times = hi - lo
        which = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        begun = np.repeat(begun, times)
        own, place = item[which].astype(np.int64), begun - offset[which]
        near = np.where(items.lengths[own] < WHOLE, place, place // 16 * 16)
        text = np.searchsorted(at, begun, "right") - 1
        _, first = np.unique((own * len(at) + text) * (2 * len(plain) + 1) + near + len(plain), return_index=True)
        first = first[_alike(plain, items, own[first], place[first], offset[which[first]] + size // 2, share)]
        found.append(np.stack([text, own, near])[:, first])
    text, own, place = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((place, own, text))
    text, own, place = text[order], own[order], place[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (own[1:] != own[:-1]) | (np.diff(place) > 48) | (items.lengths[own[1:]] < WHOLE)
    first = np.flatnonzero(new)
    return np.stack([text[first], own[first], place[first], place[np.append(first[1:], len(text))[: len(first)] - 1]], axis=1)


def _alike(plain: np.ndarray, items: Items, own: np.ndarray, place: np.ndarray, middle: np.ndarray, share: float) -> np.ndarray:
    """Which items, begun at these places, agree with the text well enough in the SEGMENT bytes around `middle`; those looked up whole all do."""
    alike = items.lengths[own] < WHOLE
    long, slack = np.flatnonzero(~alike), SEGMENT // 4
    for i in range(0, len(long), COMPARED):
        some = long[i : i + COMPARED]
        length = items.lengths[own[some]]
        size = np.minimum(length, SEGMENT)
        begin = np.clip(middle[some] - SEGMENT // 2, 0, length - size)
        first = np.maximum(place[some] + begin - slack, 0)
        stop = np.minimum(place[some] + begin + size + slack, len(plain))
        most = np.where(length > SEGMENT, most_in_segment(share), share * length)
        alike[some] = least_edits_of_many(items.letters, items.starts[own[some]] + begin, size, plain, first, stop) <= most
    return alike


def _stands(item: bytes, text: bytes, at: int) -> bool:
    """Whether item stands in text at this place as whole words; scripts of three bytes a character need no spaces around."""
    end = at + len(item)
    before = at == 0 or text[at - 1] == 32 or item[0] >= 0xE0
    return text[at:end] == item and before and (end >= len(text) or text[end] == 32 or item[-3:][0] >= 0xE0)


def _compared(plain: np.ndarray, at: np.ndarray, items: Items, found: np.ndarray, share: float) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, edits, where the part ends) of all candidates that have few enough edits."""
    short = items.lengths[found[:, 1]] < WHOLE
    for text, item, place, _ in found[short].tolist():
        whole = items.texts[item]
        if place >= at[text] and _stands(whole, plain[max(at[text], place - 1) : min(at[text + 1], place + len(whole) + 1)].tobytes(), int(place > at[text])):
            yield text, item, 0, place + len(whole)
    for text, item, first, last in found[~short].tolist():
        whole = items.texts[item]
        most = int(share * len(whole))
        first, stop = max(at[text], first - most), min(at[text + 1], last + 16 + len(whole) + most)
        edits, end = least_edits(whole, plain[first:stop].tobytes(), most)
        if edits <= most:
            yield text, item, edits, int(first) + end


def _search(items: Items, share: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = items.tables()
        for batch in batches:
            raw, at = text_buffers(pc.struct_field(batch.column("row"), "text"))
            row, found = 0, batch.column("leaks").to_pylist()
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1)
                plain, own, place = reduced(raw[at[row] : at[stop]], at[row : stop + 1] - at[row])
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for text, item, edits, end in _compared(plain, own, items, _candidates(plain, own, items, tables, share), share):
                    best[text, item] = min((edits, end), best.get((text, item), (edits, end)))
                for (text, item), (edits, end) in sorted(best.items()):
                    first = max(int(own[text]), end - int(items.lengths[item]))
                    start, length = int(place[first] - (at[row + text] - at[row])), int(place[min(end, len(place) - 1)] - place[first])
                    found[row + text].append({"item_id": items.ids[item], "edits": edits, "start": start, "length": length})
                row = stop
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "leaks"])

    return of


def with_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """docs with `leaks`: the items (item_id, text) of benchmark in each text, with edits, start and length in bytes.

    An item counts if at most `share` of its characters, in plain form, need an edit. Start and length
    are about right where there are edits. Null and empty texts and items match nothing; equal items are
    all named. An item of fewer than WHOLE bytes in plain form says too little by a part of it: it counts
    where it stands unedited, as whole words. A `leaks` column of docs is replaced. Items go to the tasks in groups of bounded size, one
    pass for each.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, out = chars // ITEM_CHARS + 1, docs.drop("leaks").select(F.struct("*").alias("row"), F.expr(f"cast(array() as {FOUND})").alias("leaks"))
    for g in range(groups):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).orderBy("item_id", "text").collect()]
        out = out.mapInArrow(_search(prepared(some, share), share), out.schema)
    return out.select("row.*", "leaks")
