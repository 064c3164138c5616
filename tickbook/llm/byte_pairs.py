"""Byte-level BPE encoding and decoding of whole corpora, each distinct word encoded once.

Texts are split into pre-tokens (words with their leading space, numbers, runs of marks and white space).
Every page of documents keeps the places of its distinct words; the words go to buckets that encode each
once, the ids come back and are put together by place (see :mod:`tickbook.llm.lookup`). Decoding looks
every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tickbook.llm.lookup import LEVEL, by_place, dealt, looked_up, packed, slices_of, spans, unpacked
from tickbook.llm.storage import blocks_for
from tickbook.llm.words import BASE, _mixed, text_buffers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Bytes of text that are split at a time, and tokens that are put together at a time.
PIECE_BYTES, PIECE_TOKENS = 1 << 20, 1 << 18
END = 0xFF


def ranks_of(path: str) -> bytes:
    """The content of a file of ranks: on each line a token's bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@cache
def token_ids(ranks: bytes) -> dict[bytes, int]:
    """Each token's bytes and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a file of ranks, without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ids(ranks), special_tokens={})


@cache
def token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, and by id each token's start and length (-1: no such id)."""
    of = token_ids(ranks)
    starts, lengths = np.zeros(max(of.values()) + 1, np.int64), np.full(max(of.values()) + 1, -1, np.int64)
    at = np.fromiter(of.values(), np.int64, len(of))
    lengths[at] = size = np.fromiter(map(len, of), np.int64, len(of))
    starts[at] = np.cumsum(size) - size
    return np.frombuffer(b"".join(of), np.uint8), starts, lengths


@cache
def _classes() -> np.ndarray:
    """The class of every code point, as the encoder's own patterns see it."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    out = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}).encode_ordinary(every)
        out[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return out


def _split(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in UTF-8 bytes; texts begin at `first`."""
    place = np.flatnonzero((raw & 0xC0) != 0x80)
    code = raw[place].astype(np.uint32)
    for least, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        at = np.flatnonzero((code >= least) & (code < (0xE0, 0xF0, 0x100)[size - 2]) & (place + size <= len(raw)))
        point = code[at] & (0xFF >> size + 1)
        for k in range(1, size):
            point = point << 6 | raw[place[at] + k] & np.uint32(0x3F)
        code[at] = point + np.uint32(0x200000)  # kept apart from lead bytes until all are done
    code &= np.uint32(0x1FFFFF)
    kind = _classes()[code]
    begin = np.zeros(len(place) + 4, bool)
    text = np.zeros(len(place) + 4, bool)  # where a text begins; one after the last
    text[np.searchsorted(place, first)] = text[len(place)] = True
    begin[: len(place)] = text[: len(place)]
    begin[1 : len(place)] |= kind[1:] != kind[:-1]
    # The last white space before a word stands apart from the rest, and joins the word if it is a plain space.
    word = np.flatnonzero(begin[1 : len(place)] & ~text[1 : len(place)] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    begin[word - 1] = True
    begin[word[code[word - 1] == 32]] = False
    # Endings such as 's at the beginning of a pre-token.
    quote = np.flatnonzero(begin[: len(place)] & (code == 39))
    after = np.append(code, [0, 0, 0])
    one, two = after[quote + 1], after[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~text[quote + 1]
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))) & ~text[quote + 1] & ~text[quote + 2]
    begin[quote[short | long] + 1] = False
    begin[quote[short] + 2] = begin[quote[long] + 3] = True
    return place[np.flatnonzero(begin[: len(place)])]


def pre_tokens(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of all texts begin; text i has the bytes at[i] to at[i + 1]. Worked through in pieces."""
    found, here, end = [], 0, len(raw)
    white = np.zeros(256, bool)
    white[[32, *range(9, 14)]] = True
    starts = at[:-1][np.diff(at) > 0]
    while here < end:
        to = here + PIECE_BYTES
        while to < end:  # white space after a mark or letter of ASCII always begins a pre-token
            part = raw[to - 1 : to + 4096]
            gap = np.flatnonzero(white[part[1:]] & ~white[part[:-1]] & (part[:-1] < 128))
            if len(gap):
                to += int(gap[0])
                break
            to += 4096
        to = min(to, end)
        lo, hi = np.searchsorted(starts, [here, to])
        found.append(_split(raw[here:to], np.append(0, starts[lo:hi] - here)) + here)
        here = to
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def _bucket(words: pa.Array, buckets: int) -> np.ndarray:
    """Each word's bucket, by a hash of its bytes."""
    if not len(words):
        return np.zeros(0, np.int64)
    at, data = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1], np.frombuffer(words.buffers()[2], np.uint8)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
    return _mixed(np.add.reduceat(_mixed((data + np.uint64(1)) * BASE + place), at[:-1])) % np.uint64(buckets)


def _received(data: bytes) -> pa.Array:
    """Words that end in a byte which UTF-8 does not have."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    ends = np.flatnonzero(raw == END)
    return _binary(np.append(0, ends - np.arange(len(ends))), raw[raw != END])


def _pages(buckets: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for page in slices_of(batch, sizes):
                raw, at = text_buffers(page.column("text"))
                begin = pre_tokens(raw, at)
                found = _binary(np.append(begin, len(raw)), raw).dictionary_encode()
                order = pc.sort_indices(found.dictionary.cast(pa.binary())).to_numpy()  # neighbours compress well
                words, rank = found.dictionary.take(pa.array(order)), np.argsort(order)
                places, lists = dealt(rank[found.indices.to_numpy()], _bucket(words, buckets), buckets)
                asked = [zstandard.compress(b"".join(w + b"\xff" for w in words.take(pa.array(own)).to_pylist()), LEVEL) for own in lists]
                keys = pa.ListArray.from_arrays(pa.array([0, page.num_rows], pa.int32()), page.column("keys"))
                ends = np.searchsorted(begin, at)
                pa.default_memory_pool().release_unused()  # several workers share an executor's memory
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([packed(np.diff(ends), places)], pa.binary()), pa.array([asked], pa.list_(pa.binary()))], ["keys", "places", "asked"]
                )

    return of


def _encode(ranks: bytes):
    def answer(asked: list[bytes]) -> list[bytes]:
        lists = [_received(x) for x in asked]
        found = pa.concat_arrays(lists).dictionary_encode()
        encode = encoding(ranks).encode_ordinary
        ids = [encode(w.decode()) for w in found.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.int64, int(lengths.sum()))
        starts, out, row = np.cumsum(lengths) - lengths, [], 0
        for words in lists:
            own = found.indices[row : row + len(words)].to_numpy()
            row += len(words)
            out.append(packed(lengths[own], flat[spans(starts[own], lengths[own])]))
        return out

    return answer


def _reassemble(page: pa.Table, answers: list[bytes]) -> pa.Table:
    counts, places = unpacked(page.column("places")[0].as_py())
    lengths, ids = zip(*map(unpacked, answers), strict=True)
    before = np.cumsum([0, *map(len, ids)])
    starts = by_place([n + np.cumsum(x, dtype=np.int64) - x for n, x in zip(before[:-1], lengths, strict=True)])
    sized, ids = by_place(lengths), np.concatenate(ids)
    upto = np.append(0, np.cumsum(sized[places]))
    whole = np.empty(upto[-1], "<u4")
    for i in range(0, len(places), PIECE_TOKENS):
        part = places[i : i + PIECE_TOKENS]
        whole[upto[i] : upto[i + len(part)]] = ids[spans(starts[part], sized[part])]
    ends = (upto[np.append(0, np.cumsum(counts, dtype=np.int64))] * 4).astype(np.int32)
    out = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(whole)])
    return pa.table({"keys": page.column("keys").combine_chunks().flatten(), "ids": out})


def encoded(docs: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """Columns `keep` of docs and `ids`: the token ids of each row's whole text, as four little-endian bytes each.

    A null or empty text has no ids. Special tokens in a text are ordinary text. Repeated rows stay apart.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep))).alias("keys"), "text")
    key = rows.schema["keys"].dataType
    pages = StructType([StructField("keys", ArrayType(key)), StructField("places", BinaryType()), StructField("asked", ArrayType(BinaryType()))])
    found = looked_up(rows.mapInArrow(_pages(blocks_for(docs.sparkSession)), pages), _encode(ranks), _reassemble, StructType([StructField("keys", key), StructField("ids", BinaryType())]))
    return found.select(*(F.col(f"keys.k{i}").alias(c) for i, c in enumerate(keep)), "ids")


def _decode(ranks: bytes, column: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = token_bytes(ranks)
        for batch in batches:
            for part in slices_of(batch, pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), 4 * PIECE_BYTES):
                out = []
                for value in part.column(column):
                    ids = np.frombuffer(value.as_buffer() or b"", "<u4")
                    if len(ids) and (ids.max() >= len(lengths) or lengths[ids].min() < 0):
                        raise ValueError("an id that the vocabulary does not have")
                    out.append(b"".join(data[spans(starts[p], lengths[p])].tobytes() for p in (ids[i : i + PIECE_TOKENS] for i in range(0, len(ids), PIECE_TOKENS))))
                pa.default_memory_pool().release_unused()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*part.schema.names, "decoded"])

    return of


def decoded(encodings: DataFrame, ranks: bytes) -> DataFrame:
    """encodings and `decoded`: the bytes that its `ids` stand for. Null ids stand for none; an id outside the vocabulary is an error."""
    names = encodings.columns
    plain = encodings.toDF(*(f"c{i}" for i in range(len(names))))
    return plain.mapInArrow(_decode(ranks, names.index("ids")), StructType([*plain.schema.fields, StructField("decoded", BinaryType())])).toDF(*names, "decoded")
