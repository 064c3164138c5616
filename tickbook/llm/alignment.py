"""Cross-tokenizer alignment: which tokens of two vocabularies stand for the same bytes of a text.

Vocabulary A is a byte-level BPE, B a SentencePiece model. All tokens of both, sorted by where they start,
are swept once with the running maximum of their ends: where a start reaches it, both vocabularies have a
boundary and a group ends. Within the groups every overlapping pair of tokens is a link. How many documents
hold a pair linked is counted over the corpus, each page's distinct pairs being looked up once
(see :mod:`tickbook.llm.lookup`).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tickbook.llm.byte_pairs import PATTERN
from tickbook.llm.lookup import by_place, dealt, looked_up, packed, slices_of, spans, unpacked
from tickbook.llm.storage import blocks_for

#: Bytes of text that are aligned at a time.
PIECE_BYTES = 2 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Vocabularies:
    """The content of both files: A's JSON and B's model."""

    a: bytes
    b: bytes


def read_vocabularies(a: str, b: str) -> Vocabularies:
    """Both vocabularies from their files."""
    with open(a, "rb") as first, open(b, "rb") as second:
        return Vocabularies(first.read(), second.read())


class Table:
    """By id, a vocabulary's token bytes and decimal digits."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = max(tokens) + 1
        every = [tokens.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(t) for t in every])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(every), np.uint8)
        self.digits = np.array([str(i).encode() for i in range(self.size)], "S10").view(np.uint8).reshape(-1, 10)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return self.data[spans(self.starts[ids], self.lengths[ids])]


@cache
def _first(content: bytes) -> tuple[tiktoken.Encoding, Table]:
    """A's encoder and tokens. Its ids must follow the order of its merges, as in every vocabulary trained in one go."""
    spec = json.loads(content)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"] for t in spec["added_tokens"]}
    ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of vocabulary A do not follow its merges")
    return tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}), Table({i: t for t, i in ids.items()})


@cache
def _second(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Table]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return model, Table({i: piece(i) for i in range(model.vocab_size())})


@dataclass
class Aligned:
    """Alignments of some texts: by text the counts, the groups as text, and distinct linked pairs with how often each is linked."""

    counts: np.ndarray
    groups: list[bytes]
    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


def _tokens(texts: list[str], words: Vocabularies) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both vocabularies, all texts in a row, and how many each text has; none for texts that either doesn't keep byte by byte."""
    (encoder, one), (model, two) = _first(words.a), _second(words.b)
    a = [encoder.encode_to_numpy(f" {t}", disallowed_special=()) if t else [] for t in texts]
    b = model.encode(texts, num_threads=1)
    flat = [np.concatenate([np.asarray(x, np.int64) for x in ids] or [np.zeros(0, np.int64)]) for ids in (a, b)]
    numbers = [np.array([len(x) for x in ids], np.int64) for ids in (a, b)]
    whole = np.frombuffer("".join(f" {t}" for t in texts if t).encode(), np.uint8)
    if not all(np.array_equal(table.joined(ids), whole) for table, ids in zip((one, two), flat, strict=True)):
        cuts = [np.split(ids, np.cumsum(n)[:-1]) for ids, n in zip(flat, numbers, strict=True)]
        kept = np.array([all(table.joined(c[i]).tobytes() == f" {t}".encode() for table, c in zip((one, two), cuts, strict=True)) for i, t in enumerate(texts)])
        flat = [ids[np.repeat(kept, n)] for ids, n in zip(flat, numbers, strict=True)]
        numbers = [n * kept for n in numbers]
    return *flat, *numbers


def align(texts: list[str], words: Vocabularies) -> Aligned:
    """Align all texts at once: they stand one after another, and every text begins a group."""
    a, b, n_a, n_b = _tokens(texts, words)
    one, two = _first(words.a)[1], _second(words.b)[1]
    long = np.concatenate([one.lengths[a], two.lengths[b]])
    end = np.concatenate([np.cumsum(long[: len(a)]), np.cumsum(long[len(a) :])])
    start = end - long
    order = np.lexsort((np.arange(len(start)) >= len(a), start))
    reached = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    text = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b)])
    n_groups = np.bincount(text[order[opens]], minlength=len(texts))

    first = np.searchsorted(end[len(a) :], start[: len(a)], "right")
    overlaps = np.searchsorted(start[len(a) :], end[: len(a)], "left") - first
    pair = np.repeat(a, overlaps) * two.size + b[spans(first, overlaps)]
    every = np.sort(np.repeat(text[: len(a)], overlaps) * (one.size * two.size) + pair)
    new = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    of, pair = np.divmod(every[new], one.size * two.size)
    counts = np.stack([n_a, n_b, n_groups, np.bincount(text[: len(a)], overlaps, len(texts)).astype(np.int64)])
    return Aligned(counts, _written_out(a, b, group, text, len(texts), one, two), of, pair // two.size, pair % two.size, np.diff(np.append(new, len(every))))


def _written_out(a: np.ndarray, b: np.ndarray, group: np.ndarray, text: np.ndarray, n: int, one: Table, two: Table) -> list[bytes]:
    """By text, its groups in order: ids of A with commas between, a bar, ids of B; groups are parted by semicolons."""
    order = np.argsort(group, kind="stable")  # in a group, A's tokens come first
    group, text, second = group[order], text[order], order >= len(a)
    last = lambda x: np.append(x[1:] != x[:-1], True)[: len(x)]
    between = np.where(last(text), 0, np.where(last(group), ord(";"), np.where(last(second), ord("|"), ord(",")))).astype(np.uint8)
    signs = np.concatenate([np.concatenate([one.digits[a], two.digits[b]])[order], between[:, None]], axis=1)
    data, sizes = signs[signs != 0].tobytes(), np.bincount(text, np.count_nonzero(signs, axis=1), n).astype(np.int64)
    return [data[stop - size : stop] for stop, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True)]


def _texts(batch: pa.RecordBatch, most: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for part in slices_of(batch, pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), most):
        yield part, pc.fill_null(part.column("text"), "").to_pylist()


def _rows(words: Vocabularies):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _texts(batch, PIECE_BYTES):
                found = align(texts, words)
                links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (found.a, found.b, found.times)], ["a", "b", "times"])
                at = np.searchsorted(found.text, np.arange(len(texts) + 1)).astype(np.int32)
                columns = [part.column("keys"), *map(pa.array, found.counts), pa.array([x.decode() for x in found.groups], pa.string()), pa.ListArray.from_arrays(pa.array(at), links)]
                yield pa.RecordBatch.from_arrays(columns, ["keys", *COUNTS, "groups", "links"])

    return of


def _keyed(docs: DataFrame, keep: list[str]) -> DataFrame:
    return docs.select(F.struct(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep))).alias("keys"), "text")


def _named(found: DataFrame, keep: list[str]) -> DataFrame:
    return found.select(*(F.col(f"keys.k{i}").alias(c) for i, c in enumerate(keep)), *found.columns[1:])


def aligned(docs: DataFrame, words: Vocabularies, keep: list[str]) -> DataFrame:
    """Columns `keep` of docs, then n_a, n_b, n_groups, n_links, groups and links of each row's whole text.

    `groups` holds the ids as text (`a1,a2|b1;a3|b2,b3`), `links` each linked pair of ids once, with how often
    it is linked. A is given the text with a space before it, as B adds one. Texts that are null, empty or not
    kept byte by byte by both vocabularies have no tokens. Special tokens in a text are ordinary text.
    """
    rows = _keyed(docs, keep)
    schema = StructType([rows.schema["keys"], *(StructField(c, LongType()) for c in COUNTS), StructField("groups", StringType())])
    schema = schema.add("links", ArrayType(StructType().add("a", "integer").add("b", "integer").add("times", "integer")))
    return _named(rows.mapInArrow(_rows(words), schema), keep)


def _pages(words: Vocabularies, buckets: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _second(words.b)[1].size
        for batch in batches:
            for page in slices_of(batch, pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()):
                parts = [align(texts, words) for _, texts in _texts(page, PIECE_BYTES)]
                pairs, places, docs = np.unique(np.concatenate([p.a * width + p.b for p in parts]), return_inverse=True, return_counts=True)
                a, b = np.divmod(pairs, width)
                places, lists = dealt(places, a % buckets, buckets)
                held = np.concatenate([np.bincount(p.text, minlength=p.counts.shape[1]) for p in parts])
                asked = [packed(a[own], b[own], docs[own]) for own in lists]
                told = pa.StructArray.from_arrays(
                    [*map(pa.array, np.concatenate([p.counts for p in parts], axis=1)), pa.array([hashlib.sha256(g).hexdigest() if g else "" for p in parts for g in p.groups])],
                    [*COUNTS, "groups_sha256"],
                )
                whole = pa.array([0, page.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(whole, x) for x in (page.column("keys"), told)), pa.array([packed(held, places, np.concatenate([p.times for p in parts]))], pa.binary()), pa.array([asked], pa.list_(pa.binary()))],
                    ["keys", "told", "places", "asked"],
                )

    return of


def _support(asked: list[bytes]) -> list[bytes]:
    """For the pairs of all pages in a bucket: how many documents link each, and whether no other pair of its A id has more."""
    lists = [unpacked(x) for x in asked]
    a, b, docs = (np.concatenate(x).astype(np.int64) for x in zip(*lists, strict=True))
    pairs, own = np.unique(a << 32 | b, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, own, docs)
    _, first, of = np.unique(pairs >> 32, return_index=True, return_inverse=True)
    best = total == (np.maximum.reduceat(total, first)[of] if len(first) else total)
    cuts = np.cumsum([len(x[0]) for x in lists])[:-1]
    return [packed(total[i] & 0xFFFFFFFF, total[i] >> 32, best[i]) for i in np.split(own, cuts)]


def _summed(page: pa.Table, answers: list[bytes]) -> pa.Table:
    held, places, times = unpacked(page.column("places")[0].as_py())
    low, high, leads = map(by_place, zip(*map(unpacked, answers), strict=True))
    count = high << 32 | low
    ends = np.append(0, np.cumsum(held, dtype=np.int64))
    by_text = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[ends]))
    told = page.column("told").combine_chunks().flatten()
    return pa.table({
        "keys": page.column("keys").combine_chunks().flatten(), **{c: told.field(c) for c in (*COUNTS, "groups_sha256")},
        "n_best": by_text(times * leads[places]), "count_sum": by_text(times * count[places]),
    })


def supported(docs: DataFrame, words: Vocabularies, keep: list[str]) -> DataFrame:
    """Columns `keep` of docs, the counts of `aligned`, a SHA-256 digest of its groups ('' without any), n_best and count_sum.

    A pair's support is the number of rows of docs that hold it linked. `n_best` counts links whose pair has
    the highest support of all pairs with its A id, ties included; `count_sum` adds up the support of all links.
    """
    rows = _keyed(docs, keep)
    told = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("groups_sha256", StringType())])
    pages = StructType([StructField("keys", ArrayType(rows.schema["keys"].dataType)), StructField("told", ArrayType(told)), StructField("places", BinaryType()), StructField("asked", ArrayType(BinaryType()))])
    schema = StructType([rows.schema["keys"], *told.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return _named(looked_up(rows.mapInArrow(_pages(words, blocks_for(docs.sparkSession)), pages), _support, _summed, schema), keep)
