"""Perplexity by an interpolated modified Kneser-Ney bigram model, counted in Spark.

Counting deals packed arrays of word pairs into blocks; a frequent first word spreads over several. Each block's
task writes its pairs as a sorted array of hashes with their counts. A second deal gathers, per word,
its count, the number of different words before it, and how many pairs it starts once, twice or more
often; those are sorted arrays as well. Scoring tasks memory-map all arrays from the shared folder,
which has to be mounted on every worker, and look words up by binary search.

The model's files grow with the training text: about 12 bytes for each different pair.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.storage import blocks_for, shared_folder
from tickbook.llm.words import BASE, _mixed, words_of

#: Stand-ins for a text's start and end; the end counts as a word, the start only as what comes before.
START, END = np.uint64(1), np.uint64(2)
#: Words that a task counts together before it deals them into blocks.
GATHERED = 1_500_000
#: Blocks that the pairs of one first word spread over.
SPREAD = 16
PACKED = ["first", "second", "counts"]
STATS = ["word", "tokens", "before", "once", "twice", "more"]


@dataclass
class Model:
    """Where the arrays are, and the corpus totals: tokens, words, and the discounts and their mass for both orders."""

    folder: str
    blocks: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_backoff: float


def mounted(path: str) -> Path:
    """The path of a folder that this machine's file system reaches; ValueError for one in another store."""
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped models need a folder that all workers mount, not {path}")
    return Path(unquote(parts.path))


def _block(first: np.ndarray, second: np.ndarray, blocks: int) -> np.ndarray:
    return (((first >> np.uint64(8)) + (second >> np.uint64(40)) % np.uint64(SPREAD)) % np.uint64(blocks)).astype(np.int32)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mixed(first * BASE + second)


def _groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(sorted_keys) else np.zeros(0, np.int64)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, each text's token offsets, the tokens (words and an end) and what stands before each."""
    for row, at, _, _, hashes in words_of(column):
        yield row, at + np.arange(len(at)), np.insert(hashes, at[1:], END), np.insert(hashes, at[:-1], START)


def _count(blocks: int):
    """Rows (block, first, second, counts) of packed, counted pairs."""

    def dealt(before: list[np.ndarray], tokens: list[np.ndarray]) -> pa.RecordBatch:
        first, second = np.concatenate(before), np.concatenate(tokens)
        order = np.argsort(_pair(first, second), kind="stable")
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        first, second, counts = first[starts], second[starts], np.diff(np.append(starts, len(order))).astype(np.uint32)
        to = _block(first, second, blocks)
        order = np.lexsort((first, to))
        first, second, counts, ends = first[order], second[order], counts[order], np.searchsorted(to[order], np.arange(blocks + 1))
        rows = [{"block": b} | {k: x[ends[b] : ends[b + 1]].tobytes() for k, x in zip(PACKED, (first, second, counts), strict=True)} for b in range(blocks) if ends[b] < ends[b + 1]]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int32()), *((k, pa.binary()) for k in PACKED)]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, tokens, held = [], [], 0
        for batch in batches:
            for _, _, now, last in _texts(batch.column("text")):
                before.append(last)
                tokens.append(now)
                held += len(now)
                if held >= GATHERED:
                    yield dealt(before, tokens)
                    before, tokens, held = [], [], 0
        if held:
            yield dealt(before, tokens)

    return of


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _save(path: Path, array: np.ndarray) -> None:
    """Write an array whole or not at all; a repeated task writes the same again."""
    path.parent.mkdir(parents=True, exist_ok=True)
    handle, name = tempfile.mkstemp(dir=path.parent, suffix=".part")
    with os.fdopen(handle, "wb") as out:
        np.save(out, array)
    os.replace(name, path)


def _store_pairs(folder: str, blocks: int):
    """Write a block's pairs; return what they add to each word's statistics, dealt by word."""

    def of(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        first, second, counts = (_column(table, k, t) for k, t in zip(PACKED, (np.uint64, np.uint64, np.uint32), strict=True))
        keys = _pair(first, second)
        order = np.argsort(keys, kind="stable")
        keys, first, second = keys[order], first[order], second[order]
        starts = _groups(keys)
        total = np.add.reduceat(counts[order].astype(np.int64), starts)
        keys, first, second = keys[starts], first[starts], second[starts]
        _save(mounted(folder) / f"pairs-{block}.npy", keys)
        _save(mounted(folder) / f"counts-{block}.npy", total.astype(np.uint32))
        words = np.concatenate([second, first])
        none = np.zeros(len(total), np.int64)
        stats = [np.concatenate(x) for x in ((total, np.where(first == START, total, 0)), (none + 1, none), *((none, k) for k in (total == 1, total == 2, total > 2)))]
        order = np.argsort(words, kind="stable")
        starts = _groups(words[order])
        words, stats = words[order][starts], [np.add.reduceat(x[order].astype(np.int64), starts) for x in stats]
        to = (words % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(blocks + 1))
        of_counts = np.bincount(np.minimum(total, 5), minlength=6)[1:5].tolist()
        columns = dict(zip(STATS, (words[order], *(x[order] for x in stats)), strict=True))
        rows = [{"block": b, "pairs": 0, "of_counts": [0] * 4} | {k: x[ends[b] : ends[b + 1]].tobytes() for k, x in columns.items()} for b in range(blocks) if ends[b] < ends[b + 1]]
        rows[0] |= {"pairs": len(total), "of_counts": of_counts}
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int32()), ("pairs", pa.int64()), ("of_counts", pa.list_(pa.int64())), *((k, pa.binary()) for k in STATS)]))

    return of


def _store_words(folder: str):
    """Write a block's word statistics; return its totals."""

    def of(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        words = _column(table, "word", np.uint64)
        order = np.argsort(words, kind="stable")
        starts = _groups(words[order])
        words = words[order][starts]
        stats = np.stack([np.add.reduceat(_column(table, k, np.int64)[order], starts) for k in STATS[1:]], axis=1)
        _save(mounted(folder) / f"words-{block}.npy", words)
        _save(mounted(folder) / f"stats-{block}.npy", stats)
        real = words != START
        before = stats[real, 1]
        totals = {
            "tokens": int(stats[real, 0].sum()), "words": int(real.sum()), "pairs": sum(table.column("pairs").to_pylist()),
            "pair_counts": np.sum(table.column("of_counts").to_pylist(), axis=0).tolist(), "word_counts": np.bincount(np.minimum(before, 5), minlength=6)[1:5].tolist(), "before": int(before.sum()),
        }
        return pa.Table.from_pylist([totals], pa.schema([(k, pa.list_(pa.int64()) if k.endswith("_counts") else pa.int64()) for k in totals]))

    return of


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two and more, from how many occur one to four times."""
    if not all(n[:3]):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3)]


def train(texts: DataFrame) -> Model:
    """Count all texts (text) and write the model's arrays to the shared folder. A null text counts as empty."""
    spark = texts.sparkSession
    folder, blocks = shared_folder(spark, "ngram-lm"), blocks_for(spark)
    mounted(folder)
    packed = texts.select("text").mapInArrow(_count(blocks), "block int, first binary, second binary, counts binary")
    words = packed.groupBy("block").applyInArrow(_store_pairs(folder, blocks), "block int, pairs long, of_counts array<long>, " + ", ".join(f"{k} binary" for k in STATS))
    totals = words.groupBy("block").applyInArrow(_store_words(folder), "tokens long, words long, pairs long, pair_counts array<long>, word_counts array<long>, before long")
    sums = totals.agg(*(F.coalesce(F.sum(k), F.lit(0)) for k in ("tokens", "words", "pairs", "before")), *(F.coalesce(F.sum(F.get(k, F.lit(i))), F.lit(0)) for k in ("pair_counts", "word_counts") for i in range(4))).first()
    tokens, words, pairs, before, of_pairs, of_words = *sums[:4], sums[4:8], sums[8:12]
    discounts = _discounts(of_words)
    taken = discounts[0] * of_words[0] + discounts[1] * of_words[1] + discounts[2] * (words - of_words[0] - of_words[1])
    return Model(folder, blocks, tokens, words, pairs, _discounts(of_pairs), discounts, taken / before if before else 1.0)


@lru_cache(maxsize=8)
def _arrays(folder: str, name: str, blocks: int) -> list[np.ndarray | None]:
    paths = [mounted(folder) / f"{name}-{b}.npy" for b in range(blocks)]
    return [np.load(p, mmap_mode="r") if p.exists() else None for p in paths]


def _look_up(model: Model, names: tuple[str, str], keys: np.ndarray, block: np.ndarray, width: int) -> np.ndarray:
    """The stored values of keys, or zeros; keys are searched in ascending order, block by block."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, block))
    ends = np.searchsorted(block[order], np.arange(model.blocks + 1))
    stored, values = (_arrays(model.folder, n, model.blocks) for n in names)
    for b in np.flatnonzero(np.diff(ends)):
        if stored[b] is not None:
            part = order[ends[b] : ends[b + 1]]
            at = np.minimum(np.searchsorted(stored[b], keys[part]), len(stored[b]) - 1)
            hit = stored[b][at] == keys[part]
            out[part[hit]] = values[b][at[hit]].reshape(-1, width)
    return out


def _less(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


def _score(model: Model):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, tokens, before in _texts(batch.column(batch.num_columns - 1)):
                n = len(at) - 1
                words, where = np.unique(np.append(tokens, START), return_inverse=True)
                stats = _look_up(model, ("words", "stats"), words, (words % np.uint64(model.blocks)).astype(np.int32), 5)[where]
                start, stats = stats[-1], stats[:-1]
                own = np.concatenate([start[None], stats[:-1]])
                own[at[:-1]] = start
                pairs = _look_up(model, ("pairs", "counts"), _pair(before, tokens), _block(before, tokens, model.blocks), 1)[:, 0]
                base = np.log10((stats[:, 0] + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                all_before = max(1, model.pairs)
                lower = _less(stats[:, 1], model.word_discounts) / all_before + model.word_backoff / (model.words + 1)
                times = np.maximum(own[:, 0], 1)
                left = np.where(own[:, 0] > 0, own[:, 2:] @ np.array(model.pair_discounts) / times, 1.0)
                chance = _less(pairs, model.pair_discounts) / times + left * lower
                text = np.repeat(np.arange(n), np.diff(at))
                sums = [np.diff(at), np.bincount(text, stats[:, 0] > 0, n).astype(np.int64), np.bincount(text, base, n), np.bincount(text, np.log10(chance), n)]
                kept = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays([*(kept.column(i) for i in range(kept.num_columns - 1)), *map(pa.array, sums)], [*kept.schema.names[:-1], "n_tokens", "n_known", "base_score", "score"])

    return of


def scored(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Columns `keep` of docs with n_tokens, n_known, base_score and score for the whole text.

    Tokens are the words and one end. n_known counts those that training had; base_score is the text's
    log10 probability by single words with half a count added, score that by the model. Perplexity is
    10 ** (-score / n_tokens). A null text is scored as an empty one.
    """
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(_score(model), f"{schema}, n_tokens long, n_known long, base_score double, score double")
