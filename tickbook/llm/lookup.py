"""Dictionary pages: values that stand often are shuffled once for each page of documents, and so are the answers to them.

A page holds a few megabytes of documents. It keeps its own distinct values once, dealt into buckets by
value, and its documents as places in that list. Each bucket meets the values of all pages, answers each
distinct one, and sends the answers back; then every page puts them in their places. What moves grows with
the distinct values of the pages, and no value, however common, gathers more than one entry for each page.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.storage import written

PAGE_BYTES = 16 << 20
#: Of compression: packed values are written once and shuffled once.
LEVEL = 9


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers below 2**32, compressed; the low bytes of each stand together, then the next ones."""
    parts = [zstandard.compress(np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), LEVEL) for x in arrays]
    return b"".join(len(x).to_bytes(4, "little") + x for x in parts)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The inverse of packed."""
    out, at = [], 0
    while at < len(data):
        stop = at + 4 + int.from_bytes(data[at : at + 4], "little")
        out.append(np.ascontiguousarray(np.frombuffer(zstandard.decompress(data[at + 4 : stop]), np.uint8).reshape(4, -1).T).view("<u4").ravel())
        at = stop
    return out


def dealt(codes: np.ndarray, bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A place for each code, and by bucket the values in the order of their places; bucket[v] is the bucket of value v.

    A place leaves its bucket as the remainder. Frequent values have small places, which compress well.
    """
    order = np.argsort(-np.bincount(codes, minlength=len(bucket)), kind="stable")
    own = bucket[order].astype(np.int64)
    lists = np.split(order[np.argsort(own, kind="stable")], np.cumsum(np.bincount(own, minlength=buckets))[:-1])
    place = np.empty(len(bucket), np.int64)
    for i, values in enumerate(lists):
        place[values] = np.arange(len(values)) * buckets + i
    return place[codes], lists


def by_place(answers: list[np.ndarray]) -> np.ndarray:
    """What all buckets answer, at the places that `dealt` gave."""
    out = np.zeros(max(map(len, answers)) * len(answers), np.int64)
    for i, values in enumerate(answers):
        out[i : i + len(values) * len(answers) : len(answers)] = values
    return out


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all spans, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def slices_of(batch: pa.RecordBatch, sizes: np.ndarray, most: int = PAGE_BYTES):
    """batch in slices whose sizes add up to `most` or less; a larger row makes a slice of its own."""
    total, at = np.append(0, np.cumsum(sizes)), 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def looked_up(pages: DataFrame, answer: Callable[[list[bytes]], list[bytes]], fill: Callable[[dict, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """The rows that `fill` makes of each page and its answers.

    pages has a column `asked` (array<binary>): what the page asks each bucket. `answer` takes what all
    pages ask one bucket and gives an answer to each. `fill` takes a page's other columns and its answers, by bucket.
    """
    pages = written(pages.withColumn("page", F.monotonically_increasing_id()), "pages")

    def answered(table: pa.Table) -> pa.Table:
        return pa.table({"page": table.column("page"), "bucket": table.column("bucket"), "answer": pa.array(answer(table.column("asked").to_pylist()), pa.binary())})

    def filled(page: pa.Table, answers: pa.Table) -> pa.Table:
        by_bucket = answers.sort_by("bucket").column("answer").to_pylist()
        return fill(page, by_bucket)

    asked = pages.select("page", F.posexplode("asked").alias("bucket", "asked"))
    answers = asked.groupBy("bucket").applyInArrow(answered, "page long, bucket int, answer binary")
    return pages.drop("asked").groupBy("page").cogroup(answers.groupBy("page")).applyInArrow(filled, schema)
