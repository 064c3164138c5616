"""Nearest neighbours with randomly rotated one-bit codes.

Each vector, less the mean, is padded and rotated at random; the signs of the result are its code. The
inner product with a query follows from the code and two numbers kept with it (the length, and how well
the code points along the vector), with a bound on the error. In each block of the index, only vectors
whose least possible distance is within the k-th smallest largest-possible distance are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.storage import written

INDEX_BLOCK, QUERY_BLOCK = 2048, 1024
#: Error bound in standard deviations: a true neighbour is missed about once in ten thousand times.
SPREAD = 4.0


def rotation(size: int, bits: int, seed: int = 0) -> np.ndarray:
    """A random (size, bits) matrix with orthonormal rows."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, size)))[0].T.astype(np.float32)


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """(vec_id, embedding) of vectors that have an id, are not null or zero, and hold finite numbers only."""
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    found = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where("vec_id is not null and embedding is not null").where(finite)
    return found if size is None else found.where(F.size("embedding") == size)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            total = _matrix(batch.column("embedding")).astype(np.float64).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "total": [total]}, pa.schema([("n", pa.int64()), ("total", pa.list_(pa.float64()))]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(turn: np.ndarray, mean: np.ndarray):
    """Blocks of the index: ids, codes, lengths, directions and the vectors themselves, packed."""
    names = ("ids", "codes", "lengths", "along", "vectors")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, INDEX_BLOCK):
                part = batch.slice(lo, INDEX_BLOCK)
                ids, vectors = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), _matrix(part.column("embedding"))
                turned = (vectors - mean) @ turn
                lengths = np.linalg.norm(turned, axis=1)
                along = np.abs(turned).sum(axis=1) / np.maximum(lengths, 1e-30) / np.sqrt(turned.shape[1])
                packed = (ids, np.packbits(turned > 0, axis=1), lengths.astype(np.float32), along.astype(np.float32), vectors.astype(np.float32))
                yield pa.RecordBatch.from_pydict({"block": [int(ids[0])], **{k: [x.tobytes()] for k, x in zip(names, packed, strict=True)}})

    return of


def nearest_in_block(index: dict, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, mean: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and exact distances of its k nearest other vectors in a block."""
    bits = turn.shape[1]
    own, lengths, along = (np.frombuffer(index[n], t) for n, t in (("ids", np.int64), ("lengths", np.float32), ("along", np.float32)))
    vectors = np.frombuffer(index["vectors"], np.float32).reshape(len(own), -1)
    signs = np.unpackbits(np.frombuffer(index["codes"], np.uint8).reshape(len(own), -1), axis=1, count=bits).astype(np.float32) * 2 - 1
    turned = (queries - mean) @ turn
    far = np.linalg.norm(turned, axis=1)
    along = np.maximum(along, 1e-6)
    inner = (turned @ signs.T) / np.sqrt(bits) / along * lengths
    error = far[:, None] * (lengths * SPREAD * np.sqrt(np.maximum(1 - along**2, 0)) / along / np.sqrt(bits - 1))
    square = far[:, None] ** 2 + lengths**2 - 2 * inner
    low, high = square - 2 * error, np.where(own[None, :] == ids[:, None], np.inf, square + 2 * error)
    if len(own) > k:
        limit = np.partition(high, k - 1, axis=1)[:, k - 1]
        chosen = low <= limit[:, None] + 1e-5 * (1 + np.abs(limit[:, None]))
    else:
        chosen = np.ones_like(low, bool)
    chosen &= own[None, :] != ids[:, None]
    out = []
    for q, row in zip(queries.astype(np.float64), chosen, strict=True):
        pick = np.flatnonzero(row)
        exact = np.sqrt(((vectors[pick].astype(np.float64) - q) ** 2).sum(axis=1))
        names, where = np.unique(own[pick], return_inverse=True)  # an id that repeats counts once, where it is nearest
        least = np.full(len(names), np.inf)
        np.minimum.at(least, where, exact)
        best = np.lexsort((names, least))[:k]
        out.append((names[best], least[best]))
    return out


def _search(turn: np.ndarray, mean: np.ndarray, k: int):
    def of(table: pa.Table) -> pa.Table:
        ids, queries = (np.frombuffer(table.column(n)[0].as_py(), t) for n, t in (("query_ids", np.int64), ("queries", np.float32)))
        queries = queries.reshape(len(ids), -1)
        parts = []
        for index in table.select(["ids", "codes", "lengths", "along", "vectors"]).to_pylist():
            found = nearest_in_block(index, ids, queries, turn, mean, k)
            parts.append((np.repeat(ids, [len(x) for x, _ in found]), *(np.concatenate(x) for x in zip(*found, strict=True))))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return of


def _packed_queries(table: pa.Table) -> pa.Table:
    ids = table.column("vec_id").to_numpy().astype(np.int64)
    return pa.table({"query_block": table.column("query_block")[:1], "query_ids": [ids.tobytes()], "queries": [_matrix(table.column("embedding").combine_chunks()).astype(np.float32).tobytes()]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of vectors (vec_id, embedding) for each query of the same form.

    score is the Euclidean distance in double precision; ties go to the smaller vec_id. A query's own id
    is no candidate. Vectors that are null, zero, without an id, of another length than most, or hold a
    null or non-finite number take no part. An id that repeats counts once per query, with its nearest vector.
    Every query block meets every index block; neither is held whole by a task or the driver.
    """
    good = usable(vectors)
    size = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = usable(vectors, size["size"])
    sums = good.select("embedding").mapInArrow(_sums, "n long, total array<double>").select("n", F.posexplode("total"))
    mean = np.array([r["mean"] for r in sums.groupBy("pos").agg((F.sum("col") / F.sum("n")).alias("mean")).orderBy("pos").collect()], np.float32)
    turn = rotation(len(mean), max(bits, len(mean)) + 7 & ~7)
    index = written(good.mapInArrow(_blocks(turn, mean), "block long, ids binary, codes binary, lengths binary, along binary, vectors binary"), "codes")
    asked = usable(queries, size["size"])
    n = asked.count() // QUERY_BLOCK + 1
    packed = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).groupBy("query_block").applyInArrow(_packed_queries, "query_block int, query_ids binary, queries binary")
    pairs = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(packed, "query_block")
    pairs = pairs.repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), "query_block", "block")  # few bytes, much work
    found = pairs.groupBy("query_block", "block").applyInArrow(_search(turn, mean, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
