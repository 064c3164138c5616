"""Exactly-once output for ``foreachBatch`` sinks, without deleting anything.

A micro-batch may run again after a restart (its id is replayed with the
same input files). Each run of a batch writes to a fresh attempt folder and
then creates a commit marker ``_commits/batch=<id>/<attempt>``; readers take,
per batch id, the first committed attempt. A replayed batch therefore never
duplicates rows, and a half-written attempt (an executor or the driver lost
mid-write) is never read because it has no marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def commit_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``sink`` and record the commit."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    base = sink.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{base}/batch={batch_id}/attempt={attempt}")
    fs, marker, _ = _hadoop(spark, f"{base}/{_COMMITS}/batch={batch_id}/{attempt}")
    fs.create(marker, False).close()


def committed_paths(spark: SparkSession, sink: str) -> list[str]:
    """The first committed attempt folder of every batch."""
    base = sink.rstrip("/")
    fs, root, jvm = _hadoop(spark, f"{base}/{_COMMITS}")
    if not fs.exists(root):
        return []
    paths = []
    for batch_dir in fs.listStatus(root):
        name = batch_dir.getPath().getName()
        attempts = sorted((s.getModificationTime(), s.getPath().getName()) for s in fs.listStatus(batch_dir.getPath()))
        if attempts:
            paths.append(f"{base}/{name}/attempt={attempts[0][1]}")
    return sorted(paths)


def read_committed(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of every committed batch, once each."""
    paths = committed_paths(spark, sink)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
