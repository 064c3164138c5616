"""Intermediate tables and folders on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickbook.session import checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's shared one."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet in the shared folder and read it back: a plan cut that survives lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks_for(spark: SparkSession, least: int = 64) -> int:
    """How many blocks to deal packed arrays into: one per shuffle partition, so a block shrinks as the cluster's setting grows."""
    return max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
