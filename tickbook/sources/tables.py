"""Scanning the raw tables.

``read_raw_table`` reads one table across all snapshots, from Parquet (the
storage format we recommend: columnar, splittable, with struct-field
pruning) or from snapshot JSON files of either framing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickbook.sources.schemas import ADDED_AT_INGESTION, INPUT_TABLES
from tickbook.sources.snapshot_files import SNAPSHOT_FOLDERS, read_snapshot_json


def _added(spark: SparkSession, path: str, table: str) -> str:
    """Columns that ingestion added to this table, if it made it."""
    added = ADDED_AT_INGESTION.get(table)
    try:
        return f", {added}" if added and added.split()[0] in spark.read.parquet(path).columns else ""
    except AnalysisException:  # no files yet
        return ""


def read_raw_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw or input table under ``root`` with its declared schema.

    ``fmt`` is ``parquet`` (``root/table.parquet``), ``json`` (every JSON
    file below ``root/table``, indented arrays and JSON Lines alike) or
    ``snapshots`` (the ``root/DEX/KIND/`` folders the snapshot writer fills).
    """
    ddl = " ".join(INPUT_TABLES[table].split())
    if fmt == "parquet":
        path = f"{root.rstrip('/')}/{table}.parquet"
        return spark.read.schema(ddl + _added(spark, path, table)).parquet(path)
    if fmt == "json":
        return read_snapshot_json(spark, f"{root.rstrip('/')}/{table}", ddl)
    if fmt == "snapshots":
        dex, kind = SNAPSHOT_FOLDERS[table]
        return read_snapshot_json(spark, f"{root.rstrip('/')}/{dex}/{kind}", ddl)
    raise ValueError(f"unknown format {fmt!r}")


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_raw_table(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)
