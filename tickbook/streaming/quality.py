"""Not-null rule counts per arriving run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.operators.quality import SOURCE_NOT_NULL
from tickbook.streaming.batches import commit_batch, read_committed
from tickbook.streaming.ingest import arriving

COUNT_SCHEMA = "table_name string, column_name string, run string, rows bigint, failures bigint"


def rule_counts_by_run(df: DataFrame, table: str) -> DataFrame:
    """Rows and null violations per rule of ``table`` and run text (null runs form their own group)."""
    cols = SOURCE_NOT_NULL[table]
    agg = df.groupBy(F.col("extraction_timestamp").alias("run")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    parts = [
        agg.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "run", "rows", F.col(f"_n{i}").alias("failures"))
        for i, c in enumerate(cols)
    ]
    return reduce(DataFrame.unionByName, parts)


def stream_quality_counts(spark: SparkSession, landings: dict[str, str], sink: str, checkpoint_root: str) -> list[StreamingQuery]:
    """One stream per raw table; each batch's per-run rule counts are committed to ``sink``."""
    queries = []
    for table, landing in landings.items():
        stream = arriving(spark, landing, table)

        def per_batch(batch: DataFrame, batch_id: int, table: str = table) -> None:
            commit_batch(rule_counts_by_run(batch, table), f"{sink.rstrip('/')}/{table}", batch_id)

        queries.append(
            stream.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def read_quality_counts(spark: SparkSession, sink: str, tables: list[str]) -> DataFrame:
    """Totals per rule and run over every committed batch."""
    parts = [read_committed(spark, f"{sink.rstrip('/')}/{t}", COUNT_SCHEMA) for t in tables]
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy("table_name", "column_name", "run").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("failures").cast("bigint").alias("failures")
    )
