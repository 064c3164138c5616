"""Publishing each Orca run's liquidity curve as its tick file arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.times import run_time
from tickbook.operators.history import orca_curves_by_run
from tickbook.sources.schemas import INPUT_TABLES
from tickbook.streaming.batches import commit_batch, read_committed
from tickbook.streaming.ingest import arriving

CURVE_SCHEMA = "pool string, extraction_timestamp timestamp_ntz, tick_index int, active_liquidity decimal(38,0)"


def stream_liquidity_curves(spark: SparkSession, ticks_landing: str, pools_sink: str, sink: str, checkpoint: str) -> StreamingQuery:
    """For every run whose tick rows arrive, append that run's curve of every pool to ``sink``.

    All rows of a run arrive together, so each micro-batch holds whole
    runs. Spacing comes from the ingested pool rows, which arrive no later than
    the ticks of the same run. The running sum needs
    an ordered frame, which streaming aggregations lack, so each batch is
    computed with the batch operators and committed exactly once.
    ``pools_sink`` is the pool table the pool stream appends to; it is read
    afresh for every batch.
    """
    pools_ddl = " ".join(INPUT_TABLES["orca_pools_raw"].split())
    ticks = arriving(spark, ticks_landing, "orca_ticks_raw")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select(run_time("extraction_timestamp").alias("_ts")).distinct()
        pools_table = spark.read.schema(pools_ddl).parquet(pools_sink)
        pools = pools_table.join(runs, run_time("extraction_timestamp") == F.col("_ts"), "left_semi")
        commit_batch(orca_curves_by_run(batch, pools), sink, batch_id)

    return (
        ticks.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_curves(spark: SparkSession, sink: str) -> DataFrame:
    return read_committed(spark, sink, CURVE_SCHEMA)
