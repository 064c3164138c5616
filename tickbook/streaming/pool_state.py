"""A table of each Orca pool's most recent state, upserted as runs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.numbers import decimal_or_null
from tickbook.functions.times import newest_first, run_time
from tickbook.plans.publish import publish_table, read_published
from tickbook.streaming.ingest import arriving

STATE_SCHEMA = (
    "pool_address string, last_seen timestamp_ntz, tick_current_index int, liquidity decimal(38,0), "
    "token_a_amount decimal(20,0), token_b_amount decimal(20,0)"
)
TABLE = "current_pool_state"


def latest_pool_rows(pools: DataFrame) -> DataFrame:
    """Per pool, its row from the newest run it appears in (a repeat in a run: smallest token).

    Written as one ``min(struct(...))`` aggregate, it runs unchanged as a
    streaming aggregation: the state store keeps the best row per pool, so
    an older run arriving late can never replace a newer one.
    """
    ts = run_time("extraction_timestamp")
    row = F.struct(
        ts.alias("last_seen"),
        F.col("whirlpool.tick_current_index").alias("tick_current_index"),
        decimal_or_null("whirlpool.liquidity").alias("liquidity"),
        decimal_or_null("token_vault_a_amount.amount", 20).alias("token_a_amount"),
        decimal_or_null("token_vault_b_amount.amount", 20).alias("token_b_amount"),
    )
    best = F.min(F.struct(newest_first(ts).alias("_age"), F.col("whirlpool.token").alias("_token"), row.alias("r")))
    return (
        pools.where(ts.isNotNull() & F.col("whirlpool.pubkey").isNotNull())
        .groupBy(F.col("whirlpool.pubkey").alias("pool_address"))
        .agg(best.alias("b"))
        .select("pool_address", "b.r.*")
    )


def merge_pool_state(updates: DataFrame, root: str) -> None:
    """Upsert ``updates`` into the published state table (a new version per merge).

    Per pool the row last seen later stays, so an older run never replaces a
    newer one, even from a stream that starts with a new checkpoint. Of two
    rows last seen at the same time the update stays.
    """
    spark = updates.sparkSession
    try:
        current = read_published(spark, root, TABLE)
    except Exception as err:
        if "no published version" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise
        current = spark.createDataFrame([], STATE_SCHEMA)
    both = current.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)))
    row = F.struct(*[c for c in current.columns if c != "pool_address"])
    merged = both.groupBy("pool_address").agg(F.max_by(row, F.struct("last_seen", "_new")).alias("r")).select("pool_address", "r.*")
    publish_table(merged, root, TABLE)


def current_pool_state(spark: SparkSession, landing: str, root: str, checkpoint: str) -> StreamingQuery:
    """Stream ``orca_pools_raw`` files from ``landing``; keep ``root``'s state table current."""
    pools = arriving(spark, landing, "orca_pools_raw")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_pool_state(batch, root)

    return (
        latest_pool_rows(pools)
        .writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_pool_state(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, TABLE)
