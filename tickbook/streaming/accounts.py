"""Decoding account dumps as they arrive.

Each arriving account read of an exchange program is written once: to the
table of its account type, decoded, or to a quarantine table with the
reason it could not be decoded. A routing table records where every read
went.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.operators import decode
from tickbook.operators.accounts import account_type
from tickbook.operators.layouts import ACCOUNT_TYPES, PROGRAM_IDS, PROGRAM_NAMES
from tickbook.sources.schemas import ACCOUNTS
from tickbook.streaming.batches import commit_batch, read_committed

ROUTING_SCHEMA = "dex string, address string, extraction_timestamp timestamp_ntz, account_type string, routed_to string"

DECODERS = {
    ("orca", "Whirlpool"): decode.decode_orca_pools,
    ("orca", "Position"): decode.decode_orca_positions,
    ("orca", "TickArray"): decode.decode_orca_tick_arrays,
    ("raydium", "PoolState"): decode.decode_raydium_pools,
    ("raydium", "PersonalPositionState"): decode.decode_raydium_personal_positions,
    ("raydium", "ProtocolPositionState"): decode.decode_raydium_protocol_positions,
    ("raydium", "TickArrayState"): decode.decode_raydium_tick_arrays,
    ("raydium", "TickArrayBitmapExtension"): decode.decode_raydium_bitmap_extensions,
}


def route_accounts(batch: DataFrame, programs: dict | None = None) -> DataFrame:
    """Each read with its exchange, account type (null when undecodable) and destination."""
    programs = programs or PROGRAM_IDS
    dex = F.when(F.col("program_id") == programs["orca"], F.lit("orca")).when(
        F.col("program_id") == programs["raydium"], F.lit("raydium")
    )
    typed = batch.withColumn("dex", dex).where(F.col("dex").isNotNull())
    kind = F.when(F.col("dex") == "orca", account_type("orca")).otherwise(account_type("raydium"))
    return typed.withColumn("account_type", kind).withColumn(
        "routed_to", F.coalesce(F.col("account_type"), F.lit("quarantine"))
    )


def write_routed(batch: DataFrame, root: str, batch_id: int, parallelism: int = 4) -> None:
    """Write one batch: each type's decoded rows, the quarantine and the routing records.

    The outputs are independent Spark jobs over the same (persisted) batch,
    so they are submitted concurrently.
    """
    routed = route_accounts(batch)
    present = {(r["dex"], r["account_type"]) for r in routed.select("dex", "account_type").distinct().collect()}
    outputs = []
    for (dex, name), decoder in DECODERS.items():
        if (dex, name) in present:
            rows = routed.where((F.col("dex") == dex) & (F.col("account_type") == name))
            outputs.append((decoder(rows), f"{root}/{dex}/{name}"))
    reason = F.concat(F.lit("no account type of "), F.col("dex"), F.lit(" has this tag and length "), F.length("data").cast("string"))
    quarantine = routed.where(F.col("account_type").isNull()).select(
        "dex", "address", "program_id", "data", "extraction_timestamp", reason.alias("reason")
    )
    outputs.append((quarantine, f"{root}/quarantine"))
    outputs.append((routed.select("dex", "address", "extraction_timestamp", "account_type", "routed_to"), f"{root}/routing"))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for future in [pool.submit(commit_batch, df, sink, batch_id) for df, sink in outputs]:
            future.result()


def decode_accounts_stream(spark: SparkSession, landing: str, root: str, checkpoint: str) -> StreamingQuery:
    """Stream account files from ``landing`` (any time order) into typed tables under ``root``.

    Repeated reads are dropped by the stream's own de-duplication state
    (keyed by address and read time), so a read that arrives twice, even
    in different files or after a restart, is written once. No watermark
    is set: the dumps arrive out of time order and none may be dropped.
    """
    stream = spark.readStream.schema(ACCOUNTS).parquet(landing)
    exchange = stream.where(F.col("program_id").isin(list(PROGRAM_IDS.values())))
    unique = exchange.dropDuplicates(["address", "extraction_timestamp"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_routed(batch, root, batch_id)
        finally:
            batch.unpersist()

    return (
        unique.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_routing(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, f"{root}/routing", ROUTING_SCHEMA)


def read_typed(spark: SparkSession, root: str, dex: str, name: str, schema: str) -> DataFrame:
    return read_committed(spark, f"{root}/{dex}/{name}", schema)


def program_name(dex: str) -> str:
    return PROGRAM_NAMES[dex]


ALL_TYPES = [(dex, name) for dex, types in ACCOUNT_TYPES.items() for name in types]
