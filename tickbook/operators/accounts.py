"""Selecting and classifying raw chain accounts.

The account dumps replace live RPC reads: pool discovery, position lookup
and type detection become filters, joins and aggregations over the
``accounts`` table. Keys are compared as bytes (hex of the 32-byte slice),
so base58 text is only produced for rows that are output.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions import binary as B
from tickbook.functions.base58 import b58decode, b58encode, decode_key
from tickbook.functions.times import dump_hour
from tickbook.operators.layouts import ACCOUNT_TYPES, PROGRAM_IDS, PROGRAM_NAMES, type_tag

# Byte offsets of pool-level keys inside pool accounts.
ORCA_MINT_OFFSETS = (101, 181)
RAYDIUM_MINT_OFFSETS = (73, 105)
ORCA_VAULT_OFFSETS = (133, 213)
RAYDIUM_VAULT_OFFSETS = (137, 169)
# Byte offset of the pool key inside each position or array account.
POOL_KEY_OFFSET = {
    ("orca", "Position"): 8,
    ("orca", "TickArray"): 9956,
    ("raydium", "PersonalPositionState"): 41,
    ("raydium", "ProtocolPositionState"): 9,
    ("raydium", "TickArrayState"): 8,
    ("raydium", "TickArrayBitmapExtension"): 8,
}
MAX_BROADCAST_ROWS = 100_000
# Bytes from which on an account is not shuffled without need.
LARGE_ACCOUNT = 4096


def key_hex_of(text: Column) -> Column:
    """Upper-case hex of the 32 bytes a base58 key decodes to (null if it is not a key)."""
    return F.hex(b58decode(text))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it is small; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_accounts(accounts: DataFrame, program: str, size: int, offset: int, key: str) -> DataFrame:
    """Accounts of ``program`` with exactly ``size`` bytes and ``key`` at byte ``offset``."""
    raw = decode_key(key)
    if raw is None:
        return accounts.where(F.lit(False))
    return accounts.where(
        (F.col("program_id") == program)
        & (F.length("data") == size)
        & (F.substring("data", offset + 1, 32) == F.lit(raw))
    )


def _dex_accounts(accounts: DataFrame, dex: str, programs: dict | None = None) -> DataFrame:
    return accounts.where(F.col("program_id") == (programs or PROGRAM_IDS)[dex])


def account_type(dex: str) -> Column:
    """The type name of an account of ``dex`` from its tag and length, or null."""
    expr = None
    head = F.hex(F.substring("data", 1, 8))
    for name, (_, size) in ACCOUNT_TYPES[dex].items():
        cond = (head == type_tag(name)) & (F.length("data") == size)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_accounts(accounts: DataFrame, dex: str, programs: dict | None = None) -> DataFrame:
    """Every account of the exchange's program, once per read: its type, or why it has none."""
    head = F.hex(F.substring("data", 1, 8))
    known_tag = F.lit(False)
    for name in ACCOUNT_TYPES[dex]:
        known_tag = known_tag | (head == type_tag(name))
    # The type is read before repeated reads are dropped, so that no account bytes are shuffled.
    typed = _dex_accounts(accounts, dex, programs).select("address", "extraction_timestamp", F.length("data").cast("int").alias("space"), account_type(dex).alias("account_type"), known_tag.alias("_known"))
    typed = typed.dropDuplicates(["address", "extraction_timestamp"])
    error = (
        F.when(F.col("account_type").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_known"), F.concat(F.lit("unexpected length "), F.col("space").cast("string"), F.lit(" for its type tag")))
        .otherwise(F.lit("unknown account type tag"))
    )
    return typed.select(
        "address",
        "extraction_timestamp",
        F.lit(PROGRAM_NAMES[dex]).alias("program"),
        "space",
        "account_type",
        F.col("account_type").isNotNull().alias("ok"),
        error.alias("error"),
    )


def reads_of_type(accounts: DataFrame, dex: str, name: str, programs: dict | None = None) -> DataFrame:
    """Reads of one account type (tag and length), repeated reads as often as they occur."""
    _, size = ACCOUNT_TYPES[dex][name]
    return _dex_accounts(accounts, dex, programs).where((F.hex(F.substring("data", 1, 8)) == type_tag(name)) & (F.length("data") == size))


def accounts_of_type(accounts: DataFrame, dex: str, name: str, programs: dict | None = None) -> DataFrame:
    """Reads of one account type (tag and length), repeated reads once.

    Of large accounts only the copies are shuffled: their keys are found first, from a scan that reads no account bytes.
    """
    reads, key = reads_of_type(accounts, dex, name, programs), ["address", "extraction_timestamp"]
    if ACCOUNT_TYPES[dex][name][1] < LARGE_ACCOUNT:
        return reads.dropDuplicates(key)
    repeated = _dex_accounts(accounts, dex, programs).groupBy(*key).count().where("count > 1").select(*(F.col(c).alias(f"_{c}") for c in key))
    found = repeated.limit(MAX_BROADCAST_ROWS + 1).collect()
    if not found:
        return reads
    if len(found) > MAX_BROADCAST_ROWS:
        return reads.dropDuplicates(key)
    keys = F.broadcast(accounts.sparkSession.createDataFrame(found, repeated.schema))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    return reads.join(keys, same, "left_anti").union(reads.join(keys, same, "left_semi").dropDuplicates(key))


def searched_mints(mints: DataFrame) -> DataFrame:
    """Searched mints trimmed of white space, with the hex of their 32 bytes; non-keys dropped."""
    trimmed = mints.select(F.regexp_replace("mint", r"^\s+|\s+$", "").alias("token")).distinct()
    return trimmed.select("token", key_hex_of(F.col("token")).alias("mint_hex")).where(F.col("mint_hex").isNotNull())


def _discover(accounts: DataFrame, mints: DataFrame, dex: str, size: int, offsets, programs: dict | None) -> DataFrame:
    pools = _dex_accounts(accounts, dex, programs).where(F.length("data") == size)
    slices = pools.select(
        "address",
        "extraction_timestamp",
        F.explode(F.array(*[F.hex(F.substring("data", o + 1, 32)) for o in offsets])).alias("mint_hex"),
    )
    wanted = bounded_broadcast(searched_mints(mints))
    hits = slices.join(wanted, "mint_hex", "inner")
    return hits.groupBy("extraction_timestamp", F.col("address").alias("pool_address")).agg(F.min("token").alias("token"))


def discover_orca_pools(accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> DataFrame:
    """Per dump read: Orca pools (653 bytes) holding a searched mint as token A or B."""
    return _discover(accounts, mints, "orca", 653, ORCA_MINT_OFFSETS, programs)


def discover_raydium_pools(accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> DataFrame:
    """Per dump read: Raydium pools (1,544 bytes) holding a searched mint as token 0 or 1."""
    return _discover(accounts, mints, "raydium", 1544, RAYDIUM_MINT_OFFSETS, programs)


def pools_by_dump(discovered: DataFrame) -> DataFrame:
    """Discovered pools per dump (clock hour): ``pool_address, extraction_hour, token``, one row each."""
    return discovered.groupBy("pool_address", dump_hour("extraction_timestamp").alias("extraction_hour")).agg(
        F.min("token").alias("token")
    )


_POSITION_KINDS = [
    ("orca", "Position", "orca_position"),
    ("raydium", "PersonalPositionState", "personal_position"),
    ("raydium", "ProtocolPositionState", "protocol_position"),
]


def positions_for_pools(accounts: DataFrame, mints: DataFrame, programs: dict | None = None) -> DataFrame:
    """Position accounts of all three kinds whose pool was discovered in the same dump and exchange."""
    parts = []
    discovered = {
        "orca": discover_orca_pools(accounts, mints, programs),
        "raydium": discover_raydium_pools(accounts, mints, programs),
    }
    for dex, type_name, kind in _POSITION_KINDS:
        pools = pools_by_dump(discovered[dex]).withColumn("pool_hex", key_hex_of(F.col("pool_address")))
        pos = reads_of_type(accounts, dex, type_name, programs).select(
            "address",
            dump_hour("extraction_timestamp").alias("extraction_hour"),
            F.hex(F.substring("data", POOL_KEY_OFFSET[(dex, type_name)] + 1, 32)).alias("pool_hex"),
        ).dropDuplicates(["address", "extraction_hour"])
        joined = pos.join(pools, ["extraction_hour", "pool_hex"], "inner")
        parts.append(joined.select(F.lit(kind).alias("kind"), "address", "extraction_hour", "pool_address", "token"))
    return reduce(DataFrame.unionByName, parts)


def pool_key_text(df: DataFrame, dex: str, type_name: str, alias: str = "pool_key") -> DataFrame:
    """Adds the base58 pool key of position or array accounts."""
    off = POOL_KEY_OFFSET[(dex, type_name)]
    return df.withColumn(alias, b58encode(F.substring("data", off + 1, 32)))


def vault_keys_hex(offsets) -> list[Column]:
    return [B.key_hex("data", o) for o in offsets]
