"""Data-quality rules: not-null and unique checks, and model row counts.

Every rule set over one table is evaluated in a single aggregation pass
(``count_if`` per column), then unpivoted to one row per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Not-null rules declared on the raw tables: table -> columns.
SOURCE_NOT_NULL = {
    "raydium_pools_raw": ["timestamp", "extraction_timestamp"],
    "raydium_pools_positions_raw": ["poolId", "extraction_timestamp"],
    "raydium_personal_position_raw": ["nftMint", "poolId", "extraction_timestamp"],
    "raydium_ticks_raw": ["pool", "extraction_timestamp"],
    "orca_pools_raw": ["whirlpool", "extraction_timestamp"],
}

# Not-null and unique rules declared on staging and gold models.
MODEL_NOT_NULL = {
    "stg_orca_pools": [
        "pool_address", "whirlpools_config", "token_mint_a", "token_mint_b", "token_vault_a", "token_vault_b",
        "extraction_timestamp",
    ],
    "stg_raydium_pools": [
        "pool_address", "program", "space", "amm_config", "owner", "token_mint_0", "token_mint_1", "token_vault_0",
        "token_vault_1", "mint_decimals_0", "mint_decimals_1", "pool_name", "pool_type", "extraction_timestamp",
    ],
    "orca_liquidity_distribution": ["pool", "tick_index", "active_liquidity"],
    "raydium_liquidity_distribution": ["poolId", "tick_index", "active_liquidity"],
    "orca_token_amounts": ["pool_address", "token_mint_a", "token_mint_b", "token_a_amount", "token_b_amount"],
    "raydium_token_amounts": ["pool_address", "token_a_mint", "token_b_mint", "token_a_balance", "token_b_balance"],
    "orca_pools_metadata": [
        "pool_address", "token_mint_a", "token_mint_b", "token_a_amount", "token_b_amount", "tick_spacing",
        "sqrt_price", "liquidity", "tick_current_index", "fee_rate", "protocol_fee_rate", "extraction_timestamp",
    ],
    "raydium_pools_metadata": [
        "pool_address", "token_mint_0", "token_mint_1", "mint_decimals_0", "mint_decimals_1", "token_vault_0_amount",
        "token_vault_1_amount", "token_vault_0_balance", "token_vault_1_balance", "liquidity", "sqrt_price_x64",
        "tick_current", "tick_spacing", "extraction_timestamp",
    ],
}

MODEL_UNIQUE = {
    "orca_token_amounts": ["pool_address"],
    "raydium_token_amounts": ["pool_address"],
    "orca_pools_metadata": ["pool_address"],
    "raydium_pools_metadata": ["pool_address"],
}


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null counts per column in one pass: ``column_name, rows, failures``."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures")) for i, c in enumerate(columns)])
    )
    return counts.select(F.col("_rows").alias("rows"), stacked.alias("r")).select(
        "r.column_name", "rows", "r.failures"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values occurring more than once: ``column_name, failures``."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(column).alias("column_name"), "failures")


def rule_report(model: str, df: DataFrame, not_null: list[str], unique: list[str] | None = None) -> DataFrame:
    """One row per rule on a model: ``model, column_name, rule, failures``."""
    parts = [
        check_not_null(df, not_null).select(
            F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("rule"), "failures"
        )
    ]
    for c in unique or []:
        parts.append(
            check_unique(df, c).select(F.lit(model).alias("model"), "column_name", F.lit("unique").alias("rule"), "failures")
        )
    return reduce(DataFrame.unionByName, parts)


def source_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The eleven not-null rules of the raw tables, one row each, with ``passed``."""
    parts = []
    for table, cols in SOURCE_NOT_NULL.items():
        parts.append(
            check_not_null(tables[table], cols).select(
                F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("rule"), "failures"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def model_quality_checks(models: dict[str, DataFrame]) -> DataFrame:
    """Not-null and unique rules of the staging and gold models, one row per rule."""
    parts = [rule_report(m, models[m], cols, MODEL_UNIQUE.get(m)) for m, cols in MODEL_NOT_NULL.items()]
    return reduce(DataFrame.unionByName, parts)


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """Row count of each model: ``model, row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, parts)
