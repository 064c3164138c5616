"""The model build: staging views, silver and gold tables, checks and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import gold, quality, silver, staging
from tickbook.plans.publish import new_version, publish_observed, write_report
from tickbook.sources.tables import Tables

#: The published models, which users read.
GOLD = (
    "orca_liquidity_distribution", "raydium_liquidity_distribution", "orca_token_amounts", "raydium_token_amounts", "orca_pools_metadata",
    "raydium_pools_metadata",
)


def staging_models(t: Tables) -> dict[str, DataFrame]:
    """The seven staging models over the raw tables, as lazy frames."""
    return {
        "stg_orca_pools": staging.stg_orca_pools(t.orca_pools_raw),
        "stg_orca_ticks": staging.stg_orca_ticks(t.orca_ticks_raw),
        "stg_orca_positions": staging.stg_orca_positions(t.orca_positions_raw),
        "stg_raydium_pools": staging.stg_raydium_pools(t.raydium_pools_raw),
        "stg_raydium_ticks": staging.stg_raydium_ticks(t.raydium_ticks_raw),
        "stg_raydium_protocol_positions": staging.stg_raydium_protocol_positions(t.raydium_pools_positions_raw),
        "stg_raydium_personal_positions": staging.stg_raydium_personal_positions(t.raydium_personal_position_raw),
    }


def publish_checked(df: DataFrame, out: str, name: str, not_null: list[str] | None = None, unique: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as model ``name`` and record its rule results next to it.

    Not-null counts are observed during the write itself (no second pass);
    a unique rule needs one grouped aggregation over the written table.
    Returns the published table read back, so later steps start from the
    written data rather than recomputing the lineage.
    """
    spark = df.sparkSession
    cols = not_null if not_null is not None else quality.MODEL_NOT_NULL.get(name, [])
    uniq = unique if unique is not None else quality.MODEL_UNIQUE.get(name, [])
    path, counts = publish_observed(df, out, name, cols)
    published = spark.read.parquet(path)
    report = [{"model": name, "column_name": c, "rule": "not_null", "failures": int(counts[c])} for c in cols]
    for c in uniq:
        dupes = published.where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1").count()
        report.append({"model": name, "column_name": c, "rule": "unique", "failures": int(dupes)})
    if report:
        write_report(spark, out, name, path, report)
    return published


def with_recorded_rules(df: DataFrame, out: str, name: str) -> DataFrame:
    """A staging view as it is, after its declared not-null rules are counted and recorded under ``out``."""
    rows = quality.rule_report(name, df, quality.MODEL_NOT_NULL[name]).collect()
    write_report(df.sparkSession, out, name, f"v={new_version()}", [r.asDict() for r in rows])
    return df


def build_models(spark: SparkSession, raw_root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild every model from the raw tables under ``raw_root`` into ``out``.

    Staging models are published as temporary views; silver and gold models
    are written as new versions (a rerun replaces them) with their declared
    rules checked. Returns ``model, row_count`` for every model.
    """
    t = Tables(spark, raw_root, fmt)
    stg = staging_models(t)
    for name, df in stg.items():
        df.createOrReplaceTempView(name)

    silver_models = {
        "orca_active_liquidity": silver.orca_active_liquidity(t.orca_ticks_raw, t.orca_pools_raw),
        "raydium_active_liquidity": silver.raydium_active_liquidity(t.raydium_ticks_raw),
        "orca_pool_metadata": silver.orca_pool_metadata(t.orca_pools_raw),
        "raydium_pool_metadata": silver.raydium_pool_metadata(t.raydium_pools_raw),
    }
    built = {name: publish_checked(df, out, name, not_null=[]) for name, df in silver_models.items()}

    gold_models = {
        "orca_liquidity_distribution": gold.orca_liquidity_distribution(built["orca_active_liquidity"]),
        "raydium_liquidity_distribution": gold.raydium_liquidity_distribution(built["raydium_active_liquidity"]),
        "orca_token_amounts": gold.orca_token_amounts(built["orca_pool_metadata"]),
        "raydium_token_amounts": gold.raydium_token_amounts(t.raydium_pools_raw),
        "orca_pools_metadata": gold.orca_pools_metadata(built["orca_pool_metadata"]),
        "raydium_pools_metadata": gold.raydium_pools_metadata(built["raydium_pool_metadata"]),
    }
    for name, df in gold_models.items():
        built[name] = publish_checked(df, out, name)

    for name in ("stg_orca_pools", "stg_raydium_pools"):
        with_recorded_rules(stg[name], out, name)

    counts = quality.model_row_counts({**stg, **built})
    return counts


# The model build under the name the rest of the pipeline's docs use.
materialize_models = build_models
