"""Relational helpers shared by the model operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.times import run_time


def latest_run(df: DataFrame, ts: str = "extraction_timestamp", where: Column | None = None) -> DataFrame:
    """Rows of the newest run of the whole table (not of each pool).

    The maximum is an uncorrelated scalar subquery, so with a table
    partitioned by run the filter prunes partitions; ``where`` restricts
    which rows may define the newest run.
    """
    cand = df if where is None else df.where(where)
    newest = cand.select(F.max(run_time(ts)).alias("m")).scalar()
    return df.where(run_time(ts) == newest)


def pick_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Implemented as ``min(struct(order..., row))`` in a grouped aggregate so
    partial aggregation runs before the shuffle: a hot key never ships all
    of its rows to one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, F.struct(*[F.col(c) for c in rest]).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest])


def nulls_last(c: Column) -> Column:
    """Sort key placing nulls after every value in ``pick_one``."""
    return F.struct(c.isNull().alias("n"), c.alias("v"))


BUCKET_WIDTH = 4096


def with_bucket(df: DataFrame, group: list[str], order: str, bucket_width: int = BUCKET_WIDTH, name: str = "_bucket") -> DataFrame:
    """Adds the order-domain bucket and hash-partitions rows by ``group`` and bucket.

    One shuffle that the running sum below (and any de-duplication whose
    keys include ``group`` and the bucket) can reuse without another.
    """
    return df.withColumn(name, F.floor(F.col(order) / bucket_width)).repartition(*group, name)


def running_sum(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    out: str,
    bucket_width: int = BUCKET_WIDTH,
    bucket: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` within ``group``, ordered by ``order`` (unique per group).

    A plain window would put a whole group in one task. Instead the order
    domain is cut into buckets of ``bucket_width``: a window over each
    bucket gives the running sum inside it, bucket totals (pre-aggregated,
    one row per bucket) give each bucket's offset through a small window,
    and the two are added. No task holds more than one bucket of one group.
    Pass ``bucket`` when ``df`` already carries it from ``with_bucket``;
    the rows are then not shuffled again.

    Nulls are skipped; a prefix holding only nulls sums to null, as SQL's
    windowed sum does. Rows whose ``order`` is null get a null sum.
    """
    if bucket is None:
        bucket = "_bucket"
        df = with_bucket(df, group, order, bucket_width, bucket)
    cols = [c for c in df.columns if c != bucket]
    vtype = df.schema[value].dataType
    keyed = df.where(F.col(order).isNotNull())
    inner = Window.partitionBy(*group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inside = keyed.withColumn("_in", F.sum(value).over(inner)).withColumn("_incnt", F.count(value).over(inner))
    totals = keyed.groupBy(*group, bucket).agg(F.sum(value).alias("_bsum"), F.count(value).alias("_bcnt"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in [*group, bucket]],
        F.sum("_bsum").over(before).alias("_off"),
        F.sum("_bcnt").over(before).alias("_offcnt"),
    )
    cond = [inside[c].eqNullSafe(offsets[f"_k_{c}"]) for c in [*group, bucket]]
    summed = inside.join(offsets, cond, "inner")
    total = F.when(
        F.coalesce(F.col("_offcnt"), F.lit(0)) + F.col("_incnt") > 0,
        F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0)),
    )
    with_sum = summed.select(*cols, total.cast(vtype).alias(out))
    nulls = df.where(F.col(order).isNull()).select(*cols, F.lit(None).cast(vtype).alias(out))
    return with_sum.unionByName(nulls)
