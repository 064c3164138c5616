"""Mixing sources to target weights, by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
source's words up to and with it, divided by the source's target; a second turn through the source
follows the first. All documents, ordered by that time and cut off at the total budget, make the mix:
at any point each source has given words in proportion to its target.

Running sums are taken in slices of the order whose totals are added up first, so a source with a
third of all rows spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.storage import written

WORDS = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def _running(df: DataFrame, within: list[str], piece: str, order: list[str], value: str, to: str) -> DataFrame:
    """df with the sum of `value` up to and with each row, over `within` ordered by piece and order."""
    totals = df.groupBy(*within, piece).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*within).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*(F.col(k).alias(f"_{k}") for k in (*within, piece)), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(*within, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in within] + [F.col(piece) == F.col(f"_{piece}")]
    return df.withColumn(to, F.sum(value).over(inner)).join(offsets, match).withColumn(to, F.col(to) + F.col("_before")).select(*df.columns, to)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size): `share` of all words dealt by weight, none above `most` times its source.

    Sources by code point, null last, weigh `weights` in turn. What a capped source can't take goes to
    the others by weight. One row per source is gathered, no documents.
    """
    rank = Window.orderBy(F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(rank) - 1, F.lit(len(weights))) + 1).cast("int")))
    per = per.withColumn("cap", most * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight"))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    upto, rest, everything = (filled.rowsBetween(*x) for x in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(rest)
    per = per.withColumn("level", level).withColumn("open", F.col("fill") > F.col("level"))
    per = per.withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
    return per.select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, turns: int = 2, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, text_key, size, source_size, target, copies, finish) for each row of docs: how often it is in the mix.

    `size` counts words (null text: 0), `finish` is the virtual finish time of the first copy (null if
    the source has no words). No document is taken more than `turns` times. The order depends on doc_id,
    text and seed alone, so reruns agree; equal rows are interchangeable. Columns `keep` of docs follow, others are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_key"), draw.alias("draw"), *keep).withColumn("slice", F.shiftright("draw", 64 - 12))
    rows = written(rows, "sizes")
    targets = written(source_targets(rows, weights, share, turns), "targets")
    queued = _running(rows, ["source"], "slice", ["draw", "doc_id", "text_key"], "size", "upto")
    per = targets.withColumnRenamed("source", "_source")
    queued = written(queued.join(per, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("finish", F.expr("if(target > 0, upto / target, null)")), "queue")
    times = F.expr(f"transform(sequence(0, {turns - 1}), t -> (upto + t * source_size) / target)")
    copies = queued.where("size > 0").select("size", F.explode(times).alias("finish"))
    copies = copies.withColumn("slice", F.least(F.floor(F.col("finish") * SLICES), F.lit(2 * SLICES)))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    served = _cut(copies, budget)
    taken = F.size(F.filter(times, lambda f: f <= served))
    return queued.select("doc_id", "source", "text_key", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("copies"), "finish", *keep)


def taken_documents(docs: DataFrame) -> DataFrame:
    """(row, size, source_size, target, copies, finish) for each row of docs that is in the mix at least once, with all its columns in `row`."""
    whole = F.struct("*").alias("row")
    try:  # a row of a file is known by its place there
        rows = docs.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row_id"), whole)
    except AnalysisException:
        rows = written(docs.select(F.monotonically_increasing_id().alias("row_id"), whole), "documents")
    found = mixed(rows.select("row_id", "row.doc_id", "row.source", "row.text"), keep=("row_id",)).where("copies > 0")
    return rows.join(found.drop("doc_id", "source", "text_key"), "row_id").drop("row_id")


def _cut(copies: DataFrame, budget: float) -> float:
    """The virtual time up to which all copies together hold no more than the budget."""
    totals = copies.groupBy("slice").agg(F.sum("size").alias("total"))
    upto = F.sum("total").over(Window.orderBy("slice"))
    last = totals.withColumn("upto", upto).where(F.col("upto") >= budget * (1 - 1e-12)).orderBy("slice").first()
    if last is None:
        return float("inf")
    order = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    inside = copies.where(F.col("slice") == last["slice"]).groupBy("finish").agg(F.sum("size").alias("size"))
    most = inside.withColumn("upto", F.sum("size").over(order) + F.lit(last["upto"] - last["total"])).where(F.col("upto") <= budget * (1 + 1e-12)).agg(F.max("finish")).first()[0]
    return most if most is not None else math.nextafter(last["slice"] / SLICES, -1)
