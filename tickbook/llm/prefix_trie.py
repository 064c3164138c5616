"""Prefix trie of conversations: which beginnings they share, and how many words need not be computed again.

Every beginning (the first d turns) is a node, named by a 128-bit hash. Totals of subtrees go from the deepest
nodes to the root by time-forward processing: nodes are sorted by depth, deepest first, and each sends its
totals to its parent through a priority queue that spills to disk, where they wait until the parent's turn comes.

So that no task holds a large subtree, the trie is cut into shards: below every node that many conversations
share, and at regular depths. The shards' own sums are added up first; then the few shards that others hang
from pass their totals on, shard root to shard root; at last every shard is processed with what reaches it from below.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.mixing import WORDS
from tickbook.llm.storage import written

#: A shard is cut where more conversations than this share a node, and at every so many turns; more in large tables,
#: so that at most two in SHARED turns begin a shard that others hang from.
LEAST, SHARED = 4096, 1_000_000
#: Messages that a queue holds in memory.
QUEUED = 1 << 18


class SpillingQueue:
    """A priority queue of (time, value): what memory does not hold waits in sorted files."""

    def __init__(self):
        self.held: list[tuple] = []
        self.runs: list[tuple] = []  # the first message of each file, its number and the file

    def push(self, time: tuple, value: tuple) -> None:
        if len(self.held) >= QUEUED:
            file = tempfile.TemporaryFile()
            for message in sorted(self.held):
                pickle.dump(message, file)
            file.seek(0)
            self.held = []
            self._advance(len(self.runs), file)
        heapq.heappush(self.held, (time, value))

    def _advance(self, number: int, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def due(self, time: tuple) -> Iterator[tuple]:
        """Take out the values of all messages for this time."""
        while self.held and self.held[0][0] == time:
            yield heapq.heappop(self.held)[1]
        while self.runs and self.runs[0][0][0] == time:
            (_, value), number, file = heapq.heappop(self.runs)
            self._advance(number, file)
            yield value


TOTALS = ("n_leaves", "saved_tokens", "n_children")


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (depth, key, up_depth, up, *TOTALS, ...), deepest first and then by key: TOTALS with what comes from below."""
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for depth, key, up_depth, up, *own in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "up_depth", "up", *TOTALS)), strict=True):
            for leaves, saved in queue.due((-depth, key)):
                own = [own[0] + leaves, own[1] + saved, own[2] + 1]
            if up is not None:
                queue.push((-up_depth, up), (own[0], own[1]))
            out.append(own)
        new = dict(zip(TOTALS, map(pa.array, zip(*out, strict=True)), strict=True)) if out else {}
        yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)


def passed_up(nodes: DataFrame) -> DataFrame:
    """nodes with the totals of everything below them; who sends to whom must share a partition."""
    return nodes.sortWithinPartitions(F.desc("depth"), "key").mapInArrow(_forward, nodes.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) of lists (key, ids) in order: a node's lists are hashed as one, with commas between."""
    key, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if now == key:
                digest.update(b",")
            else:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "ends_sha256": [d for _, d in done]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, n, turns, one, two, words): the turns of each conversation by number from 1, and how many it has.

    Turns go by `turn`, null first, then role and text; null role and text count as empty. `one` and `two` are hashes
    of both. Rows without a conv_id belong to no conversation. One sorted range of rows is numbered at a time, so
    a conversation of any length spreads over many tasks.
    """
    order = ["conv_id", "turn", "role", "text", "row"]
    text = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("row"))
    ranged = text.repartitionByRange(*order).sortWithinPartitions(*order)
    hashes = F.xxhash64("role", "text").alias("one"), F.xxhash64("text", F.lit(1), "role").alias("two")
    turns = written(ranged.select("conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), *hashes, F.regexp_count("text", F.lit(WORDS)).cast("long").alias("words")), "turns")
    parts = turns.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("here"))
    per = Window.partitionBy("conv_id")
    before = F.coalesce(F.sum("here").over(per.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("conv_id", "part", (F.col("first") - before - 1).alias("zero"), F.sum("here").over(per).alias("turns"))
    return turns.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("zero")).alias("n"), "turns", "one", "two", "words")


def _key(one: Column, two: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (one, two))))


def paths(turns: DataFrame, band: int) -> DataFrame:
    """(conv_id, depth, band, key, parent, words, ends) for every beginning of each conversation, the empty one included.

    turns holds (conv_id, n, turns, one, two, words), n counting from 1; a row with n = 0 stands for the empty
    beginning. A key combines the hashes of all turns so far with their places. `ends`: the conversation has no more.
    """
    rows = turns.select("conv_id", F.col("n").alias("depth"), F.expr(f"n div {band}").alias("band"), "words", (F.col("n") == F.col("turns")).alias("ends"),
                        F.when(F.col("n") > 0, F.xxhash64("n", "one", "two")).otherwise(0).alias("x"), F.when(F.col("n") > 0, F.xxhash64("two", "one", "n")).otherwise(0).alias("y"))
    totals = rows.groupBy("conv_id", "band").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("conv_id", "band", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "xy"))
    upto = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select("*", *(F.bit_xor(c).over(upto).alias(f"{c}_upto") for c in "xy")).join(totals, ["conv_id", "band"])
    x, y = (F.col(f"{c}_upto").bitwiseXOR(F.col(f"{c}_before")) for c in "xy")
    parent = F.when(F.col("depth") > 0, _key(x.bitwiseXOR(F.col("x")), y.bitwiseXOR(F.col("y"))))
    return found.select("conv_id", "depth", "band", _key(x, y).alias("key"), parent.alias("parent"), "words", "ends")


def trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations, from turns as `paths` takes them.

    Columns: key, parent (null: the root), conv_id (the smallest of the conversations that begin so), parent_conv_id
    (the parent's), depth, n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens (over
    the subtree, words of the last turn for each conversation but one) and ends_sha256 (of the ids of conversations
    that end here, ascending, with commas). Without conversations there are no nodes.
    """
    size = max(LEAST, turns.count() // SHARED)
    rows = written(paths(turns, size), "paths")
    common = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > size).select("key", F.lit(True).alias("common"))
    down = Window.partitionBy("conv_id", "band").orderBy("depth")
    rows = rows.join(common, "key", "left").withColumn("cut", F.coalesce("common", F.lag("common").over(down), F.col("depth") % size == 0))
    rows = rows.withColumn("shard", F.last(F.when(F.col("cut"), F.col("key")), ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
    nodes = rows.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), *(F.min(c).alias(c) for c in ("depth", "parent", "shard", "words"))
    )
    own = (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), F.lit(0).cast("long").alias("n_children")
    nodes = written(nodes.select("key", "conv_id", "depth", "parent", "shard", "n_convs", *own), "nodes")

    arriving = _from_below(nodes).withColumnsRenamed({c: f"{c}_below" for c in TOTALS})
    inside = F.col("key") != F.col("shard")
    joined = nodes.join(arriving, nodes["key"] == arriving["to"], "left").select(
        *(F.col(c) for c in ("key", "conv_id", "depth", "parent", "shard", "n_convs")), *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in TOTALS),
        F.when(inside, F.col("depth") - 1).alias("up_depth"), F.when(inside, F.col("parent")).alias("up"),
    )
    full = passed_up(joined.repartition("shard"))
    lists = rows.where("ends").groupBy("key", F.expr("conv_id div 65536").alias("slice")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = lists.repartition("key").sortWithinPartitions("key", "slice").select("key", "ids").mapInArrow(_digests, "key binary, ends_sha256 string")
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return full.join(above, "parent", "left").join(ends, "key", "left").select(
        "key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def _from_below(nodes: DataFrame) -> DataFrame:
    """(to, *TOTALS): what reaches a node from the shards that hang from it."""
    sums = nodes.groupBy("shard").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    roots = nodes.where("key = shard").select("key", "depth", "parent").join(sums.withColumnRenamed("shard", "key"), "key")
    above = nodes.select(F.col("key").alias("parent"), F.col("shard").alias("up"))
    shards = written(roots.join(above, "parent", "left"), "shards")
    # Most shards have none below them: their sums are total, and are added to the shard above before it is processed.
    held = shards.where("up is not null").select(F.col("up").alias("key")).distinct()
    last = shards.join(held, "key", "left_anti")
    added = last.groupBy(F.col("up").alias("key")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    depths = shards.select(F.col("key").alias("up"), F.col("depth").alias("up_depth"))
    inner = shards.join(held, "key", "left_semi").join(added, "key", "left").join(depths, "up", "left").select(
        "key", "depth", "parent", "up", "up_depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), F.lit(0).cast("long").alias("n_children"),
    )
    totals = passed_up(inner.repartition(1)).select("parent", "n_leaves", "saved_tokens").union(last.select("parent", "n_leaves", "saved_tokens"))
    return totals.where("parent is not null").groupBy(F.col("parent").alias("to")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.count("*").alias("n_children"))


def with_shared_openings(turns: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """turns (of `numbered_turns`) of conversations whose first h turns are those of the first one in their group of ids.

    h is the unsigned crc32 of the decimal conv_id, modulo `most`. The first of a group is conv_id - conv_id % group; where
    it has fewer turns, or does not exist, so many fewer are taken over. A conversation's own turns follow from its
    (h + 1)-th on. Each conversation also gets a row with n = 0, for its empty beginning.
    """
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    first = F.col("conv_id") - F.col("conv_id") % group
    long = turns.where("n = 1").select("conv_id", "turns")
    of = long.select(F.col("conv_id").alias("first"), F.col("turns").alias("first_turns"))
    taken = F.least("h", F.coalesce("first_turns", F.lit(0)))
    plan = long.select("conv_id", "turns", h.alias("h"), first.alias("first")).join(of, "first", "left").select(
        "conv_id", "first", "h", taken.alias("taken"), (taken + F.greatest(F.col("turns") - F.col("h"), F.lit(0))).alias("turns")
    )
    content = ["one", "two", "words"]
    opening = turns.where(F.col("n") < most).select(F.col("conv_id").alias("first"), "n", *content)
    opened = plan.join(opening, "first").where("n <= taken").select("conv_id", "n", "turns", *content)
    own = turns.drop("turns").join(plan, "conv_id").where("n > h").select("conv_id", (F.col("n") - F.col("h") + F.col("taken")).alias("n"), "turns", *content)
    empty = plan.select("conv_id", F.lit(0).cast("long"), "turns", *(F.lit(0).cast("long") for _ in content))
    return written(opened.union(own).union(empty), "rebuilt")
