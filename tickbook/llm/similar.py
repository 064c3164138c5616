"""N-gram Jaccard join: documents whose sets of word n-grams overlap by a given share, as classes.

The document by n-gram incidence matrix is worked through in blocks. Blocks of n-grams first tell
which n-grams more than one set holds. A size-derived bound drops each document with too few of
those to reach the threshold with anyone: an overlap must be at least `share` of either set. Of the
rest, each document's rarest n-grams (as many as a partner could miss, and one) decide which blocks
of documents can hold a pair. Those blocks are multiplied; the overlap counts give the exact
similarity. A task returns links that join its documents, not all pairs.

Equal sets count once throughout, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.components import connected_components
from tickbook.llm.storage import blocks_for, written
from tickbook.llm.words import _mixed, shingles, words_of

#: Documents and n-grams that a block of the product holds at most, on average.
BLOCK_DOCS, BLOCK_GRAMS = 400, 400_000
#: Documents of a block that small groups share.
FEW_DOCS = 64
#: N-grams that a task gathers before it deals them into blocks.
GATHERED = 750_000
#: Stands for a missing doc_id in packed arrays.
NO_ID = -(1 << 63)
PACKED = "block int, owners binary, counts binary, grams binary, sizes binary, doc_ids binary"


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = pa.schema([("block", pa.int32()), *((k, pa.binary()) for k in ("owners", "counts", "grams", "sizes", "doc_ids"))])
    return pa.RecordBatch.from_pylist(rows, kinds)


def _dealt(to: np.ndarray, blocks: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that puts equal blocks together, and each block's part of it."""
    order = np.argsort(to, kind="stable")
    ends = np.searchsorted(to[order], np.arange(blocks + 1))
    return order, [(int(b), slice(ends[b], ends[b + 1])) for b in np.flatnonzero(np.diff(ends))]


def _runs(owners: np.ndarray) -> tuple[bytes, bytes]:
    """Owners that stand together, once each, and how often they stand there."""
    starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    return owners[starts].tobytes(), np.diff(np.append(starts, len(owners))).astype(np.int32).tobytes()


def _packed(ids: np.ndarray, sets: list[np.ndarray], blocks: int) -> list[dict]:
    """The n-grams of different sets by block of n-grams, and each document's set key and size by block of keys."""
    sizes = np.array([len(x) for x in sets], np.int64)
    keys = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
    keys = np.where(sizes > 0, _mixed(keys + _mixed(sizes.astype(np.uint64))), np.uint64(0))
    order, parts = _dealt((keys % np.uint64(blocks)).astype(np.int32), blocks)
    out = [{"block": b, "owners": keys[order[p]].tobytes(), "sizes": sizes[order[p]].tobytes(), "doc_ids": ids[order[p]].tobytes()} for b, p in parts]
    _, first = np.unique(keys, return_index=True)
    first = first[sizes[first] > 0]
    if len(first):
        grams, owners = np.concatenate([sets[i] for i in first]), np.repeat(keys[first], sizes[first])
        order, parts = _dealt(((grams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32), blocks)
        for b, p in parts:
            own, counts = _runs(owners[order[p]])
            out.append({"block": b, "owners": own, "counts": counts, "grams": grams[order[p]].astype(np.uint32).tobytes()})
    return out


def _incidence(width: int, blocks: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        for batch in batches:
            own = pc.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
            for row, at, _, _, hashes in words_of(batch.column("text")):
                some = [shingles(hashes[at[i] : at[i + 1]], width) for i in range(len(at) - 1)]
                ids.append(own[row : row + len(some)])
                sets += some
                held += len(hashes)
                if held >= GATHERED:
                    yield _batch(_packed(np.concatenate(ids), sets, blocks))
                    ids, sets, held = [], [], 0
        if sets:
            yield _batch(_packed(np.concatenate(ids), sets, blocks))

    return of


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)


def _shared(blocks: int):
    """Of a block's n-grams, those of several sets, with the number of sets; packed by the sets' own blocks."""

    def of(table: pa.Table) -> pa.Table:
        block = np.uint64(table.column("block")[0].as_py())
        owners = np.repeat(_joined(table, "owners", np.uint64), _joined(table, "counts", np.int32))
        grams = _joined(table, "grams", np.uint32)
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1]))  # copies in other batches
        grams, owners = grams[new], owners[new]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        held = np.diff(np.append(starts, len(grams)))
        held = np.repeat(held, held)
        keep = held > 1
        grams, owners, held = (block << np.uint64(32)) | grams[keep].astype(np.uint64), owners[keep], held[keep]
        order = np.lexsort((grams, owners))
        grams, owners, held = grams[order], owners[order], held[order]
        order, parts = _dealt((owners % np.uint64(blocks)).astype(np.int32), blocks)
        out = []
        for b, p in parts:
            own, counts = _runs(owners[order[p]])
            out.append({"block": b, "owners": own, "counts": counts, "grams": grams[order[p]].tobytes(), "sizes": held[order[p]].astype(np.uint32).tobytes()})
        return pa.Table.from_batches([_batch(out)])

    return of


def _bounded(percent: int):
    """Sets that share enough n-grams to reach the threshold, with those n-grams and the rarest that decide."""
    kinds = pa.schema([("owner", pa.int64()), ("size", pa.int64()), ("rare", pa.list_(pa.int64())), ("grams", pa.binary())])

    def of(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_valid(table.column("doc_ids")))
        keys, first = np.unique(_joined(whole, "owners", np.uint64), return_index=True)
        sizes = _joined(whole, "sizes", np.int64)[first]
        parts = table.filter(pc.is_null(table.column("doc_ids")))
        counts = _joined(parts, "counts", np.int32)
        owners = np.repeat(_joined(parts, "owners", np.uint64), counts)
        grams, held = _joined(parts, "grams", np.uint64), _joined(parts, "sizes", np.uint32)
        order = np.lexsort((grams, held, owners))
        owners, grams = owners[order], grams[order]
        starts, out = np.searchsorted(owners, keys), []
        for key, size, lo, hi in zip(keys, sizes, starts, np.searchsorted(owners, keys, "right"), strict=True):
            least = -(-percent * int(size) // 100)
            if size and hi - lo >= least:
                mine = grams[lo:hi]
                out.append({"owner": int(key.astype(np.int64)), "size": int(size), "rare": mine[: hi - lo - least + 2].astype(np.int64), "grams": np.sort(mine).tobytes()})
        return pa.Table.from_pylist(out, kinds)

    return of


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document again: id, set key and size."""
    for batch in batches:
        for ids, keys, sizes in zip(*(batch.column(k).to_pylist() for k in ("doc_ids", "owners", "sizes")), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (ids, keys, sizes)], ["doc_id", "key", "n_shingles"])


def _incidences(sets: list[np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of the sets that lies in grams."""
    row, flat = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
    at = np.minimum(np.searchsorted(grams, flat), len(grams) - 1)
    hit = grams[at] == flat
    return row[hit], at[hit]


def _product(percent: int):
    """Links within a block of documents or between two, from the exact overlap counts of their product."""
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def of(table: pa.Table) -> pa.Table:
        first = np.asarray(table.column("first"))
        owners, sizes = np.asarray(table.column("owner")), np.asarray(table.column("size"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        left = np.flatnonzero(first)
        right = left if first.all() else np.flatnonzero(~first)
        seen = [np.concatenate([sets[i] for i in left])] if right is left else [np.unique(np.concatenate([sets[i] for i in side])) for side in (left, right)]
        common, times = np.unique(np.concatenate(seen), return_counts=True)
        common = common[times > 1]
        if not len(common):
            return kinds.empty_table()
        overlap = np.zeros((len(left), len(right)))
        (r1, c1), (r2, c2) = (_incidences([sets[i] for i in side], common) for side in (left, right))
        for lo in range(0, len(common), 4096):
            one, two = np.zeros((len(left), 4096), np.float32), np.zeros((len(right), 4096), np.float32)
            for m, r, c in ((one, r1, c1), (two, r2, c2)):
                part = (c >= lo) & (c < lo + 4096)
                m[r[part], c[part] - lo] = 1
            overlap += one @ two.T
        union = sizes[left][:, None] + sizes[right][None, :] - overlap
        return pa.Table.from_pylist(_forest(owners[left].tolist(), owners[right].tolist(), 100 * overlap >= percent * union), kinds)

    return of


def _forest(left: list[int], right: list[int], linked: np.ndarray) -> list[dict]:
    """As few links as join what `linked` joins: each row to its first partner, and rows of one partner to each other."""
    names = sorted({*left, *right})
    at = {x: i for i, x in enumerate(names)}
    row, col = np.array([at[x] for x in left]), np.array([at[x] for x in right])
    label = np.arange(len(names))
    while True:  # smallest label among the linked, until none changes
        before = label.copy()
        far = len(names)
        np.minimum.at(label, row, np.where(linked, label[col][None, :], far).min(axis=1))
        np.minimum.at(label, col, np.where(linked, label[row][:, None], far).min(axis=0))
        if (before == label).all():
            return [{"a": names[i], "b": names[k]} for i, k in enumerate(label) if i != k]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the sets (owner, size, rare, grams) whose similarity reaches the threshold."""
    postings = sets.select("owner", F.explode("rare").alias("gram"))
    lead = postings.groupBy("gram").agg(F.min("owner").alias("lead"), F.count("*").alias("n")).where("n > 1")
    groups = postings.join(lead, "gram").groupBy("owner").agg(F.min("lead").alias("lead"))
    groups = written(groups.join(sets.select("owner", F.expr("octet_length(grams) div 8").alias("grams")), "owner"), "groups")
    few = max(1, groups.count() // FEW_DOCS)
    parts = groups.groupBy("lead").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).alias("parts"))
    place = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("lead"), F.lit(few))).otherwise(F.xxhash64("lead", F.pmod(F.xxhash64("owner"), "parts")))
    placed = written(groups.join(parts, "lead").select("owner", place.alias("block")), "placed")
    near = postings.join(placed, "owner").groupBy("gram").agg(F.sort_array(F.collect_set("block")).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    pairs = near.select("blocks").distinct().select(F.explode(F.expr("flatten(transform(blocks, (x, i) -> transform(slice(blocks, i + 1, size(blocks)), y -> struct(x, y))))")).alias("p"))
    sides = pairs.select("p.*").distinct().select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return (
        placed.join(sets, "owner").join(sides, "block").select("x", "y", (F.col("block") == F.col("x")).alias("first"), "owner", "size", "grams")
        .groupBy("x", "y").applyInArrow(_product(percent), "a long, b long")
    )


def jaccard_classes(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs (doc_id, text).

    Two documents link when 100 * intersection >= percent * union of their sets of `width`-word
    n-grams; component_id is the smallest doc_id that links reach. A text of fewer words has one
    n-gram, the whole; a null text or one without words has none, links with nothing and keeps its own
    id. Rows that repeat a doc_id give a row each. A null doc_id links as others do, but is never the
    smallest: alone, it has a null component_id. Other columns are ignored.
    """
    blocks = blocks_for(docs.sparkSession)
    made = written(docs.select("doc_id", "text").mapInArrow(_incidence(width, blocks), PACKED), "incidence")
    shared = made.where("doc_ids is null").groupBy("block").applyInArrow(_shared(blocks), PACKED)
    whole = made.where("doc_ids is not null")
    sets = written(
        shared.union(whole).groupBy("block").applyInArrow(_bounded(percent), "owner long, size long, rare array<long>, grams binary"), "sets"
    )
    roots = connected_components(_links(sets, percent))
    members = whole.select("doc_ids", "owners", "sizes").mapInArrow(_members, "doc_id long, key long, n_shingles long").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    named = members.join(roots, F.col("key") == F.col("node"), "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "key")).alias("class"))
    least = named.groupBy("class").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1 and class is not null")
    return named.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def first_of_each_class(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """docs with exactly one row of each class of near duplicates: that with the smallest doc_id, rows without one last.

    Rows are told apart by id and text, so different texts may share an id or have none. Of rows that agree
    in both, any one stays. Texts without words are in no class; all their rows stay.
    """
    key = F.xxhash64("doc_id", "text")
    found = jaccard_classes(docs.select(key.alias("doc_id"), "text"), percent, width).where("n_shingles > 0")
    keys = written(found.groupBy("component_id", F.col("doc_id").alias("key")).agg(F.count("*").alias("n")), "keys")
    several = keys.groupBy("component_id").agg(F.sum("n").alias("rows")).where("rows > 1").select("component_id")
    members = keys.join(several, "component_id")
    ids = docs.select(key.alias("key"), F.col("doc_id").isNull().alias("without"), "doc_id")
    first = members.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("without", "doc_id", "key")).alias("first"))
    members = written(members.join(first, "component_id").select("key", "n", (F.col("key") == F.col("first.key")).alias("stays")), "members")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    single = rows.join(members.where("n > 1 or not stays"), "key", "left_anti")
    repeated = rows.join(members.where("n > 1 and stays"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")
