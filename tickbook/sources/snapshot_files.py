"""Snapshot files: writing, reading back, stamping and listing.

Snapshots are named ``DEX/KIND/TOKEN_YYYY-MM-DD_HH-MM-SS_SUFFIX.json``. The
writer produces each name as a folder of compressed JSON Lines part files
(split across tasks and files). The reader accepts both that layout and the
single indented arrays an older writer produced, in any folder depth, and
reads either in splits: part files line by line, all others record by record
(a compressed file is one split).
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.functions.times import format_run_time

NAME_PATTERN = r"(?:^|/)(orca|raydium)/([A-Za-z_]+)/([^/]+)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_([A-Za-z_]+)\.json(?:/|$)"
SUFFIXES = {
    "pool": "pools",
    "tick": "ticks",
    "position": "positions",
    "protocol_position": "protocol_position",
    "personal_position": "personal_position",
}

# Where each raw table's snapshots live under a snapshot root: (dex, kind).
SNAPSHOT_FOLDERS = {
    "orca_pools_raw": ("orca", "pool"),
    "orca_ticks_raw": ("orca", "tick"),
    "orca_positions_raw": ("orca", "position"),
    "raydium_pools_raw": ("raydium", "pool"),
    "raydium_ticks_raw": ("raydium", "tick"),
    "raydium_pools_positions_raw": ("raydium", "protocol_position"),
    "raydium_personal_position_raw": ("raydium", "personal_position"),
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stamp_snapshot(df: DataFrame, run_time) -> DataFrame:
    """Every row of one run stamped with the run's single extraction time, as text."""
    # As text: a Python datetime would pass through the time zone of the Python process.
    ts = run_time if isinstance(run_time, Column) else F.lit(run_time.isoformat(" ")).cast("timestamp_ntz")
    return df.withColumn("extraction_timestamp", format_run_time(ts))


def snapshot_name(token: Column, run: Column, suffix: str) -> Column:
    return F.concat(token, F.lit("_"), F.date_format(run, "yyyy-MM-dd_HH-mm-ss"), F.lit(f"_{suffix}.json"))


def write_snapshot(df: DataFrame, root: str, dex: str, kind: str, token: Column, run: Column) -> DataFrame:
    """Write each (token, run) group of ``df`` as one snapshot under ``root/dex/kind/``.

    One Spark job writes every group (partitioned by snapshot name, nulls
    kept as JSON nulls) into a private staging folder; each group's folder
    is then committed to its final name. Any write or commit failure raises;
    a rerun keeps what was committed before, if its rows are the same. An
    empty ``df`` writes nothing.
    Columns whose names start with ``_`` are helpers and are not written.
    Returns ``path, token, run_time, row_count`` per snapshot.
    """
    spark = df.sparkSession
    suffix = SUFFIXES[kind]
    run_s = F.date_trunc("second", run).cast("timestamp_ntz")
    # The partition column must not start with "_": such folders are hidden from readers.
    named = df.withColumn("snapshot_file", snapshot_name(token, run_s, suffix))
    data_cols = [c for c in df.columns if not c.startswith("_")]
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        named.select(*data_cols, "snapshot_file")
        .hint("rebalance", F.col("snapshot_file"))  # a large snapshot spreads over several tasks and files
        .write.partitionBy("snapshot_file")
        .option("ignoreNullFields", False)
        .option("compression", "gzip")  # names and zeros repeat in every record
        .mode("errorifexists")
        .json(staging)
    )
    # Count what was written rather than recomputing the input plan: the
    # lines are counted as text, per snapshot folder, without JSON parsing.
    stamp = r"^(.*)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_[A-Za-z_]+\.json$"
    counts = (
        spark.read.schema("value string, snapshot_file string").text(staging)
        .groupBy("snapshot_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "snapshot_file",
            F.regexp_extract("snapshot_file", stamp, 1).alias("token"),
            F.to_timestamp_ntz(F.regexp_extract("snapshot_file", stamp, 2), F.lit("yyyy-MM-dd_HH-mm-ss")).alias("run_time"),
            "row_count",
        )
        .collect()
    )
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    target_dir = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{dex}/{kind}")
    fs.mkdirs(target_dir)
    rows = []
    for r in counts:
        src = jvm.org.apache.hadoop.fs.Path(f"{staging}/snapshot_file={r['snapshot_file']}")
        dst = jvm.org.apache.hadoop.fs.Path(target_dir, r["snapshot_file"])
        if fs.exists(dst):
            # Left by an earlier run that stopped between two commits: the same rows count as written.
            if spark.read.text(dst.toString()).exceptAll(spark.read.text(src.toString())).isEmpty() and spark.read.text(dst.toString()).count() == r["row_count"]:
                rows.append((f"{dex}/{kind}/{r['snapshot_file']}", r["token"], r["run_time"], r["row_count"]))
                continue
            raise FileExistsError(f"another snapshot is already written: {dst}")
        if not fs.rename(src, dst):
            raise IOError(f"could not commit snapshot {src} to {dst}")
        rows.append((f"{dex}/{kind}/{r['snapshot_file']}", r["token"], r["run_time"], r["row_count"]))
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return spark.createDataFrame(rows, "path string, token string, run_time timestamp_ntz, row_count bigint")


#: Files that hold a record per line, by name (SQL patterns).
LINE_FILES = ("part-%.json", "part-%.json.gz", "%.jsonl", "%.ndjson")
#: What begins a record of an array whose records are indented by two spaces, be they spread over lines or on one line each.
#: Within a record the same sign is indented further, and text can't hold a line break in JSON.
RECORD_START = "\n  {"


def snapshot_records(reader, path: str, ddl: str) -> DataFrame:
    """(path, r) for every JSON record of every file below ``path``; ``reader`` is ``spark.read`` or ``spark.readStream``.

    Files named as in LINE_FILES are read in splits by line, all others in splits by RECORD_START, so an indented
    array of any size spreads over many tasks and is read once. Other framings (a compact array, one that is indented
    otherwise, JSON Lines under another name) are understood too, but have no RECORD_START: such a file must fit
    in one string. A malformed record is a row whose ``r`` has only nulls.
    """
    files = reader.format("text").option("recursiveFileLookup", True)
    by_line = reduce(or_, (F.col("_metadata.file_name").like(p) for p in LINE_FILES))
    name = F.col("_metadata.file_path").alias("path")
    one, many = f"struct<{ddl}>", f"array<struct<{ddl}>>"

    # Reading a pattern of names, not the rows, leaves the other files unopened.
    lines = files.load(path).where(by_line).select(name, F.trim("value").alias("value"))
    lines = lines.select("path", F.regexp_replace("value", r"^\[\s*(?=\{)|(?<=\})\s*[,\]]+$", "").alias("value")).where("value not in ('', '[', ']', '[]')")
    chunks = files.option("lineSep", RECORD_START).load(path).where(~by_line).select(name, F.trim("value", F.lit(" \t\r\n")).alias("value"))
    # The rest of a record begins with its first name, or ends at once; only a file's first piece can begin otherwise.
    opening = F.when(F.startswith("value", F.lit("[")), "[").when(F.col("value").rlike(r'\A["}]'), "[{")
    array = F.concat(opening, F.regexp_replace("value", r"\A\[|[,\]]\z", ""), F.lit("]"))
    by_line_too = F.transform(F.filter(F.split("value", "\n"), lambda line: F.trim(line) != ""), lambda line: F.from_json(line, one))
    records = F.when(opening.isNull(), by_line_too).otherwise(F.coalesce(F.from_json(array, many), F.array(F.lit(None).cast(one))))
    others = chunks.where("value not in ('', '[', ']', '[]')").select("path", F.explode(records).alias("r"))
    return lines.select("path", F.from_json("value", one).alias("r")).union(others)


def columns_of(ddl: str) -> str:
    """A table's declared schema as the fields of a struct."""
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in StructType.fromDDL(ddl))


def read_snapshot_json(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Every JSON record of every file below ``path``, with the declared schema.

    A malformed record yields an all-null row rather than vanishing, so quality checks can see it.
    """
    return snapshot_records(spark.read, path, columns_of(ddl)).select("r.*")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file below ``root`` (``path, length``), empty files included.

    File scans skip zero-length files, so the listing comes from the file
    system itself, as any file source's own planning does.
    """
    fs, base = _fs(spark, root)
    rows = []
    if fs.exists(base):
        it = fs.listFiles(base, True)
        while it.hasNext():
            status = it.next()
            p = status.getPath()
            rel = p.toString()[len(base.toString()) :]
            if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
                continue
            rows.append((p.toString(), int(status.getLen())))
    return spark.createDataFrame(rows, "path string, length bigint")


def _object_of(path: Column) -> Column:
    """The snapshot object (file or folder named ``*.json``) a file belongs to, with the
    URI scheme and slashes normalized, since listings and readers spell URIs differently."""
    plain = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/")
    return F.regexp_extract(plain, r"^(.*?\.json)(?:/|$)", 1)


def snapshot_manifest(spark: SparkSession, root: str, records_schema: str = "_any STRING") -> DataFrame:
    """The snapshots actually present under ``root``: files and JSON records per
    exchange, kind, token and snapshot time. Paths not following the naming
    pattern are ignored; empty files count as files with no records."""
    listing = list_files(spark, root)

    def parts(c: Column) -> list[Column]:
        return [F.regexp_extract(c, NAME_PATTERN, i) for i in range(1, 6)]

    objects = listing.select(
        _object_of(F.col("path")).alias("object"), *[p.alias(n) for p, n in zip(parts(F.col("path")), ["dex", "kind", "token", "stamp", "suffix"])]
    ).where(F.col("dex") != "")
    records = (
        snapshot_records(spark.read, root, columns_of(records_schema))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(_object_of(F.col("path")).alias("object"), "records")
        .groupBy("object")
        .agg(F.sum("records").alias("records"))
    )
    per_object = objects.select("object", "dex", "kind", "token", "stamp").distinct()
    joined = per_object.join(records, "object", "left")
    return joined.groupBy(
        "dex", "kind", "token", F.to_timestamp_ntz(F.col("stamp"), F.lit("yyyy-MM-dd_HH-mm-ss")).alias("snapshot_time")
    ).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))
