"""Snapshot files: write, read back in both framings, list, and stream-ingest."""

import datetime as dt
import json
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tickbook.functions.times import run_time
from tickbook.operators.silver import raydium_active_liquidity
from tickbook.sources.schemas import ORCA_POOLS_RAW, ORCA_POSITIONS_RAW
from tickbook.sources.snapshot_files import columns_of, read_snapshot_json, snapshot_manifest, snapshot_records, stamp_snapshot, write_snapshot
from tickbook.sources.tables import Tables

DDL = " ".join(ORCA_POSITIONS_RAW.split())


def rows(df):
    return sorted(map(repr, df.collect()))


def test_write_then_read_round_trip(spark, sf0001, tmp_path):
    raw = Tables(spark, sf0001).orca_pools_raw
    root = str(tmp_path / "snap")
    written = write_snapshot(raw, root, "orca", "pool", F.col("whirlpool.token"), run_time("extraction_timestamp"))
    out = written.collect()
    assert sum(r.row_count for r in out) == raw.count()
    assert all(r.path.startswith("orca/pool/") and r.path.endswith("_pools.json") for r in out)
    back = read_snapshot_json(spark, f"{root}/orca/pool", " ".join(ORCA_POOLS_RAW.split()))
    assert rows(back) == rows(raw)
    manifest = snapshot_manifest(spark, root).collect()
    assert sum(r.records for r in manifest) == raw.count()
    assert all(r.files == 1 for r in manifest)


def test_both_framings_and_empty_array(spark, tmp_path):
    folder = tmp_path / "mixed"
    (folder / "a" / "b").mkdir(parents=True)
    # Made-up position records in an indented array, in JSON Lines, and an empty array.
    rec = '{"pubkey": "K%d", "whirlpool": "W", "position_mint": "M", "liquidity": "None", "tick_lower_index": -5, "tick_upper_index": 5, "fee_growth_ckpt_a": "1", "fee_owed_a": "2", "fee_growth_ckpt_b": "3", "fee_owed_b": "4", "reward_infos": null, "extraction_timestamp": "2026-11-02 01:00:00"}'
    (folder / "array.json").write_text("[\n  " + ",\n  ".join(rec % i for i in range(3)) + "\n]\n")
    (folder / "a" / "b" / "lines.json").write_text("\n".join(rec % i for i in range(3, 7)) + "\n")
    (folder / "empty.json").write_text("[]")
    df = read_snapshot_json(spark, str(folder), DDL)
    got = sorted(r.pubkey for r in df.collect())
    assert got == [f"K{i}" for i in range(7)]
    assert {r.liquidity for r in df.collect()} == {"None"}


def test_writing_nothing_and_writing_again(spark, sf0001, tmp_path):
    raw = Tables(spark, sf0001).orca_pools_raw
    args = (str(tmp_path), "orca", "pool", F.col("whirlpool.token"), run_time("extraction_timestamp"))
    assert write_snapshot(raw.limit(0), *args).collect() == []
    one_run = raw.where(F.col("extraction_timestamp") == raw.select(F.min("extraction_timestamp")).first()[0])
    first = write_snapshot(one_run, *args).collect()  # as if a larger run had stopped after its first commits
    again = write_snapshot(raw, *args).collect()
    assert set(first) < set(again) and sum(r.row_count for r in again) == raw.count()
    with pytest.raises(FileExistsError):
        write_snapshot(one_run.withColumn("extra", F.lit(1)), *args)


def test_the_stamp_does_not_depend_on_the_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = stamp_snapshot(spark.range(1), dt.datetime(2026, 11, 2, 5, 0, 0, 250000)).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stamped.extraction_timestamp == "2026-11-02 05:00:00.250000"


def test_large_files_of_either_framing_are_read_in_splits_and_once(spark, tmp_path):
    # Made up: nested records whose inner ends look like the outer ones but for their indentation.
    records = [{"pool": f"P{i}", "tick_arrays": [{"ticks": [{"a": "}"}]}], "note": "[\n  }\n]"} for i in range(3000)]
    (tmp_path / "array.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "part-1.json").write_text("\n".join(map(json.dumps, records)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        found = snapshot_records(spark.read, str(tmp_path), columns_of("pool string, note string"))
        sizes = found.groupBy("path", F.spark_partition_id()).count().groupBy("path").count().collect()
        assert len(sizes) == 2 and all(r["count"] > 5 for r in sizes)
        assert sorted(map(tuple, found.select("r.*").collect())) == sorted((r["pool"], r["note"]) for r in 2 * records)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_array_with_a_record_per_line_is_read_in_splits(spark, tmp_path):
    # Made up: records on one line each, some with two on a line.
    lines = [f'{{"pubkey": "K{i}", "reward_infos": []}}' for i in range(3000)]
    (tmp_path / "array.json").write_text("[" + lines[0] + ",\n  " + ",\n  ".join(lines[1:-1]) + ", " + lines[-1] + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_snapshot_json(spark, str(tmp_path), DDL).select("pubkey", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.pubkey for r in found) == sorted(f"K{i}" for i in range(3000)) and len({r.task for r in found}) > 5


def test_framings_that_other_writers_choose(spark, tmp_path):
    some = [{"pubkey": f"K{i}"} for i in range(3)]
    texts = {
        "compact.json": json.dumps(some), "lines.json": "\n".join(map(json.dumps, some)) + "\n\n", "rows.json": "[\n  " + ",\n  ".join(map(json.dumps, some)) + "\n]\n",
        "part-0.json": "[\n  " + ",\n  ".join(map(json.dumps, some)) + "\n]\n", "deep.json": json.dumps(some, indent=4), "one.json": json.dumps(some[:1], indent=2), "empty.json": "[]", "none.json": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "cut.json").write_text(json.dumps(some, indent=2)[:45])  # cut off on purpose
    found = [r.pubkey for r in read_snapshot_json(spark, str(tmp_path), DDL).collect()]
    assert sorted(found, key=str) == sorted(["K0", "K1", "K2"] * 5 + ["K0", "K0", None], key=str)
