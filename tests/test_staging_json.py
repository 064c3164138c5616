"""Raydium tick staging keeps each envelope's parsed object equal as a JSON value."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tickbook.plans import runners


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsed_equals_source_json(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {}
    for r in runners.run_stg_raydium_ticks(spark, root).select("address", "parsed").collect():
        got.setdefault(r.address, []).append(json.loads(r.parsed))
    count = 0
    for row in pq.read_table(os.path.join(root, "raydium_ticks_raw.parquet")).to_pylist():
        try:
            envelopes = json.loads(row["tickArrays"]).values()
        except (TypeError, ValueError):
            continue
        for env in envelopes:
            count += 1
            assert env.get("parsed") in got.get(env.get("address"), [])
    assert count == sum(len(v) for v in got.values())
