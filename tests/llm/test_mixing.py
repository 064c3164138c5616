import random

import pytest

from tests.llm import made_up
from tickbook.llm import mixing


def targets(sizes):
    """Deal 150 % of all words by weight, again and again, until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, out, open_ = 1.5 * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ and left > 1e-6:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            out[s] += share * weight[s]
            if out[s] >= 2 * sizes[s]:
                left += out[s] - 2 * sizes[s]
                out[s] = 2.0 * sizes[s]
                open_.discard(s)
    return out


def test_sources_come_near_their_targets(spark):
    draw = random.Random(4)
    names = ["b", "a", None, "é", "Z", "empty", "huge"]
    rows = [(i, made_up.text(draw, draw.randint(1, 60)), draw.choice(names[:5] + ["huge"] * 6)) for i in range(3000)]
    rows += [(5000 + i, None if i % 2 else " ", "empty") for i in range(20)] + [(1, "twice the same", "a")] * 2
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    out = mixing.mixed(docs).collect()
    assert len(out) == len(rows)
    sizes, taken = dict.fromkeys({r[2] for r in rows}, 0), dict.fromkeys({r[2] for r in rows}, 0)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes)
    for r in out:
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - want[s]) <= 120 for s in sizes)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mixed(docs.repartition(7)).collect()))
    assert mixing.mixed(docs.limit(0)).collect() == []
