import numpy as np
import pytest

from tickbook.llm import neighbours


def test_nearest_equal_measuring_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_BLOCK", 200)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 16)).astype(np.float32)
    vectors[300:420] = vectors[300]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, []), (1200, [0.0] * 16), (1300, [1.0] * 15 + [None]), (1400, [float("nan")] * 16), (1500, [float("inf")] * 16), (1600, [1.0] * 4)]
    table = spark.createDataFrame([*rows, *((i, v, 1) for i, v in odd), rows[5]], "vec_id long, embedding array<float>, rank int").repartition(3)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert len(got) == len(found) == 45 * 10
    right = 0
    for q in range(0, 900, 20):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(900), far)) if i != q][:10]
        right += sum(got[q, k + 1][0] == i for k, i in enumerate(best))
        assert all(got[q, k][1] == pytest.approx(far[got[q, k][0]], abs=1e-12) for k in range(1, 11))
    assert right >= 0.99 * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 0.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest(table.limit(0), table).collect() == neighbours.nearest(table, table.limit(0)).collect() == []
