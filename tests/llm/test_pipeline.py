"""All texts here are made up for the tests, credentials included."""

import random

import corpus_pipeline
from tests.llm import made_up
from tickbook.llm import mixing


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(11)
    items = [made_up.text(draw, 30) for _ in range(5)]
    clean = [made_up.text(draw, draw.randint(30, 200), draw.choice(["aa", "bb"])) for _ in range(300)]
    texts = [*clean, clean[3], made_up.edited(draw, clean[0] + clean[1], 0), "12 34 -- 5", None, f"{made_up.text(draw, 50)} {items[2]} y", f"{made_up.text(draw, 50)} password=abcdefabcdef123456"]
    rows = [(i, t, None if t is None else "bb" if "schu" in t else "aa", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        if name != "source mix":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    every = set(range(len(texts)))
    assert every - set(kept["language"]) == {302, 303}
    assert set(kept["language"]) - set(kept["near duplicates"]) == {300}
    assert set(kept["near duplicates"]) - set(kept["benchmark leaks"]) == {304}
    assert set(kept["secrets"]) == set(kept["benchmark leaks"]) and kept["secrets"][305]["text"].endswith(" [secret]")
    assert sum(r["taken"] for r in kept["source mix"].values()) > 1.3 * sum(r["size"] for r in kept["source mix"].values())
    taken = {r["doc_id"] for r in mixing.mixed(spark.createDataFrame(list(kept["secrets"].values()), schema)).where("copies > 0").collect()}
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len(taken) < len(kept["secrets"]) and sorted(r["doc_id"] for r in mix) == sorted(taken)
    assert all(r["taken"] > 0 and all(r[c] == kept["secrets"][r["doc_id"]][c] for c in ("text", "lang", "source", "n_chars")) for r in mix)
