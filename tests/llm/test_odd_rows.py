"""Missing ids, and extra columns named like those that the operators use or add. All texts, credentials included, are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import made_up
from tickbook.llm import jobs, leaks, neighbours, secrets, similar

CLASHING = ["_text", "_letter", "_id", "_key", "_spans", "_before", "row", "whole", "lang_pred", "score", "leaks", "spans", "text_key", "size", "finish", "key", "held_out", "component_id", "a.b"]


def test_rows_without_an_id_link_but_never_name_a_class(spark):
    same, other = "one text that stands here twice", "another text that stands all alone"
    docs = spark.createDataFrame([(None, same), ((1 << 60) + 1, same), (None, other), (None, None), (3, "x")], "doc_id long, text string")
    found = sorted(map(tuple, similar.jaccard_classes(docs).collect()), key=str)
    big = (1 << 60) + 1
    assert found == sorted([(None, 2, big), (big, 2, big), (None, 2, None), (None, 0, None), (3, 1, 3)], key=str)


def test_vectors_and_items_without_an_id(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in neighbours.nearest(table, table.where("vec_id = 0")).collect()] == [2]
    text = made_up.text(random.Random(1), 30)
    items = spark.createDataFrame([(None, text), (4, text), (None, "x")], "item_id long, text string")
    out = leaks.with_leaks(spark.createDataFrame([(None, text)], "doc_id long, text string"), items).first()
    assert out["doc_id"] is None and {x["item_id"] for x in out["leaks"]} == {None, 4}


def test_jobs_take_tables_with_missing_ids(spark, tmp_path):
    draw = random.Random(3)
    texts = [(i if i % 7 else None, made_up.text(draw, 20), "aa", None if i % 5 else "s") for i in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    pages = [(i if i % 3 else None, None if i % 4 else "http://a.net/x", "same" if i % 2 else None) for i in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    for job in (jobs.find_secrets, jobs.similar_documents, jobs.identify_languages, jobs.mix_sources, jobs.score_texts):
        found = job(spark, str(tmp_path)).collect()
        assert sorted(str(r["doc_id"]) for r in found) == sorted(str(t[0]) for t in texts)
        assert all(r["held_out"] is not None for r in found if "held_out" in r)
    for job in (jobs.judge_urls, jobs.archive_pages):
        assert sorted(str(r["page_id"]) for r in job(spark, str(tmp_path)).collect()) == sorted(str(p[0]) for p in pages)


def test_extra_columns_come_through_every_stage(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, made_up.text(draw, 40, ["aa", "bb"][i % 2]), ["aa", "bb"][i % 2], "s", i) for i in range(80)] + [(None, "password=abcdefabcdef123456 " + made_up.text(draw, 40), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING))
    spark.createDataFrame([(1, made_up.text(draw, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept = out.collect()
        assert len(kept) == len(rows) and all(r[c] == f"own {c}" for r in kept for c in CLASHING)
    assert corpus_pipeline.mixed_sources(spark, docs, str(tmp_path)).count() == len(rows)
    mix = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path)).collect()
    assert all(r[f"{c}_" if c in ("size", "finish") else c] == f"own {c}" for r in mix for c in CLASHING)
    assert sum("[secret]" in r["text"] for r in secrets.without_secrets(docs).collect()) == 1
