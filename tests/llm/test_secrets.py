"""All credentials here are made up for the tests."""

import hashlib
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tickbook.llm import jobs, secrets

BASE = {
    "assign": (re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
KEY, LONG = "AKIA" + "X7" * 8, "aB3" * 9
TEXTS = [
    None, "", "nothing here", "é😀 password = 'abcdef123456' and TOKEN: shortone, token=0123456789abcdef0123", f"{KEY} {KEY}Q", "AKIAAKIA" + "A" * 9,
    "passwd=token: abcdefghijklmnop", "secret='' api_key  =  \"abcdefghijkl\"", "0123456789abcdef" * 3 + "G" + "0" * 15, "password=abcdefabcdefabcdef password=abcdefabcdefabcdef",
    f"{KEY} is followed by {LONG}", f"far {LONG} " + "x " * 300 + KEY, f"alone {LONG}", f"user = anna, then {LONG} at db://host.example/x", "db://host.example/x alone", "ſecret=abcdefghijklmnop",
]


def base_of(text):
    found = [(m.start(), rank, m.end()) for rank, (p, group, least) in enumerate(BASE.values()) for m in p.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{list(BASE)[rank]}:{a}:{b}" for a, rank, b in sorted(found))


def test_base_spans_equal_those_of_another_regex_engine(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    found = {r["doc_id"]: r for r in secrets.secret_spans(docs).select("doc_id", secrets.spans_text("base").alias("b"), secrets.spans_text("spans").alias("s")).collect()}
    assert [found[i]["b"] for i in range(len(TEXTS))] == [base_of(t) for t in TEXTS]
    added = {i: {x.split(":")[0] for x in r["s"].split(",")} - set(BASE) - {""} for i, r in found.items() if r["s"] != r["b"]}
    assert added == {10: {"random"}, 13: {"random", "login", "endpoint"}}


def test_masked_texts_keep_everything_else(spark):
    rows = [(1, "a password = 'abcdef123456abcdef' b", 9), (1, "a password = 'abcdef123456abcdef' b", 9), (1, "clean", 5), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    out = sorted(map(tuple, secrets.without_secrets(docs).collect()), key=str)
    assert out == sorted([(1, "a [secret]' b", 13), (1, "a [secret]' b", 13), (1, "clean", 5), (None, None, None)], key=str)
    assert secrets.without_secrets(docs.limit(0)).collect() == []


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").withColumn("text", F.col("text"))
    plan = secrets.without_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_counts_and_digests_of_a_table(spark, tmp_path):
    long = " ".join(f"token=abcdef{i:08d} {KEY} x{i:016x}" for i in range(1500))
    texts = [*TEXTS, long, TEXTS[9], TEXTS[10], TEXTS[10]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in jobs.find_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        told = base_of(text)
        kinds = Counter(x.split(":")[0] for x in told.split(",") if x)
        assert (found[i]["n_assign"], found[i]["n_access"], found[i]["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert found[i]["base_sha256"] == hashlib.sha256(told.encode()).hexdigest()


def test_time_grows_with_matches_and_repeated_rows(spark):
    def seconds(matches, copies):
        text = " ".join(f"{KEY} {i}" for i in range(matches))
        docs = spark.createDataFrame([(1, text + " " + LONG)] * copies, "doc_id long, text string")
        start = time.perf_counter()
        assert secrets.secret_spans(docs).selectExpr("sum(size(spans))").first()[0] == copies * (matches + 1)
        return time.perf_counter() - start

    seconds(100, 2)
    assert seconds(40_000, 1) < 8 * seconds(10_000, 1) and seconds(10, 4000) < 8 * seconds(10, 1000)
