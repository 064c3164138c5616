"""From raw documents to a training mix: stages that each take documents and give the documents they keep.

`run(spark, folder)` applies all stages to the folder's documents table; each stage's result is written
to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import jobs, language, leaks, mixing, secrets, similar
from tickbook.llm.storage import written

#: Least probability of a document's language; a text in several languages may have less than a half for each.
SURE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach; texts without letters or a clear language go."""
    sample = language.labelled_sample(docs)
    net = language.fit([text for text, _ in sample], [lang for _, lang in sample])
    found = language.predict_language(docs.select(F.struct("*").alias("row"), "text"), net, ["row"])
    kept = found.where(f"lang_pred <> '{language.UNKNOWN}' and score >= {SURE}") if net.languages else found
    return kept.select("row.*")


def first_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, one row: that with the smallest id."""
    return similar.first_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    rows = docs.select(F.struct("*").alias("whole"), "text")
    return leaks.with_leaks(rows, jobs.table(spark, folder, "benchmark")).where(F.size("leaks") == 0).select("whole.*")


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    return secrets.without_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the final mix with their texts, by source weights: how many words it takes of each, and when its first copy comes."""
    return jobs.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", first_of_similar),
    ("benchmark leaks", without_benchmark),
    ("secrets", masked_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
