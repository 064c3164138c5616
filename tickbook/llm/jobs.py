"""Jobs that apply the operators of this package to whole tables of a folder.

Each takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import alignment, archives, byte_pairs, chats, language, leaks, mixing, neighbours, ngram_lm, prefix_trie, secrets, similar, url_templates

#: Verdict and rule, host and path: example rules that label pages for the URL filter.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(n: int, of: str = "doc_id") -> Column:
    """A row's part out of n, by the checksum of its id as text; 0 without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col(of).cast("string").cast("binary")), F.lit(n)), F.lit(0))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind its text holds, a digest of their places, and all spans."""
    found = secrets.secret_spans(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, x -> x.rank = {i})) as bigint)").alias(f"n_{k}") for i, k in enumerate(secrets.BASE)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text("base"), 256).alias("base_sha256"), secrets.spans_text("spans").alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of five-word shingles, and its class of documents with a similarity of 0.75 or more."""
    return similar.jaccard_classes(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language and its probability. Two thirds of the documents teach, the rest are held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(3) == 1)
    net = language.fit(*_columns(language.labelled_sample(docs.where("not held_out"))))
    return language.predict_language(docs, net, ["doc_id", "held_out"])


def _columns(rows: list[tuple[str, str]]) -> tuple[list[str], list[str]]:
    return [r[0] for r in rows], [r[1] for r in rows]


def mix(docs: DataFrame) -> DataFrame:
    """Per document: its words and how many of them a mix takes that weighs sources 5, 2, 1 in turn, in the mix's order."""
    found = mixing.mixed(docs).orderBy("finish", "doc_id")
    return found.select("doc_id", "size", F.col("source_size").cast("long"), "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "finish")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that this mix takes, in its order: the columns of `mix`, then the text and all others of the documents.

    A document's column named like one of the mix's gets an underscore behind its name, or more until it is free.
    """
    row, names = F.col("row"), ["doc_id", "size", "source_size", "target", "taken", "source", "finish"]
    used, others = {*names, *(c.lower() for c in docs.columns)}, []
    for c in docs.columns:
        if c.lower() not in ("doc_id", "source"):
            name = c
            while name.lower() in (used if name != c else names):
                name += "_"
            used.add(name.lower())
            others.append(row[c].alias(name))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    found = mixing.taken_documents(docs).orderBy("finish", row["doc_id"])
    return found.select(row["doc_id"].alias("doc_id"), "size", F.col("source_size").cast("long"), "target", taken, row["source"].alias("source"), "finish", *others)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix(table(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log10 probability by single words and by the bigram model. Four fifths of the documents teach."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(5) == 1)
    model = ngram_lm.train(docs.where("not held_out"))
    return ngram_lm.scored(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its URL is blocked, by the longest rule that fits or else by its path template."""
    return url_templates.judged_urls(table(spark, folder, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record, read back from compressed archives that are written first."""
    read = archives.read_archives(archives.write_archives(table(spark, folder, "pages")), with_payload=False)
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): digests of its turns and of the text to learn, read back from the rendered form."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
    out = chats.rendered(events).withColumn("turns", chats.parsed(F.col("formatted"))).withColumn("learned", chats.learned_text())
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with up to a fifth of its characters edited."""
    found = leaks.with_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how many tokens its text has, and digests of their ids and of the text that these decode to.

    `tokenizers` is the folder that holds the vocabulary; by default the one that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.ranks_of(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = byte_pairs.decoded(byte_pairs.encoded(table(spark, folder, "documents"), ranks, ["doc_id"]), ranks)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a SentencePiece vocabulary line up, and how usual its links are in the corpus."""
    at = tokenizers or os.environ["TOKENIZER_DIR"]
    words = alignment.read_vocabularies(os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model"))
    found = alignment.supported(table(spark, folder, "documents"), words, ["doc_id"])
    return found.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Per shared beginning of conversations, after each took over the opening of the first in its group: how much of the trie lies below it."""
    turns = prefix_trie.with_shared_openings(prefix_trie.numbered_turns(table(spark, folder, "conversations")))
    return prefix_trie.trie(turns).select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
