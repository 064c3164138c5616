"""All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbook.llm import byte_pairs
from tickbook.llm.words import text_buffers

RANKS = byte_pairs.ranks_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
PIECES = ["'", "'s", "'re", "'l", "ll", " ", "  ", "\n", "\t", " ", " ", "\x1c", "a", "Wort", "é", "中文", "7", "½", "!", "😀", "—", "<|endoftext|>", "\x00", "́"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=9)), min_size=1, max_size=6))
def test_pre_tokens_are_those_of_the_encoder(texts):
    own = byte_pairs.encoding(RANKS)
    raw, at = text_buffers(pa.array(texts, pa.string()))
    cuts = np.append(byte_pairs.pre_tokens(raw, at), len(raw))
    words = [raw[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert [i for w in words for i in own.encode_ordinary(w)] == [i for t in texts for i in own.encode_ordinary(t or "")]


def test_ids_and_texts_come_back(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PIECE_BYTES", 500)
    draw = random.Random(5)
    texts = ["".join(draw.choices([*PIECES, " word", " other", ", "], k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "same text", "same text", " ".join(str(draw.random()) for _ in range(5000)), "x" * 3000, " " * 400 + "y"]
    docs = spark.createDataFrame([(i // 2 if i % 5 else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, `a.ids` string")
    back = byte_pairs.decoded(byte_pairs.encoded(docs, RANKS, ["doc_id", "a.ids"]), RANKS)
    assert back.columns == ["doc_id", "a.ids", "ids", "decoded"]
    own = byte_pairs.encoding(RANKS)
    want = [(i // 2 if i % 5 else None, np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in enumerate(texts)]
    told = lambda rows: sorted((str(i), hashlib.sha256(ids).hexdigest(), text) for i, ids, text in rows)
    assert told((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in back.collect()) == told(want)
    assert byte_pairs.encoded(docs.limit(0), RANKS, ["doc_id"]).collect() == []
