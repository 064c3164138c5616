"""All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.llm import made_up
from tickbook.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PIECES = ["a", " ", "  ", "\n", "Wort", "é", "中", "7", "!", "😀", "'s", "<|endoftext|>", "<s>", "▁", "\x00", "é", "the", " of"]


def alphabet():
    """The signs that stand for bytes in a byte-level vocabulary, by a plain rule."""
    out, extra = {}, 0
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            out[chr(byte)] = byte
        else:
            out[chr(256 + extra)] = byte
            extra += 1
    return out


def by_hand(texts):
    """Groups and links of each text, token by token."""
    first, second, signs = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), alphabet()
    first.encode_special_tokens = True
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        a = [(i, bytes(signs[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if not text or any(b"".join(t for _, t in x) != f" {text}".encode() for x in (a, b)):
            out.append(([], [], [], []))
            continue
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, data in tokens:
                own.append((i, at, at + len(data)))
                at += len(data)
            spans.append(own)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, lo = [], 0
        for hi in ends:
            groups.append("|".join(",".join(str(i) for i, s, _ in own if lo <= s < hi) for own in spans))
            lo = hi
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        out.append((a, b, groups, links))
    return out


def test_alignments_equal_those_made_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_BYTES", 400)
    draw = random.Random(7)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(1, 25))) for _ in range(120)] + [made_up.text(draw, 30, lang) for lang in ("aa", "bb", "cc") for _ in range(10)]
    texts += [None, "", "same", "same", " ", "x"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(5)
    words, want = alignment.read_vocabularies(*FILES), by_hand(texts)
    assert sum(not w[0] for w in want) > 10  # some hold a sign that is no space
    support = Counter(pair for *_, links in want for pair in set(links))
    highest = {}
    for (a, _), n in support.items():
        highest[a] = max(n, highest.get(a, 0))
    plain = {r["doc_id"]: r for r in alignment.aligned(docs, words, ["doc_id", "links"]).toDF("doc_id", "own", *alignment.COUNTS, "groups", "found").collect()}
    full = {r["doc_id"]: r for r in alignment.supported(docs, words, ["doc_id"]).collect()}
    assert len(plain) == len(full) == len(texts)
    for i, (a, b, groups, links) in enumerate(want):
        told = ";".join(groups)
        counts = (len(a), len(b), len(groups), len(links))
        assert tuple(plain[i][c] for c in alignment.COUNTS) == counts == tuple(full[i][c] for c in alignment.COUNTS)
        assert plain[i]["groups"] == told and {(x["a"], x["b"]): x["times"] for x in plain[i]["found"]} == Counter(links)
        assert full[i]["groups_sha256"] == (hashlib.sha256(told.encode()).hexdigest() if told else "")
        assert full[i]["count_sum"] == sum(support[x] for x in links) and full[i]["n_best"] == sum(support[x] == highest[x[0]] for x in links)
    assert alignment.supported(docs.limit(0), words, ["doc_id"]).collect() == []
