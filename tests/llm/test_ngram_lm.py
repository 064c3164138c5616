import random
from collections import Counter, defaultdict
from math import log10

import pytest

from tests.llm import made_up
from tickbook.llm import ngram_lm


def kneser_ney(texts):
    """A plain bigram model with the same formulas; gives a function (previous, word) -> probability."""
    pairs = Counter()
    for t in texts:
        words = [*t.lower().split(), "</s>"]
        pairs.update(zip(["<s>", *words], words, strict=False))
    before, after, total = Counter(w for _, w in pairs), defaultdict(list), Counter()
    for (v, w), c in pairs.items():
        after[v].append(c)
        total[v] += c
    d2, d1 = (ngram_lm._discounts([sum(c == k for c in x.values()) for k in (1, 2, 3, 4)]) for x in (pairs, before))
    cut = lambda c, d: max(c - (0, *d)[min(c, 3)], 0)
    rest = sum(d1[min(c, 3) - 1] for c in before.values()) / len(pairs)
    low = lambda w: cut(before[w], d1) / len(pairs) + rest / (len(before) + 1)
    left = lambda v: sum(d2[min(c, 3) - 1] for c in after[v]) / total[v] if v in after else 1
    return lambda v, w: cut(pairs[v, w], d2) / max(1, total[v]) + left(v) * low(w), [*before]


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "GATHERED", 2000)
    draw = random.Random(6)
    texts = [made_up.text(draw, draw.randint(0, 40)) for _ in range(400)] + ["KA lo", None, ""]
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    chance, words = kneser_ney([t or "" for t in texts])
    assert sum(chance("ka", w) for w in words) + chance("ka", "never seen") == pytest.approx(1)
    asked = [*texts[:30], "never seen ka", None, "", "ka lo " * 500]
    out = ngram_lm.scored(spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(asked)], "doc_id long, text string, score double"), model, ["doc_id"]).collect()
    every = Counter(w for t in texts for w in [*(t or "").lower().split(), "</s>"])
    assert (model.tokens, model.words) == (sum(every.values()), len(every))
    for r, text in zip(sorted(out), asked, strict=True):
        tokens = [*(text or "").lower().split(), "</s>"]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(w in every for w in tokens))
        assert r["score"] == pytest.approx(sum(log10(chance(v, w)) for v, w in zip(["<s>", *tokens], tokens, strict=False)))
        assert r["base_score"] == pytest.approx(sum(log10((every[w] + 0.5) / (model.tokens + 0.5 * (model.words + 1))) for w in tokens))


def test_a_model_of_nothing_still_scores(spark):
    model = ngram_lm.train(spark.createDataFrame([], "text string"))
    r = ngram_lm.scored(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, ["doc_id"]).first()
    assert (r["n_tokens"], r["n_known"], r["score"]) == (3, 0, 0)


def test_the_model_needs_a_mounted_folder():
    with pytest.raises(ValueError, match="mount"):
        ngram_lm.mounted("hdfs://store/models")
