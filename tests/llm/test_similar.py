import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tickbook.llm import similar, words
from tickbook.llm.components import connected_components


def sets_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall("[^\x20\x09-\x0d]+", low)
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def classes(rows):
    """doc_id, size and smallest reachable id by comparing all pairs."""
    sets = [(i, sets_of(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, s) in enumerate(sets):
        if s:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(s), least[find(i)] if s else doc) for i, (doc, s) in enumerate(sets))


def test_classes_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_DOCS", 20)
    draw = random.Random(3)
    passage = made_up.text(draw, 30)
    first = [made_up.text(draw, draw.randint(8, 120)) for _ in range(30)]
    texts = [x for f in first for x in [f, *(made_up.edited(draw, f, draw.choice([0, 0.02, 0.04, 0.1])) for _ in range(draw.randint(0, 4)))]]
    texts += [made_up.edited(draw, first[0] + " " + first[1], 0.025) for _ in range(90)]  # one large group near the threshold
    texts += [f"{passage} {made_up.text(draw, 40)}" for _ in range(40)]
    texts += ["", None, " \t\n", "one two", "ONE\vtwo", "one two", "É a b c d", "é a b c d", "a a a a a a a a a", "a a a a a"]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, n_shingles int, key string").repartition(5)
    assert sorted(map(tuple, similar.jaccard_classes(docs).collect())) == classes(rows)


def test_repeated_rows_and_an_empty_table(spark):
    same = "this text stands here two times over"
    docs = spark.createDataFrame([(4, same), (4, same), (2, same), (9, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar.jaccard_classes(docs).collect())) == [(2, 3, 2), (4, 3, 2), (4, 3, 2), (9, 0, 9)]
    assert similar.jaccard_classes(docs.limit(0)).collect() == []


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    same, other, third = "this text stands here several times over", "another text under an id that is taken", "a third one that never has an id"
    rows = [(1, same), (1, same), (2, same), (2, other), (None, same), (None, third), (None, third), (5, None), (6, " ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    found = similar.first_of_each_class(docs)
    assert found.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == sorted([(1, same), (2, other), (None, third), (5, None), (6, " ")], key=str)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 200), (300, 200)]
    draw.shuffle(edges)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, 300, *range(200, 260))}}


@pytest.mark.parametrize("piece", [1 << 20, 40])
def test_word_hashes_do_not_depend_on_where_a_text_is_cut(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE_BYTES", piece)
    texts = ["Ab cD  ef\n" * 30, None, "", "ab cd ef", "x" * 300 + " ab", "ab"]
    column = pa.array(["skipped", *texts]).slice(1)
    found = []
    for _, at, starts, ends, hashes in words.words_of(column):
        assert len(starts) == len(ends) == len(hashes) == at[-1]
        found += [hashes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    assert [len(x) for x in found] == [90, 0, 0, 3, 2, 1]
    assert (np.array(found[0]).reshape(30, 3) == found[3]).all() and found[4][1] == found[5][0] == found[3][0]
