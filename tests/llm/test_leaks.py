import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tickbook.llm import leaks


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        now = [i]
        for j, d in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (c != d)))
        row = now
    return min(row)


def test_edits_equal_the_full_table():
    draw = random.Random(2)
    for _ in range(500):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(1, n))) for n in (12, 20))
        assert min(leaks.least_edits(item, text, 99)[0], len(item)) == fewest_edits(item, text)


def test_many_comparisons_at_once_equal_single_ones():
    draw = random.Random(3)
    items = [bytes(draw.choices(b"abcd ", k=n)) for n in (1, 5, 24, 63, 64)]
    texts = [bytes(draw.choices(b"abcd ", k=draw.randint(1, 200))) for _ in range(90)] + [b"ab" + i + b"ab" for i in items]
    plain, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    pairs = [(i, t) for i in range(len(items)) for t in range(len(texts))]
    which, of = map(np.array, zip(*pairs, strict=True))
    sizes = np.array([len(i) for i in items])
    edits = leaks.least_edits_of_many(np.frombuffer(b"".join(items), np.uint8), (np.cumsum(sizes) - sizes)[which], sizes[which], plain, ends[of] - [len(texts[t]) for t in of], ends[of])
    assert edits.tolist() == [min(leaks.least_edits(items[i], texts[t], 99)[0], len(items[i])) for i, t in pairs]


def typos(draw, text, share):
    return "".join(draw.choice(["", "q", c + "q"]) if draw.random() < share else c for c in text)


def test_items_are_found_whole_edited_and_restyled(spark, monkeypatch):
    monkeypatch.setattr(leaks, "PIECE_BYTES", 4000)
    draw = random.Random(8)
    items = [(i, made_up.text(draw, draw.randint(15, 50), "aa" if i % 2 else "bb")) for i in range(40)]
    rows, want = [], {}
    for i in range(300):
        item, body = items[i % 40], [made_up.text(draw, draw.randint(5, 80)) for _ in range(2)]
        styled = [item[1], typos(draw, item[1], 0.05), item[1].upper().replace(" ", "!! ").replace("Ü", "ü"), made_up.text(draw, 20)][i % 4 if i < 200 else 3]
        rows.append((i, f"{body[0]} {styled}\n{body[1]}", "x"))
        want[i] = {item[0]} if i < 200 and i % 4 < 3 else set()
    rows += [(900, None, "x"), (901, "", "x"), (902, items[3][1], "x"), (902, items[3][1], "x")]
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (79, items[3][1])], "item_id long, text string")
    out = leaks.with_leaks(spark.createDataFrame(rows, "doc_id long, text string, leaks string"), benchmark).collect()
    found = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in out}
    assert len(out) == len(rows) and found[900] == found[901] == set() and found[902] == {3, 79}
    assert all(found[i] - {79} == want[i] for i in range(300) if not want[i] or i % 4 != 1)
    edited = [i for i in range(200) if i % 4 == 1]
    assert sum(found[i] - {79} == want[i] for i in edited) >= 0.95 * len(edited)
    assert leaks.with_leaks(spark.createDataFrame([(1, items[0][1])], "doc_id long, text string"), benchmark.limit(0)).first()["leaks"] == []


@pytest.mark.parametrize("words", [8, 13, 35])
@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
def test_edited_items_are_found_as_often_as_promised(share, words):
    draw = random.Random(words)
    items = [(i, made_up.text(draw, words, ["aa", "bb"][i % 2])) for i in range(60)]
    texts = []
    for _, item in items:
        chars = list(item)
        single = [k for k, c in enumerate(chars) if c.isascii()]  # edits are counted in bytes
        for k in draw.sample(single, int(share * len(item))):
            chars[k] = draw.choice(["", "q", chars[k] + "q"])
        texts.append(f"{made_up.text(draw, 30)} {''.join(chars)} {made_up.text(draw, 30)}")
    rows = pa.RecordBatch.from_pylist([{"row": {"text": t}, "leaks": []} for t in texts])
    search = leaks._search(leaks.prepared(items), 0.2)
    found = [{x["item_id"] for x in r} for out in search([rows]) for r in out.column("leaks").to_pylist()]
    assert sum(i in f for i, f in enumerate(found)) >= 0.95 * len(items)


def test_items_without_spaces_and_short_ones():
    """The passages are made up."""
    draw = random.Random(6)
    signs = lambda n: "".join(chr(draw.randint(0x4E00, 0x5E00)) for _ in range(n))
    items = [(1, signs(40)), (2, signs(5)), (3, "kalo miru"), (4, "lomi"), (5, made_up.text(draw, 30))]
    texts = [signs(90) + items[0][1] + signs(90), signs(30) + items[1][1] + signs(9), "sa Kalo, miru! ten", "kalomi lomiru", "lomi", "ru kalo mirus"]
    rows = pa.RecordBatch.from_pylist([{"row": {"text": t}, "leaks": []} for t in texts])
    search = leaks._search(leaks.prepared(items), 0.2)
    assert [[x["item_id"] for x in r] for out in search([rows]) for r in out.column("leaks").to_pylist()] == [[1], [2], [3], [], [4], []]


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(leaks, "ITEM_CHARS", 300)
    draw = random.Random(9)
    items = [(i, made_up.text(draw, 20)) for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items)), (2, made_up.text(draw, 50))], "doc_id long, text string")
    found = {r["doc_id"]: sorted(x["item_id"] for x in r["leaks"]) for r in leaks.with_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {1: list(range(12)), 2: []}
