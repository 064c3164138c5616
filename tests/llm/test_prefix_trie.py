"""The chats are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tickbook.llm import prefix_trie


def by_hand(rows):
    """Rebuilt conversations and their trie, node by node."""
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}
    rebuilt = {}
    for c, turns in chats.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(chats.get(c - c % 20, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below)
        ends = ",".join(str(c) for c in own if rebuilt[c] == node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("least", [1, 3, 4096])
def test_trie_equals_the_one_built_by_hand(spark, monkeypatch, least):
    monkeypatch.setattr(prefix_trie, "LEAST", least)
    monkeypatch.setattr(prefix_trie, "QUEUED", 3)
    draw = random.Random(least)
    rows = []
    for conv in [*range(45), 83, 97, 1000]:
        alike = draw.random() < 0.3
        for turn in range(draw.choice([1, 1, 2, 3, 5, 9])):
            rows.append((conv, turn if draw.random() < 0.95 else None, ["user", "assistant"][turn % 2], None if draw.random() < 0.05 else "a b c" if alike else draw.choice(["", "yes", "no no"])))
    rows += [rows[3], rows[3], (None, 0, "user", "x"), (7, 0, None, "once more"), (60, 0, "user", "first")] + [(60, i, "user", "and on") for i in range(1, 30)]
    chats = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, key string").repartition(4)
    found = prefix_trie.trie(prefix_trie.with_shared_openings(prefix_trie.numbered_turns(chats)))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    out = [tuple(r) for r in found.select(*names).collect()]
    assert len(out) == len(set(out)) and set(out) == by_hand(rows)


def test_no_conversations_make_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.trie(prefix_trie.with_shared_openings(prefix_trie.numbered_turns(none))).collect() == []
