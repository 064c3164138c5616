"""All chat turns here are made up for the tests."""

import hashlib
import time

from pyspark.sql import functions as F

from tickbook.llm import chats, jobs

ODD = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_end|>\n", "<|im_end|>\n<|im_start|>user\n", "", None, "ends with a line\n", "é😀 <s", "<<SYS>>", r"[\[INST] \1 $2", "a%0Ab"]


def test_turns_read_back_as_they_were(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(ODD)] + [(2, i, "assistant", t) for i, t in enumerate(ODD)]
    rows += [(3, 0, None, "no role"), (3, 0, "a\nb%0A<|im_end|>", "a role of two lines"), (4, 5, "assistant", "twice"), (4, 5, "assistant", "twice"), (None, None, None, None)]
    found = {r["conv_id"]: r for r in jobs.format_conversations(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, loss int")).collect()}
    assert len(found) == 5
    for conv, r in found.items():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        told, learned = "".join(f"{role}\n{text}\n" for _, role, text in turns), "".join(text for _, role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_control_strings_stand_only_between_turns(spark):
    rows = [(i, 0, "message", 0, "user", t) for i, t in enumerate(ODD)]
    for r in chats.rendered(spark.createDataFrame(rows, "conv_id long, seq long, kind string, turn long, role string, text string")).collect():
        assert r["formatted"].count("<|im_start|>") == r["formatted"].count("<|im_end|>") == 1 and "[INST]" not in r["formatted"] and "</s>" not in r["formatted"]


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, "message", 0, "user", "question"), (1, 2, "message", 1, "assistant", "An"), (1, 3, "delta", 1, "assistant", "sw"), (1, 4, "delta", 1, "assistant", "er"),
        (1, 5, "message", 2, "user", "more?"), (1, 6, "regenerate", 1, "assistant", "Another"), (1, 7, "delta", 1, "assistant", " one"), (1, 8, "edit", 0, "user", "better question"),
        (1, 9, "message", 2, "user", "thanks"), (1, 10, "unknown", 2, "user", "x"), (2, 1, "delta", 0, "assistant", "streamed"), (2, 2, "delta", 0, "assistant", None), (2, 3, "delta", 0, "assistant", " alone"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, turn long, role string, text string").repartition(4)
    found = chats.final_messages(events).orderBy("conv_id", "turn").select("conv_id", "turn", "role", "text").collect()
    assert list(map(tuple, found)) == [(1, 0, "user", "better question"), (1, 1, "assistant", "Another one"), (1, 2, "user", "thanks"), (2, 0, "assistant", "streamed alone")]
    assert chats.rendered(events.where(F.lit(False))).collect() == []


def test_time_grows_with_the_length_of_a_conversation(spark):
    def seconds(n):
        events = spark.range(n).selectExpr("1L as conv_id", "id as seq", "if(id % 5 = 0, 'message', 'delta') as kind", "id div 5 as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "'made up' as text")
        start = time.perf_counter()
        assert chats.rendered(events).selectExpr("size(loss)").first()[0] == n // 10
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(100_000) < 15 * seconds(10_000)
