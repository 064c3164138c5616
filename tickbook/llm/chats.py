"""Chat formatting: conversations rebuilt from event logs, then rendered with a loss mask.

A log holds messages, streamed pieces (`delta`), edits and regenerations. What a later edit of the
same turn, or a later regeneration of it or an earlier turn, replaces is dropped; the pieces that are
left, in order, are the final message. Rendering marks turns with control strings. Where a text holds
such a string itself, a backslash after its first character keeps it apart; `parsed` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: A control string of this or other common templates, with any backslashes after its first character.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>|\|endoftext\|>)"
KINDS = ("message", "delta", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """text with one more backslash in every control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of escaped."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, part, seq, role, text) from a log (conv_id, seq, kind, turn, role, text): the messages that remain.

    `message` and `delta` add text to a turn (a turn number may hold several messages), `edit`
    replaces what the turn holds so far, `regenerate` also drops all later turns. Null text counts as
    empty. Events with equal seq go by kind, role and text. Other kinds are ignored.
    """
    order = ["seq", "kind", "role", "text"]
    # What comes later is looked at from the end, so that each row adds one to what is known already.
    back, before = [F.desc(c) for c in order], (Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy(*back).rowsBetween(*before)
    later_in_turn = Window.partitionBy("conv_id", "turn").orderBy(*back).rowsBetween(*before)
    same = Window.partitionBy("conv_id", "turn").orderBy(*order)
    log = events.select("conv_id", "seq", "kind", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).where(F.col("kind").isin(*KINDS))
    log = log.withColumn("rewound", F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)).where("rewound is null or turn < rewound")
    log = log.withColumn("edited", F.max(F.when(F.col("kind") == "edit", True)).over(later_in_turn)).where("edited is null")
    part = F.count_if(F.col("kind") != "delta").over(same.rowsBetween(Window.unboundedPreceding, 0))
    pieces = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*order))), lambda x: x["text"]), "")
    return log.withColumn("part", part).groupBy("conv_id", "turn", "part").agg(F.min("seq").alias("seq"), F.min_by("role", F.struct(*order)).alias("role"), pieces.alias("text"))


def rendered(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss) per conversation of a log; `loss` has (start, length) of the texts of role `learn`.

    Positions count code points of `formatted`. A conversation of which nothing remains gives no row.
    Roles may hold anything; a null role reads back as empty.
    """
    role = F.regexp_replace(F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "%", "%25"), "\n", "%0A")
    turns = final_messages(events).select("conv_id", "turn", "seq", "part", role.alias("role"), escaped(F.col("text")).alias("text"))
    head = F.length("role") + len(OPEN) + 1
    order = ["turn", "seq", "part", "role", "text"]
    sofar = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(head + F.length("text") + len(CLOSE)).over(sofar), F.lit(0)) + head
    turns = turns.withColumn("start", begin.cast("long")).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*order, "start"))).alias("turns"))
    loss = F.transform(F.filter("turns", lambda x: x["role"] == learn), lambda x: F.struct(x["start"].alias("start"), F.length(x["text"]).cast("long").alias("length")))
    formatted = F.array_join(F.transform("turns", lambda x: F.concat(F.lit(OPEN), x["role"], F.lit("\n"), x["text"], F.lit(CLOSE))), "")
    return turns.select("conv_id", formatted.alias("formatted"), loss.alias("loss"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    turns = F.slice(F.split(formatted, F.lit(r"<\|im_start\|>"), -1), 2, 1 << 30)
    role = lambda x: F.regexp_replace(F.regexp_replace(F.substring_index(x, "\n", 1), "%0A", "\n"), "%25", "%")
    text = lambda x: F.substring(x, F.instr(x, "\n") + 1, F.length(x) - F.instr(x, "\n") - len(CLOSE))
    return F.transform(turns, lambda x: F.struct(unescaped(role(x)).alias("role"), unescaped(text(x)).alias("text")))


def learned_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, unescaped piece by piece, in order."""
    return F.array_join(F.transform(loss, lambda x: unescaped(F.substring(F.col(formatted), (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")
