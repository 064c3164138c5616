"""Secret scan: credentials by pattern, and weaker parts that count only beside their counterpart.

Three patterns stand for themselves: an assignment to a name such as `password`, an access key
identifier, and a long run of hexadecimal digits. A long random-looking string, a login name and an
endpoint mean nothing alone. An interval join finds such strings that have a login, access key or
endpoint within `reach` characters in the same text, and reports both parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.storage import written

#: Kind: pattern, the group whose length counts, and its least length.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Parts that count only together: a string with both cases and a digit, and what it may belong to.
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}"
PARTNERS = {
    "login": r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
    "endpoint": r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""",
}
KINDS = [*BASE, "random", *PARTNERS]
MASK = "[secret]"
#: Matches whose positions are added up at a time.
BLOCK = 256
SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"


def _spans(text: str, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Start, rank and end (code points, end exclusive) of the leftmost non-overlapping matches whose group is long enough."""
    quoted = "r'" + pattern.replace("'", "\\x27") + "'"
    lengths = [f"transform({x}, x -> length(x))" for x in (f"split({text}, {quoted}, -1)", f"regexp_extract_all({text}, {quoted}, 0)", f"regexp_extract_all({text}, {quoted}, {group})")]
    pieces = f"transform(arrays_zip({', '.join(lengths)}), x -> struct(x['0'] as gap, coalesce(x['1'], 0) as long, coalesce(x['2'], -1) as part))"
    # Positions are added up block by block, so that a text with many matches takes time in proportion to them.
    blocks = f"""transform(sequence(0, (size(p) - 1) div {BLOCK}), i -> aggregate(slice(p, i * {BLOCK} + 1, {BLOCK}),
        struct(0L as at, cast(array() as {SPANS}) as spans),
        (s, x) -> struct(s.at + x.gap + x.long as at, if(x.part >= {least}, array_append(s.spans,
            struct(s.at + x.gap as start, {rank} as rank, s.at + x.gap + x.long as end)), s.spans) as spans)))"""
    starts = """aggregate(b, struct(0L as at, cast(array() as array<bigint>) as starts),
        (s, x) -> struct(s.at + x.at as at, array_append(s.starts, s.at) as starts), s -> s.starts)"""
    moved = f"flatten(zip_with(b, {starts}, (x, at) -> transform(x.spans, y -> struct(y.start + at as start, y.rank as rank, y.end + at as end))))"
    found = f"transform(array({pieces}), p -> transform(array({blocks}), b -> {moved})[0])[0]"  # each part is computed once
    return F.expr(f"if({text} not rlike {quoted}, cast(array() as {SPANS}), {found})")


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """(doc_id, text_key, linked): spans of random strings near a partner, and of those partners."""
    key = ["doc_id", "text_key"]
    part = found.where("size(random) > 0").dropDuplicates(key)  # equal rows have equal links
    secret = part.select(*key, F.explode("random").alias("s")).select(*key, "s", F.explode(F.expr(f"sequence((s.start div {reach}) - 1, (s.end div {reach}) + 1)")).alias("cell"))
    partner = part.select(*key, F.explode(F.concat(F.expr("filter(base, x -> x.rank = 1)"), "partners")).alias("p")).select(*key, "p", F.explode(F.expr(f"sequence(p.start div {reach}, p.end div {reach})")).alias("cell"))
    near = secret.join(partner, [*(secret[k].eqNullSafe(partner[k]) for k in key), secret.cell == partner.cell, F.expr(f"p.start < s.end + {reach} and p.end > s.start - {reach} and (p.end <= s.start or p.start >= s.end)")])
    both = near.select(*(secret[k] for k in key), F.explode(F.array("s", "p")).alias("span"))
    return both.where("span.rank > 2").groupBy(*key).agg(F.collect_set("span").alias("linked"))


def secret_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """(doc_id, text_key, base, spans) for each row of docs (doc_id, text); both lists ascend by start, then kind.

    A span is (start, rank, end) in code points, end exclusive; rank counts in KINDS. `spans` holds
    the base ones and the linked parts. text_key is xxhash64 of the text. A null text counts as empty;
    rows that repeat a doc_id are searched apart. Other columns are ignored.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = [_spans("text", *pattern_of(i)) for i in range(len(BASE))]
    outside = "filter(random, r -> not exists(base, b -> b.start < r.end and r.start < b.end))"
    found = (
        text.select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.sort_array(F.concat(*base)).alias("base"), _spans("text", RANDOM, 3).alias("random"))
        .withColumn("random", F.expr(outside))
        .withColumn("partners", F.when(F.size("random") > 0, F.concat(*(_spans("text", p, 4 + i) for i, p in enumerate(PARTNERS.values())))))
        .drop("text")
    )
    found = written(found, "secrets")
    linked = _linked(found, reach).withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})
    return found.join(linked, found.doc_id.eqNullSafe(linked.of) & (found.text_key == linked.of_key), "left").select(
        "doc_id", "text_key", "base", F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "linked"))).alias("spans")
    )


def pattern_of(rank: int) -> tuple[str, int, int, int]:
    """Pattern, rank, group and least length of a base kind."""
    pattern, group, least = list(BASE.values())[rank]
    return pattern, rank, group, least


def spans_text(spans: str) -> Column:
    """kind:start:end of each span, joined with commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat(element_at(array({names}), x.rank + 1), ':', x.start, ':', x.end)), ',')")


def without_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """docs with every found span replaced by MASK in its text; n_chars, if there, follows. Overlapping spans get one mask."""
    found = secret_spans(docs, reach).where("size(spans) > 0").select("doc_id", "text_key", "spans").distinct()
    masked = F.expr(
        f"""aggregate(spans, struct('' as out, 0L as at), (s, x) -> if(x.end <= s.at, s, struct(
            concat(s.out, substr(row.text, cast(s.at as int) + 1, cast(greatest(x.start - s.at, 0) as int)), if(x.start >= s.at, '{MASK}', '')) as out, x.end as at)),
            s -> concat(s.out, substr(row.text, cast(s.at as int) + 1)))"""
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("text_key"))
    out = docs.select(F.struct("*").alias("row")).join(found, same, "left").withColumn("text", F.when(F.col("spans").isNotNull(), masked).otherwise(F.col("row.text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("spans").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")).alias("n_chars")
    return out.select(*(new.get(c, F.col("row")[c].alias(c)) for c in docs.columns))
