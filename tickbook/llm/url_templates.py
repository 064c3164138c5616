"""URL filter: rules for hosts and paths, and for the rest a tree of path templates judged by labelled examples.

Each host's paths form a tree of segments. Numbers, long or hexadecimal segments are wildcards from the
start. Going down the tree, a literal segment stays only where its share of bad examples differs
significantly from that of all its siblings together; the others merge into a wildcard. Examples of one
section say nothing about unlabelled ones beside it, unless the section around them stands out. A template
is rejected when its smoothed share of bad examples reaches a threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Segments that name one page or session rather than a section, without a file ending.
VARIABLE = r"^([0-9][0-9_-]*|[0-9a-f-]{12,}|.{40,})(\.[A-Za-z0-9]{1,5})?$"
WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of a URL; both empty without `://` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr({0}, instr({0}, '://') + 3)".format("url"))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits columns host and path, or null.

    A rule `host/path` fits the host and its subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, significance: float = 2.0) -> DataFrame:
    """(host, segments, template, labelled, bad) from (host, segments, n, labelled, bad): the tree's leaves, merged level by level.

    labelled and bad count the examples of the whole template. A section without examples merges with its
    siblings only inside a section that was found to differ from its own siblings; elsewhere nothing is
    known about it, and it keeps its path and has none. The tree ends where no examples or no differences are left.
    """
    own = ["host", "segments", "labelled", "bad", "template"]
    tree = paths.withColumn("template", F.expr("cast(array() as array<string>)")).withColumn("apart", F.lit(False))
    done, level = [], 0
    while not done or not tree.isEmpty():
        above = ["host", "template", "apart"]
        tree = tree.withColumn("here", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))  # no segment is empty
        branch = tree.groupBy(*above, "here").agg(F.sum("labelled").alias("k"), F.sum("bad").alias("b"), F.sum("n").alias("pages"))
        trunk = branch.groupBy(*above).agg(F.sum("k").alias("all_k"), F.sum("b").alias("all_b"), F.sum("pages").alias("all_pages"))
        share = (F.col("all_b") + 0.5) / (F.col("all_k") + 1)
        differs = (F.col("here") != "") & (F.abs(F.col("b") - F.col("k") * share) > significance * F.sqrt(F.col("k") * share * (1 - share)))
        alike = (F.col("apart") | (F.col("all_k") == F.col("all_pages"))) & F.col("all_b").isin(0, F.col("all_k"))
        fate = (
            F.when((F.col("all_k") == 0) | (~F.col("apart") & (F.col("k") == 0)), "unknown").when(alike, "alike").when(F.col("here") == "", "ends")
            .when(differs, "differs").when(~F.col("apart") & (F.col("k") == F.col("all_k")), "only").otherwise("merges")
        )
        judged = branch.join(trunk, above).select(*above, "here", fate.alias("fate"))
        rest = F.slice("segments", F.lit(level + 1), F.size("segments"))
        template = (
            F.when(F.col("fate") == "unknown", F.concat("template", rest)).when(F.col("fate") == "alike", F.concat("template", F.transform(rest, lambda _: F.lit(WILDCARD))))
            .when(F.col("fate") == "ends", F.col("template")).otherwise(F.array_append("template", F.when(F.col("fate") == "merges", WILDCARD).otherwise(F.col("here"))))
        )
        tree = tree.join(judged, [*above, "here"]).withColumn("template", template).withColumn("apart", F.col("apart") | (F.col("fate") == "differs")).drop("here")
        tree = written(tree, "templates")
        ended = F.col("fate").isin("unknown", "alike", "ends")
        done.append(tree.where(ended).select(*own, "apart", (F.col("fate") == "unknown").alias("unknown")))
        tree, level = tree.where(~ended).drop("fate"), level + 1
    leaves, key = reduce(DataFrame.union, done), ["host", "template", "apart", "unknown"]
    total = leaves.groupBy(*key).agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    return leaves.join(total, key).select("host", "segments", "template", F.col("all_labelled").alias("labelled"), F.col("all_bad").alias("bad"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5, strength: float = 2.0, prior: float = 0.1) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for each row of pages (page_id, url).

    URLs that a rule decides are the labelled examples: blocked ones are bad. Every other URL is blocked
    if (bad + strength * prior) / (labelled + strength) of its template reaches `threshold`; without
    examples it is allowed. A null or malformed URL has an empty host and path and is judged by the
    template of such URLs. Repeated rows count as often as they occur. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(rules))
    parts = F.filter(F.split("path", "/", -1), lambda x: x != "")
    urls = urls.withColumn("segments", F.transform(parts, lambda x: F.when(x.rlike(VARIABLE), WILDCARD).otherwise(x)))
    paths = urls.groupBy("host", "segments").agg(F.count("*").alias("n"), F.count("found").alias("labelled"), F.count_if(F.col("found.verdict") == "block").alias("bad"))
    tree = path_templates(paths)
    purity = (F.coalesce("bad", F.lit(0)) + strength * prior) / (F.coalesce("labelled", F.lit(0)) + strength)
    out = urls.join(tree, ["host", "segments"], "left").withColumn("purity", purity)
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= threshold, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), F.concat("host", F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
