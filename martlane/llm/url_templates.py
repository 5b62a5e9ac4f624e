"""URL verdicts from rules and a tree of path templates.

Fixed rules decide the urls they fit. For all others, each host's paths form a
tree of templates: a segment that does not recur in its node becomes a
wildcard, and branches whose labelled urls are blocked about as often as the
host's as a whole are merged. A branch is rejected by its purity, the share of
blocked urls among the labelled ones, smoothed towards the purity of the same
template on all hosts, and that towards the templates above it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged

# A segment recurs if this many of its node's urls have it. Two are enough where
# the node's segments have as many on average, or where two are this share of it.
RECURRING = 5
NAMED_SHARE = 0.05
# Standard errors by which a branch may differ from its host and be merged.
SIMILAR = 2.0
# Labelled urls that the wider purity counts for.
SMOOTHING = 5.0
BLOCK_PURITY = 0.5

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def _decision(rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits ``host`` and ``path``."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = (F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])
        found.append(F.when(fits & F.col("path").startswith(rule[2]), F.lit(value(rule))))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template``, the branch of each distinct url, level by level. ``copies``
    says how many rows have the url. Once each node has a single url, the levels
    below need no comparison: its segments recur if the url does."""
    urls = urls.withColumn("segments", F.split(F.ltrim("path", F.lit("/")), "/")).withColumn("template", F.lit(""))
    ended, level = [], 0
    while True:
        urls = staged(urls, "urls")
        ended.append(urls.where(F.size("segments") <= level))
        urls = urls.where(F.size("segments") > level).withColumn("segment", F.get("segments", F.lit(level)))
        segments = staged(urls.groupBy("host", "template", "segment").agg(
            F.sum("copies").alias("count"), F.count("*").alias("different")), "segments")
        # A join and not a window, as one node can have any number of segments.
        nodes = segments.groupBy("host", "template").agg(F.sum("count").alias("urls"), F.count("*").alias("values"),
                                                           F.sum("different").alias("different"))
        if nodes.where("different > 1").isEmpty():
            break
        recurs = (F.col("count") >= F.least(F.lit(RECURRING), NAMED_SHARE * F.col("urls"))) | (
            F.col("urls") >= RECURRING * F.col("values"))
        named = (segments.where("count > 1").join(nodes, ["host", "template"]).where(recurs)
                 .select("host", "template", "segment", F.col("segment").alias("name")))
        urls = (urls.join(named, ["host", "template", "segment"], "left")
                .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
                .drop("name", "segment"))
        level += 1
    below = F.slice("segments", level + 1, F.size("segments"))
    names = F.transform(below, lambda name: F.concat(F.lit("/"), F.when(F.col("copies") > 1, name).otherwise("*")))
    ended.append(urls.withColumn("template", F.concat("template", F.array_join(names, ""))).drop("segment"))
    return reduce(DataFrame.unionByName, ended).drop("segments")


def _wider_purity(counts: DataFrame, base: float) -> DataFrame:
    """Purity of each template on all hosts. From the root down, each level is
    smoothed towards the one above it, so a rare template takes after its section."""
    parts = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("level"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    levels = (counts.groupBy("template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
              .select("template", "labelled", "blocked", F.explode(above).alias("l")).select("*", "l.*").drop("l"))
    sums = levels.groupBy("above").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    path = F.sort_array(F.collect_list(F.struct("level", "labelled", "blocked")))
    return levels.select("template", "level", "above").join(sums, "above").groupBy("template").agg(path.alias("path")).select(
        "template", F.aggregate("path", F.lit(float(base)), lambda purity, level: (
            level["blocked"] + SMOOTHING * purity) / (level["labelled"] + SMOOTHING)).alias("wider"))


def _branch_purity(urls: DataFrame) -> DataFrame:
    """Smoothed purity of every host's templates, similar branches merged."""
    counts = urls.groupBy("host", "template").agg(
        F.coalesce(F.sum(F.when(F.col("blocked").isNotNull(), F.col("copies"))), F.lit(0)).alias("labelled"),
        F.coalesce(F.sum(F.col("blocked") * F.col("copies")), F.lit(0)).alias("blocked"))
    total = counts.agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")).first()
    wider = _wider_purity(counts, ((total.blocked or 0) + 1) / ((total.labelled or 0) + 2))
    host = Window.partitionBy("host")
    rate = (F.sum("blocked").over(host) + 1) / (F.sum("labelled").over(host) + 2)
    distance = F.abs(F.col("blocked") - F.col("labelled") * F.col("rate"))
    merged = Window.partitionBy("host", "similar")
    pooled = [F.when(F.col("similar"), F.sum(c).over(merged)).otherwise(F.col(c)) for c in ("blocked", "labelled")]
    return (counts.withColumn("rate", rate)
            .withColumn("similar", distance <= SIMILAR * F.sqrt(F.col("labelled") * F.col("rate") * (1 - F.col("rate"))))
            .withColumns({"pooled_blocked": pooled[0], "pooled_labelled": pooled[1]})
            .join(wider, "template")
            .select("host", "template", ((F.col("pooled_blocked") + SMOOTHING * F.col("wider"))
                                         / (F.col("pooled_labelled") + SMOOTHING)).alias("purity")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` are (allow or block, host, path): a rule fits its host and all
    subdomains where the url's path starts with the rule's, and the longest
    fitting rule wins. Its urls are also the labelled examples for the tree.
    Columns: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``template``, ``purity`` and ``verdict``. Urls that are null or lack
    ``://`` share the empty host. Repeated rows are judged alike, an empty
    table gives no rows, and further columns of ``pages`` are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = staged(urls.withColumns({"rule": _decision(rules, lambda r: r[1] + r[2]),
                                    "fixed": _decision(rules, lambda r: r[0])}), "pages")
    different = urls.groupBy("host", "path").agg(
        F.count("*").alias("copies"), F.first(F.col("fixed") == "block").cast("int").alias("blocked"))
    different = staged(_with_templates(different), "templates")
    judged = different.join(_branch_purity(different), ["host", "template"]).select("host", "path", "template", "purity")
    learnt = F.when(F.col("purity") >= BLOCK_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("fixed", learnt).alias("verdict"), "template", "purity")
