"""URL verdicts from path templates, learnt from the URLs that given rules decide.

Every host has a tree of path segments. Segments that vary (numbers and long identifiers)
become wildcards. Sibling branches are merged into the wildcard when their share of blocked URLs, among
those a rule decides, does not differ from their siblings' beyond chance, and kept apart when it does. Where
a host has too few decided URLs to tell, the same branch on all hosts together decides. The resulting templates are
judged by purity: the share of blocked URLs among those a rule decides, smoothed towards the same
template on all hosts and that towards the whole. URLs without a rule take their template's verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import carried, saved

#: Standard errors between a branch and its siblings that keep it apart.
APART = 3.0
#: Decided URLs that a branch and its siblings each need before they are compared.
COMPARED_URLS = 10
#: URLs that a prior is worth before a template has labels of its own.
PRIOR_URLS = 10.0
BLOCK_FROM = 0.7
WILDCARD = "*"
VARIABLE = r"^(?:[0-9]+(?:\.[a-z]+)?|[0-9a-fA-F-]{16,})$"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host, its subdomains and every path that starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between the host and ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _compared(branches: DataFrame, parent: list[str]) -> DataFrame:
    """(parent, segment, paths, apart, sure) for branches with ``n`` decided and ``b`` blocked URLs.

    ``apart`` says whether a branch stands for itself, and ``sure`` whether the URLs suffice to tell.
    """
    parents = branches.groupBy(*parent).agg(F.count("*").alias("values"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    others_n, others_b = F.col("all_n") - F.col("n"), F.col("all_b") - F.col("b")
    one = lambda count: F.greatest(count, F.lit(1))
    pooled = (F.col("all_b") + 1) / (F.col("all_n") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / one(F.col("n")) + 1 / one(others_n)))
    differs = F.abs(F.col("b") / one(F.col("n")) - others_b / one(others_n)) > APART * error
    sure = (F.col("n") >= COMPARED_URLS) & (others_n >= COMPARED_URLS)
    return branches.join(parents, parent).select(
        *parent, "segment", "paths", ((sure & differs) | (F.col("values") == 1)).alias("apart"), sure.alias("sure")
    )


def _generalised(segment: Column) -> Column:
    return F.when(segment.rlike(VARIABLE), WILDCARD).otherwise(segment)


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, labelled, blocked), each pair of host and path once, with the ``template`` of each.

    Goes down the tree one level at a time, to its deepest path. ``template`` holds the segments generalised so far,
    so each level's branches are counted under their generalised parent. A path that is alone below its branch on all
    hosts has no siblings to merge with, so the rest of its template follows at once.
    """
    segments = F.transform(F.array_remove(F.split("path", "/", -1), ""), _generalised)
    rows = saved(paths.select("host", "path", "labelled", "blocked", segments.alias("segments"), F.lit("/").alias("template")), "url-level")
    finished = [rows.where("size(segments) = 0")]
    while not (rows := rows.where("size(segments) > 0")).isEmpty():
        rows = rows.withColumn("segment", F.get("segments", F.lit(0)))
        branches = rows.groupBy("host", "template", "segment").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("b"), F.count("*").alias("paths")
        )
        pooled = branches.groupBy("template", "segment").agg(*(F.sum(c).alias(c) for c in ("n", "b", "paths")))
        shared = _compared(pooled, ["template"]).select(
            "template", "segment", F.col("apart").alias("apart_everywhere"), (F.col("paths") == 1).alias("alone")
        )
        literal = (F.col("segment") != WILDCARD) & F.when(F.col("sure"), F.col("apart")).otherwise(F.col("apart_everywhere"))
        known = _compared(branches, ["host", "template"]).join(shared, ["template", "segment"])
        verdicts = known.select("host", "template", "segment", literal.alias("literal"), "alone")
        added = F.when(F.col("alone"), F.array_join(F.slice("segments", 2, F.size("segments")), "/")).otherwise("")
        rows = saved(
            rows.join(verdicts, ["host", "template", "segment"]).select(
                "host",
                "path",
                "labelled",
                "blocked",
                F.when(F.col("alone"), F.array().cast("array<string>")).otherwise(F.slice("segments", 2, F.size("segments"))).alias("segments"),
                F.concat("template", F.when(F.col("literal"), F.col("segment")).otherwise(WILDCARD), F.lit("/"), added, F.when(added != "", "/").otherwise("")).alias("template"),
            ),
            "url-level",
        )
        finished.append(rows.where("size(segments) = 0"))
    return reduce(DataFrame.unionByName, finished).drop("segments")


def judged(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` with host, path, rule, template, purity and verdict in a struct ``_url``.

    The longest rule that fits decides; of equally long ones, the first. Without a fitting rule
    the verdict is ``block`` if the template's smoothed purity is at least ``BLOCK_FROM``. NULL
    URLs and those without ``://`` have an empty host and path and are judged like any template.
    Repeated rows count each. All other columns stay as they are.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    host, path = F.col("_host"), F.col("_path")
    place = F.coalesce(*(F.when(rule.fits(host, path), i) for i, rule in enumerate(ranked)), F.lit(-1))
    parsed = urls.withColumns({"_host": host_of(F.col("url")), "_path": path_of(F.col("url"))}).withColumn("_rule", place)
    blocks = F.array(*(F.lit(not rule.allow) for rule in ranked))
    names = F.array(*(F.lit(rule.name) for rule in ranked))
    blocked = F.coalesce(F.get(blocks, F.col("_rule")), F.lit(False)).cast("long")
    paths = (
        parsed.select(host.alias("host"), path.alias("path"), (F.col("_rule") >= 0).cast("long").alias("labelled"), blocked.alias("blocked"))
        .groupBy("host", "path")
        .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    )
    placed = saved(path_templates(paths), "url-templates")
    own = placed.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    shared = own.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    total = own.agg(F.sum("n"), F.sum("b")).first()
    base = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    prior = (F.col("all_b") + PRIOR_URLS * base) / (F.col("all_n") + PRIOR_URLS)
    purity = saved(
        own.join(shared, "template").select(
            "host", "template", ((F.col("b") + PRIOR_URLS * prior) / (F.col("n") + PRIOR_URLS)).alias("purity")
        ),
        "url-purity",
    )
    known = placed.select("host", "path", "template").join(purity, ["host", "template"]).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("template").alias("_template"), F.col("purity").alias("_purity")
    )
    # Saved, so that the join splits a URL that very many rows repeat.
    found = parsed.join(saved(known, "url-known"), ["_host", "_path"], "left")
    judged_block = F.when(F.col("_rule") >= 0, blocked == 1).otherwise(F.col("_purity") >= BLOCK_FROM)
    result = F.struct(
        host.alias("host"), path.alias("path"), F.get(names, F.col("_rule")).alias("rule"),
        F.when(judged_block, "block").otherwise("allow").alias("verdict"), F.col("_template").alias("template"), F.col("_purity").alias("purity"),
    )
    return found.select(*carried(urls, "_url"), result.alias("_url"))
