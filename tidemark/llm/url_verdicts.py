"""Allows or blocks URLs by rules and, where no rule fits, by path templates.

Each host has a tree of path segments, in which numbers and long runs of letters
and digits count as one wildcard. URLs that a rule decides label the tree. A
branch whose share of blocked URLs does not differ significantly from its
parent's is merged into the parent's wildcard; what remains are the host's
templates. A branch without a labelled URL is compared by those that other hosts
have in the same branch. A template is rejected by the share of blocked URLs in
it, smoothed towards the same branch of all hosts and then towards its own host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
#: Labelled URLs that the share a template is smoothed towards counts for.
SMOOTHING = 5.0
#: Standard errors by which a branch must differ from its parent to stay apart.
DIFFERENCE = 2.0
#: Share of blocked URLs from which a template is rejected.
REJECTED = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the URL's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` and ``blocked_share`` of every input row.

    ``rule`` is null where none fits; the verdict is then the template's. Without
    any labelled URL everything is allowed. A null URL, or one without ``://``,
    has an empty host and path and is judged with all of its kind. Repeated rows
    count as often as they occur; other columns are ignored.
    """
    rules = rules or RULES
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"]).cast("int")

    # one row per host and different path pattern, so that the tree is built from counts
    general = F.regexp_replace("path", r"/[^/]*\d[^/]*|/[^/]{32,}", "/*")
    urls = urls.withColumn("pattern", general)
    counts = stored(urls.groupBy("host", "pattern").agg(
        F.count("rule").alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked")), "url-patterns")
    parts = F.split("pattern", "/")
    branches = counts.select("*", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth")).withColumn(
        "prefix", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    nodes = stored(branches.groupBy("host", "depth", "prefix").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")), "url-branches")
    same = stored(nodes.groupBy("depth", "prefix").agg(  # a join of its own can split a branch that most hosts have
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")), "url-branches-of-all-hosts")
    own = F.col("labelled") > 0
    nodes = nodes.join(same, ["depth", "prefix"]).select(
        "*", F.when(own, F.col("labelled")).otherwise(F.col("all_labelled")).alias("seen"),
        F.when(own, F.col("blocked")).otherwise(F.col("all_blocked")).alias("seen_blocked"))

    everywhere = counts.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("all_share"))
    hosts = counts.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    hosts = hosts.join(F.broadcast(everywhere)).select("host", _smoothed("host_blocked", "host_labelled", "all_share").alias("host_share"))

    parent = nodes.select("host", (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"),
                          F.col("seen").alias("n"), F.col("seen_blocked").alias("b"))
    above = F.array_join(F.slice(F.split("prefix", "/"), 1, F.col("depth") - 1), "/")
    share = F.col("b") / F.col("n")
    error = F.sqrt(share * (1 - share) / F.col("seen"))
    apart = F.when((F.col("seen") > 0) & (F.col("n") > 0),
                   F.abs(F.col("seen_blocked") / F.col("seen") - share) > DIFFERENCE * error)
    templates = (nodes.withColumn("above", above).join(parent, ["host", "depth", "above"], "left")
                 .where((F.col("depth") == 1) | apart)
                 .join(hosts, "host")
                 .withColumn("branch_share", _smoothed("all_blocked", "all_labelled", "host_share"))
                 .select("host", "depth", "prefix", _smoothed("blocked", "labelled", "branch_share").alias("blocked_share")))
    chosen = (branches.select("host", "pattern", "depth", "prefix").join(templates, ["host", "depth", "prefix"])
              .groupBy("host", "pattern").agg(F.max(F.struct("depth", "prefix", "blocked_share")).alias("t"))
              .select("host", "pattern", F.concat("t.prefix", F.lit("/*")).alias("template"), "t.blocked_share"))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    verdict = F.coalesce(F.try_element_at(by_rule, "rule"), F.when(F.col("blocked_share") > REJECTED, "block").otherwise("allow"))
    return urls.join(chosen, ["host", "pattern"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")


def _smoothed(blocked: str, labelled: str, towards: str) -> Column:
    return (F.col(blocked) + SMOOTHING * F.col(towards)) / (F.col(labelled) + SMOOTHING)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(table(spark, root, "pages"))
