"""URL filters: fixed host and path rules, then path templates learnt in a tree.

A template is a path whose variable segments (numbers, long or mixed names) are ``*``.
The tree holds every template and all its beginnings, for its own host, for each parent
domain and for all hosts.  A URL is judged by its template or, if that has no labels
anywhere, by its longest labelled beginning.  The share of blocked labels starts from a
prior, and each narrower domain whose own share differs measurably moves it; the others
are merged with what is above them.  A beginning speaks for an unknown branch only through
several other branches: each counts once, however many pages it has.  So does every host
above a single one.  A URL is blocked when its smoothed share is above a half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The expected share of blocked URLs where nothing is known.
PRIOR = 0.25
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def template_steps(path: Column) -> Column:
    """Segments of a path, variable ones as ``*``; one ``*`` for an empty path."""
    varied = r"^(.*[0-9].*|.{25,}|)$"
    steps = F.transform(F.slice(F.split(path, "/"), 2, F.length(path) + 1), lambda s: F.when(s.rlike(varied), "*").otherwise(s))
    return F.when(F.size(steps) == 0, F.array(F.lit("*"))).otherwise(steps)


def beginnings(steps: Column) -> Column:
    """A hash for each beginning of a template, the shortest first."""
    last = F.lit(0).cast("long")
    return F.aggregate(steps, F.array(last), lambda done, step: F.concat(done, F.array(F.xxhash64(F.element_at(done, -1), step))),
                       lambda done: F.slice(done, 2, F.size(done)))


def domains(host: Column) -> Column:
    """All hosts (an empty name), then each parent domain of a host, then the host itself."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))


def judge_urls(pages: DataFrame, rules=RULES, smoothing: float = 4.0) -> DataFrame:
    """page_id, host, path, rule and verdict of every URL, with its template and block_share.

    ``pages`` needs page_id and url.  URLs that a rule decides are the labelled rows from
    which templates learn.  Null URLs have an empty host and path and are judged like
    any other; repeated rows and other columns change nothing, and an empty table gives no
    rows.  Pages are counted per host and template before anything else, so a host with a
    third of all pages costs a few rows.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "decided": verdict, "steps": template_steps(F.col("path"))})
    leaves = judged.groupBy("host", "steps").agg(F.count("decided").alias("labelled"), F.count_if(F.col("decided") == "block").alias("blocked"))

    # A whole template counts its own labels, a beginning counts the branches that go on from it.
    goes_on = F.get("steps", F.col("length") + 1).alias("branch")
    starts = leaves.select("*", F.posexplode(beginnings(F.col("steps"))).alias("length", "start")).select("*", goes_on)
    own = (starts.where("labelled > 0").groupBy("host", "start", "branch")
           .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    raw = (F.col("domain") == F.col("host")) & F.col("branch").isNull()
    branches = (own.select("*", F.explode(F.array_distinct(domains(F.col("host")))).alias("domain"))
                .groupBy("domain", "start", "branch").agg(
                    F.sum(F.when(raw, F.col("labelled")).otherwise(1)).cast("double").alias("labels"),
                    F.sum(F.when(raw, F.col("blocked")).otherwise(F.col("blocked") / F.col("labelled"))).cast("double").alias("blocks")))
    whole = F.col("branch").isNull().alias("whole")
    nodes = branches.groupBy("domain", "start", whole).agg(
        F.sum(F.when(F.col("branch").isNull(), F.col("labels")).otherwise(1)).alias("labels"),
        F.sum(F.when(F.col("branch").isNull(), F.col("blocks")).otherwise(F.col("blocks") / F.col("labels"))).alias("blocks"))

    asked = starts.select("host", "steps", "length", "start", whole, F.posexplode(F.array_distinct(domains(F.col("host")))).alias("level", "domain"))
    evidence = F.array_sort(F.collect_list(F.struct("level", "domain", "labels", "blocks")))
    found = (asked.join(nodes, ["domain", "start", "whole"]).groupBy("host", "steps", "length").agg(evidence.alias("seen"))
             .groupBy("host", "steps").agg(F.max_by("seen", "length").alias("seen"), F.max("length").alias("length")))

    def narrowed(known: Column, node: Column) -> Column:
        """The share moved by a narrower domain, if that differs by two standard errors from the share above."""
        above, labels = known["share"], node["labels"]
        error = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / labels)
        moved = F.struct(((node["blocks"] + smoothing * above) / (labels + smoothing)).alias("share"), node["domain"].alias("domain"))
        return F.when(F.abs(node["blocks"] / labels - above) > 2 * error, moved).otherwise(known)

    start = F.struct(F.lit(PRIOR).cast("double").alias("share"), F.lit("").alias("domain"))
    scored = found.withColumn("known", F.aggregate("seen", start, narrowed))
    written = F.concat_ws("/", F.when(F.col("known.domain") == "", "*").when(F.col("known.domain") == F.col("host"), F.col("host"))
                          .otherwise(F.concat(F.lit("*."), F.col("known.domain"))),
                          F.slice("steps", F.lit(1), F.col("length") + 1),
                          F.when(F.col("length") + 1 < F.size("steps"), F.lit("*")))
    scored = scored.select("host", "steps", written.alias("template"), F.col("known.share").alias("share"))
    share = F.coalesce("share", F.lit(PRIOR))
    return judged.join(scored, ["host", "steps"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("decided", F.when(share > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("template", F.lit("*/*")).alias("template"), share.alias("block_share"))
