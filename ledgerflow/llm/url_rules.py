"""Allow and block rules for URLs, matched by a sort-merge sweep.

A rule names a domain and the beginning of a path.  The domains above a host are looked
up by their labels in reversed order, and below one domain a rule's path beginning is an
interval of sorted paths.  A sorted sweep over the ends of these intervals keeps track of
which rules are open, the innermost of which decides; so a URL is not compared with the
rules one by one.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from ledgerflow.llm.tasks import whole_row

#: URLs of one domain that are swept together; larger domains are split.
SWEPT = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered.

    Empty for null and for texts without ``://``.
    """
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                                  UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and all domains above it, with their labels reversed: com, com.example, ..."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat_ws(".", F.slice(labels, F.lit(1), n)))


def _segments(rules: DataFrame) -> DataFrame:
    """For each domain, from which path on which rule decides: (domain, at, rule, action).

    Rules of a domain nest or lie apart.  A running count of opened less closed rules is
    the depth of the stack; where a rule closes, the last one opened at the depth below
    is open again.
    """
    named = rules.select(
        F.concat("host", "path").alias("rule"), "action", F.col("path").cast("binary").alias("at"),
        F.concat_ws(".", F.reverse(F.split(F.translate("host", UPPER, LOWER), r"\.")))
        .alias("domain"))
    # Of equal rules a blocking one counts.
    named = named.groupBy("domain", "at").agg(F.max(F.struct("action", "rule")).alias("one"))
    opened = named.select("domain", "at", F.col("one.rule").alias("rule"),
                          F.col("one.action").alias("action"), F.lit(1).alias("step"))
    # No text in UTF-8 has a byte FF, so this lies behind every path with that beginning.
    closed = opened.select("domain", F.concat("at", F.lit(b"\xff")).alias("at"),
                           F.lit(None).cast("string").alias("rule"),
                           F.lit(None).cast("string").alias("action"), F.lit(-1).alias("step"))
    sweep = (Window.partitionBy("domain").orderBy("at")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    depths = opened.union(closed).withColumn("depth", F.sum("step").over(sweep))
    level = (Window.partitionBy("domain", "depth").orderBy("at")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.struct("rule", "action")
    top = F.last(F.when(F.col("step") == 1, held), ignorenulls=True).over(level)
    return depths.withColumn("top", F.when(F.col("depth") > 0, top)).select("domain", "at", "top")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
               ) -> DataFrame:
    """Adds host, path, rule and verdict to ``pages``, replacing columns of these names.

    ``rules`` has host, path and action (allow or block).  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; of several the longest rule,
    counted in characters, decides, and of equally long ones the one with the longer host.
    ``default`` is the verdict where none fits; ``rule`` is null there.  Every row is judged,
    null and malformed URLs as ones with empty host and path.  Without rules, or for an
    empty table, the result has the same columns.
    """
    extra = ["host", "path", "rule", "verdict"]
    rows = pages.select(whole_row(pages), url_host(F.col(url)).alias("_host"),
                        url_path(F.col(url)).alias("_path"))
    segments = _segments(rules.where("host IS NOT NULL AND path IS NOT NULL"))
    keys = (rows.select("_host", "_path").distinct()
            .select("_host", "_path", F.explode(_domains(F.col("_host"))).alias("domain")))
    # Only domains that have rules go on; large ones are cut so that no task sweeps them whole.
    known = segments.groupBy("domain").agg(F.count(F.lit(1)).alias("marks"))
    sizes = keys.join(known, "domain").groupBy("domain", "marks").agg(
        F.count(F.lit(1)).alias("urls"))
    parts = sizes.select("domain", F.ceil(F.col("urls") / F.greatest("marks", F.lit(SWEPT)))
                         .cast("int").alias("parts"))
    points = keys.join(parts, "domain").select(
        "domain", F.pmod(F.hash("_host", "_path"), "parts").alias("part"),
        F.col("_path").cast("binary").alias("at"), F.lit(1).alias("order"),
        F.lit(None).cast("struct<rule:string,action:string>").alias("top"), "_host", "_path")
    marks = segments.join(parts, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "at",
        F.lit(0).alias("order"), F.coalesce("top", F.struct(F.lit("").alias("rule"), F.lit("")
                                                            .alias("action"))).alias("top"),
        F.lit(None).cast("string").alias("_host"), F.lit(None).cast("string").alias("_path"))
    sweep = (Window.partitionBy("domain", "part").orderBy("at", "order")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (marks.union(points).withColumn("top", F.last("top", ignorenulls=True).over(sweep))
             .where("order = 1 AND top.rule != ''"))
    best = found.groupBy("_host", "_path").agg(
        F.max(F.struct(F.length("top.rule").alias("n"), F.length("domain").alias("depth"),
                       F.col("top.rule").alias("rule"), F.col("top.action").alias("action")))
        .alias("_best"))
    return rows.join(best, ["_host", "_path"], "left").select(
        *[F.col(f"_row.`{c}`") for c in pages.columns if c not in extra],
        F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit(default)).alias("verdict"))
