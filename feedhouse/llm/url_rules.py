"""Allow and block rules for URLs, matched by a sorted sweep over host names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.steps import numbered

#: Ends a label in a host key, and closes a rule's range: both sort before any character of a host name.
LABEL_END, RANGE_END = "\x01", "\x02"
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels from last to first, each closed, so that subdomains sort right behind their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Two events for each host that has rules: where its subdomains begin and end.

    Each event carries the stack of rules that hold from there on: those of
    the host and of every domain above it, or above it only.
    """
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct("rule", "host", "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    holders = hosts.select("host", F.explode(above).alias("holder"))
    stacks = (holders.join(hosts.select(F.col("host").alias("holder"), "own"), "holder")
              .groupBy("host").agg(
                  F.flatten(F.collect_list("own")).alias("inside"),
                  F.flatten(F.collect_list(F.when(F.col("holder") != F.col("host"), F.col("own")))).alias("outside")))
    key = host_key(F.col("host"))
    end = F.concat(F.array_join(F.reverse(labels), LABEL_END), F.lit(RANGE_END))
    return stacks.select(F.explode(F.array(F.struct(key.alias("key"), F.col("inside").alias("stack")),
                                           F.struct(end.alias("key"), F.col("outside").alias("stack")))).alias("e")
                         ).select("e.key", "e.stack")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Give every row of ``pages`` (``page_id``, ``url``) its rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the URL's path starts with the rule's path; the
    longest rule wins.  Reversed host names turn "all subdomains" into one
    range of keys, and ranges only nest.  URLs and range boundaries are sorted
    together; a row's rules are the stack of the last boundary before it.  The
    sort deals rows by range, so one busy host is split over many tasks, and
    one small row per range hands the stack on to the next.

    A null URL, or one without ``://``, has an empty host and path and gets
    the default verdict, as does a URL without a fitting rule.  Null or
    repeated page ids are kept as they are.
    """
    named = rules.select("host", "path", "verdict", F.concat("host", "path").alias("rule"))
    boundaries = _boundaries(named)
    empty = F.lit(None).cast(boundaries.schema["stack"].dataType)
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = urls.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"), "page_id", "host", "path",
                       empty.alias("stack"))
    events = boundaries.select("key", F.lit(0).alias("is_url"), F.lit(None).cast("long").alias("page_id"),
                               F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
                               "stack")
    swept = numbered(rows.unionByName(events), "key", "is_url", "path", "page_id", name="place")
    # Blocks of places, all alike in size, are swept side by side.
    swept = swept.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    last = swept.filter("is_url = 0").groupBy("block").agg(F.max_by("stack", "place").alias("stack"))
    blocks = swept.groupBy("block").agg(F.count("*").alias("n")).join(last, "block", "left")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("block", F.last("stack", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    active = (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).filter("is_url = 1")
              .join(carried, "block", "left")
              .withColumn("stack", F.coalesce("stack", "carried")))
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])
                    & ((F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"]))))
    best = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"),
                                                            r["verdict"].alias("verdict"))))
    return (active.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


#: Rows that one window task sweeps at a time.
BLOCK_ROWS = 65536
