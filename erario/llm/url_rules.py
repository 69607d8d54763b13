"""Allow and block rules for URLs, by host and path.

A rule such as `example.net/en/` covers its host and all subdomains where the path
begins with the rule's path. The longest rule that covers a URL decides.

Hosts are written backwards, label by label (`net.example.blog.`), so a rule's host
and its subdomains form an interval of keys. Rules and distinct hosts are sorted
together, over ranges that are swept independently. The sweep keeps a stack with one
level for each number of labels: a rule's host replaces what its level held, and a
level is active while the current key begins with it. What is on the stack where a
range begins is passed on from the ranges before it. Pages then take over the rules
of their host. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """From behind the first `://` to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to `?`, `#` or the end; else empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """`key, rules` for every distinct host key that lies inside a rule's host.

    `hosts` has the column `key`. The path rules of one host travel as one array.
    """
    host = F.regexp_extract("rule", r"^[^/]*", 0)
    own = rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).select(
        host_key(F.translate(host, UPPER, LOWER)).alias("key"),
        F.struct(
            F.length("rule").alias("length"), "verdict", "rule",
            F.substr("rule", F.length(host) + 1).alias("path"),
        ).alias("entry"),
    )
    starts = own.groupBy("key").agg(F.array_sort(F.collect_set("entry")).alias("rules"))
    starts = starts.withColumn("level", F.size(F.split("key", r"\.", -1)) - 1)
    levels = sorted(r["level"] for r in starts.select("level").distinct().collect())
    if not levels:
        return starts.select("key", "rules")

    kind = dict(starts.dtypes)["rules"]
    points = starts.unionByName(
        hosts.distinct().select("key", F.lit(None).cast(kind).alias("rules"), F.lit(None).cast("int").alias("level"))
    )
    ranges = materialise(
        points.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-hosts"
    )

    def held(level: int) -> Column:
        return F.when(F.col("level") == level, F.struct("key", "rules"))

    names = [f"level_{n}" for n in levels]
    last = ranges.groupBy("range").agg(*(F.max(held(n)).alias(name) for n, name in zip(levels, names)))
    # One row for each range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = last.select("range", *(F.last(n, True).over(before).alias(f"{n}_before") for n in names))

    sweep = Window.partitionBy("range").orderBy("key", F.col("rules").isNull())
    sweep = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = ranges.select(
        "range", "key", F.col("rules").isNull().alias("is_host"),
        *(F.last(held(n), True).over(sweep).alias(name) for n, name in zip(levels, names)),
    ).where("is_host").join(passed_on, "range")
    levels_held = F.array(*(F.coalesce(n, f"{n}_before") for n in names))
    active = F.filter(levels_held, lambda s: s.isNotNull() & F.startswith(F.col("key"), s["key"]))
    return stack.select("key", F.flatten(F.transform(active, lambda s: s["rules"])).alias("rules")).where(
        F.size("rules") > 0
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """One row per page: `page_id, host, path, rule, verdict`.

    `rules` has the columns `rule` (host and path, as in `example.net/en/`) and
    `verdict`. `rule` is the longest one that covers the URL, and its verdict counts;
    of equal rules with different verdicts "block" wins. Other URLs get `default` and a
    NULL rule. A NULL URL, or one without `://`, has empty host and path. Repeated rows
    stay repeated; other columns are ignored.
    """
    urls = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("key", host_key(F.col("host")))
    covered = rules_by_host(urls.select("key"), rules).toDF("host_key", "rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return (
        urls.join(covered, F.col("key") == F.col("host_key"), "left")
        .withColumn("decisive", F.array_max(fitting))
        .select(
            "page_id", "host", "path",
            F.col("decisive.rule").alias("rule"),
            F.coalesce("decisive.verdict", F.lit(default)).alias("verdict"),
        )
    )
