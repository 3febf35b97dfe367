"""URL rules as a sort-merge range join, with DataFrame operations only.

A rule is a host and a path prefix. With the labels of the host reversed, the
urls of a host that start with a path are one interval of the sort order, and
longer prefixes nest inside shorter ones. One sweep over the sorted keys finds the
rules that are open at each url: the latest rule that began, with the rules
around it, which each rule carries as its stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first `://` to the next `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From after the host to the next `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """www.example.net as net.example.www, so that a domain and its subdomains sort together."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each different rule with the rules of its host whose path begins its own, itself included, longest first."""
    rules = rules.where("host is not null and path is not null and verdict is not null").groupBy(reversed_host(F.translate("host", UPPER, LOWER)).alias("domain"), "path").agg(F.max("verdict").alias("verdict"))
    heads = rules.select("domain", "path", F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("head"))
    around = rules.select("domain", F.col("path").alias("head"), "verdict")
    own = F.struct(F.length("head").alias("length"), F.col("head").alias("path"), F.col("verdict"))
    return heads.join(around, ["domain", "head"]).groupBy("domain", "path").agg(F.sort_array(F.collect_list(own), asc=False).alias("stack"))


def _open_rules(keys: DataFrame, stacks: DataFrame) -> DataFrame:
    """For each key (domain, path), the longest rule open there, by a sweep in sort order.

    The order is dealt out in ranges, which are swept side by side; each range
    first learns which rule began last before it.
    """
    begins = stacks.select("domain", "path", F.lit(0).alias("kind"), F.when(F.lit(True), F.struct("domain", "stack")).alias("rule"))
    asked = keys.select("domain", "path", F.lit(1).alias("kind"), F.lit(None).cast(begins.schema["rule"].dataType).alias("rule"))
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = stored(begins.unionByName(asked).repartitionByRange(parts, "domain", "path", "kind").withColumn("part", F.spark_partition_id()), "url-keys")
    order = ["domain", "path", "kind"]
    last = events.where("kind = 0").groupBy("part").agg(F.max_by("rule", F.struct(*order)).alias("rule"))
    every = events.select("part").distinct().join(last, "part", "left")
    before = every.select("part", F.last("rule", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("rule", F.last("rule", ignorenulls=True).over(sweep)).where("kind = 1").join(F.broadcast(before), "part")
    latest = F.coalesce("rule", "earlier")
    still = F.filter(latest["stack"], lambda r: F.startswith(F.col("path"), r["path"]))
    return swept.where(latest["domain"] == F.col("domain")).select("domain", "path", F.try_element_at(still, F.lit(1)).alias("rule")).where("rule is not null")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the url of every page (page_id, url) by `rules` (host, path, verdict).

    A rule fits its host and all subdomains where the url's path begins with the
    rule's. The longest fitting rule (host and path together, then host)
    decides; without one the verdict is `otherwise`. Returns page_id, host,
    path, rule and verdict. A null url or one without `://` has an empty host
    and path and fits no rule. Of equal rules with different verdicts the last in the
    alphabet counts. Repeated rows are each judged, other columns ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split(reversed_host(F.col("host")), r"\.", -1)
    different = urls.where("host != ''").select("host", "path").distinct()
    levels = different.withColumn("domain", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))))
    open_rules = _open_rules(levels.select("domain", "path").distinct(), _rule_stacks(rules))
    name = F.concat(reversed_host(F.col("domain")), F.col("rule.path"))
    best = F.max(F.struct(F.length(name).alias("length"), F.length("domain").alias("host_length"), name.alias("rule"), F.col("rule.verdict").alias("verdict"))).alias("best")
    judged = levels.join(open_rules, ["domain", "path"]).groupBy("host", "path").agg(best)
    return urls.join(judged, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
