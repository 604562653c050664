"""Allow or block pages by rules on their address and by the company their hosts keep.

A rule names a host and the beginning of a path. Where no rule fits, the host decides: trust
flows from hosts whose pages the rules allow along their links, and distrust flows back from
hosts whose pages they block to those that link to them (personalised PageRank, the second over
reversed edges).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved

#: Verdict by rule: a host with all its subdomains, then the beginning of the path.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DAMPING = 0.85
STEPS = 10
#: A host is blocked when its distrust exceeds its trust by this much; a host all of whose pages are blocked has 1.
BLOCK_AT = 0.5
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _part(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))


def _flow(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Spread ``seeds`` (kind, host, seed) over ``edges`` (kind, host, to, share): kind, host, rank."""
    now = seeds.withColumnRenamed("seed", "rank")
    for _ in range(0 if edges.isEmpty() else STEPS):
        moved = edges.join(now, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        now = saved(moved.union(seeds).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "ranks")
    return now


def judged_pages(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    The longest fitting rule decides, else the host. An address that is NULL or has no ``://`` has
    neither host nor path and is allowed, as are hosts that nothing is known of. Repeated rows stay.
    """
    spark = pages.sparkSession
    rows = [(r[:r.index("/")], r[r.index("/"):], r, v) for r, v in (RULES if rules is None else rules).items()]
    known = spark.createDataFrame(rows, "ends string, begins string, rule string, verdict string")
    split = pages.select("page_id", _lower(_part("://([^/?#]*)")).alias("host"), _part("://[^/?#]*([^?#]*)").alias("path"), "html")
    hosts = split.select("host").distinct()
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    fitting = hosts.select("host", F.explode(ends).alias("ends")).join(known, "ends").groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct((-F.length("rule")).alias("order"), "begins", "rule", "verdict"))).alias("rules"))
    fitting = saved(fitting, "host_rules")
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["begins"]))
    ruled = split.select("page_id", "host", "path").join(fitting, "host", "left").withColumn("r", F.get(fits, F.lit(0)))

    share = lambda verdict: F.avg((F.coalesce(F.col("r.verdict"), F.lit("")) == verdict).cast("double"))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = saved(seeds.select(F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"), "host")
                  .where("seed > 0").select("kind", "host", "seed"), "seeds")
    links = split.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    links = saved(links.withColumn("to", _lower(F.col("to"))).where("host <> '' and to <> host").distinct(), "host_links")
    both = links.select(F.lit("trust").alias("kind"), "host", "to").union(
        links.select(F.lit("distrust"), F.col("to"), F.col("host")))
    degree = both.groupBy("kind", "host").agg((1 / F.count(F.lit(1))).alias("share"))
    ranks = _flow(saved(both.join(degree, ["kind", "host"]), "host_edges"), seeds)
    signed = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(-F.col("rank")))
    blocked = saved(ranks.groupBy("host").agg(signed.alias("distrust")).where(F.col("distrust") >= BLOCK_AT), "blocked_hosts")
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(F.col("distrust").isNotNull() & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page."""
    return judged_pages(read_table(spark, data_dir, "pages"))
