"""Balanced shards that keep linked documents together.

Labels are shards. Groups larger than a shard fill as few shards as they need. In each round,
every other group asks for the shard that most of its documents are in, among those with room for
all of them, and moves there as a whole if the shard's quota allows. Groups that are left and
documents without links fill what is free, in an order that keeps each group together, so only
groups at the edge of a shard are cut. Row counts of any two shards differ by at most one.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved
from flowlens.ml.prepare import hash_rank

SHARDS = 40
ROUNDS = 2
ROW_OVERHEAD_BYTES = 16


def _fill(ranked: DataFrame, quotas: list[int], used: list[int]) -> DataFrame:
    """Give the rows, in the order of ``_rank`` (gapless from 0), the free places of one shard after the other."""
    begins = [0, *accumulate(q - u for q, u in zip(quotas, used, strict=True))]
    shard = F.size(F.filter(F.array(*map(F.lit, begins[1:])), lambda end: end <= F.col("_rank")))
    return ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") + F.element_at(
        F.array(*[F.lit(u - b) for u, b in zip(used, begins, strict=False)]), F.col("shard") + 1))


def balanced_shards(nodes: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``nodes``.

    ``nodes`` has ``doc_id`` and ``link``; rows of equal ``link`` belong together, NULL has no
    links. Repeated rows count as rows of their own.
    """
    columns = nodes.columns
    total = nodes.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    least = max(1, quotas[-1])
    groups = nodes.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).cast("int")
    placed = saved(nodes.join(groups, "link", "left").select(*columns, "n", start.alias("shard")), "nodes")
    result = lambda df: df.select(*columns, "shard", F.col("slot").cast("long").alias("slot"))

    large = groups.where(F.col("n") > least).orderBy("link").collect()
    ends = [0, *accumulate(r["n"] for r in large)]
    offsets = F.element_at(F.array(*map(F.lit, ends)), F.array_position(F.array(*[F.lit(r["link"]) for r in large]), F.col("link")).cast("int"))
    done = []
    if large:
        ranked = hash_rank(placed.where(F.col("n") > least), ["doc_id"], seed=3, strata_col="link", total_rows=total)
        done.append(result(_fill(ranked.withColumn("_rank", F.col("_rank") + offsets), quotas, [0] * shards)))
    used = [min(q, max(0, ends[-1] - end + q)) for q, end in zip(quotas, accumulate(quotas), strict=True)]

    waiting = placed.where(F.col("n") <= least)
    for _ in range(rounds):
        of = lambda numbers, shard: F.element_at(F.array(*map(F.lit, numbers)), F.col(shard) + 1)
        free = [q - u for q, u in zip(quotas, used, strict=True)]
        votes = waiting.groupBy("link", "n", "shard").agg(F.count(F.lit(1)).alias("votes")).where(F.col("n") <= of(free, "shard"))
        wants = votes.groupBy("link").agg(F.max(F.struct("votes", "shard"))["shard"].alias("want"))
        ranked = saved(hash_rank(waiting.join(wants, "link"), ["link"], seed=2, strata_col="want", total_rows=total), "asked")
        fits = saved(ranked.groupBy("link", "want").agg(F.max("_rank").alias("last")).where(F.col("last") < of(free, "want"))
                     .select("link"), "moved")
        moved = ranked.join(fits, "link", "left_semi").withColumns({"shard": F.col("want"), "slot": F.col("_rank") + of(used, "want")})
        done.append(result(moved))
        for r in moved.groupBy("shard").count().collect():
            used[r["shard"]] += r["count"]
        waiting = saved(waiting.join(fits, "link", "left_anti"), "waiting")

    rest = waiting.unionByName(placed.where("n is null")).withColumn("_group", F.when(F.col("n").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("link")))
    rest = _fill(hash_rank(rest, ["_group"], seed=4, total_rows=total), quotas, used)
    return reduce(DataFrame.union, done, result(rest))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in SHARDS shards of equal row counts, equal texts together."""
    nodes = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("link"),
        F.col("text").isNull().alias("no_text"))
    nodes = nodes.withColumn("link", F.when(~F.col("no_text"), F.col("link"))).drop("no_text")
    return balanced_shards(saved(nodes, "sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
