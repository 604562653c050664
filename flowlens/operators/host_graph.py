"""Graph questions about hosts: how deeply they are embedded, and where attacks came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import trimmed
from flowlens.operators.incidents import MISSING
from flowlens.session import written

ROUNDS_PER_WRITE = 3


def host_cores(live: DataFrame) -> DataFrame:
    """Per host with neighbours: ``neighbours``, and ``core``, the largest k whose k-core holds it.

    Every host starts with its number of neighbours and then lowers its value to the largest k that at least
    k neighbours reach, until no value changes. Every few rounds are written to the checkpoint folder.
    """
    ends = live.select(trimmed(F.col("srcip")).alias("host"), trimmed(F.col("dstip")).alias("other")).where("host <> other").distinct()
    edges = written(ends.union(ends.select("other", "host")).distinct(), "edges")
    cores = written(edges.groupBy("host").agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")), "cores")
    total, before = cores.agg(F.sum("core")).first()[0], None
    higher = Window.partitionBy("host").orderBy(F.desc("reach")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while total != before:
        for _ in range(ROUNDS_PER_WRITE):
            reached = edges.join(cores.select(F.col("host").alias("other"), F.col("core").alias("reach")), "other")
            counts = reached.groupBy("host", "reach").agg(F.count(F.lit(1)).alias("n"))
            lowered = counts.select("host", F.least("reach", F.sum("n").over(higher)).alias("k")).groupBy("host").agg(F.max("k").alias("k"))
            cores = cores.join(lowered, "host").select("host", "neighbours", F.least("core", "k").alias("core"))
        cores = written(cores, "cores")
        total, before = cores.agg(F.sum("core")).first()[0], total
    return cores.withColumn("core", F.col("core").cast("int"))


def attack_origins(attacks: DataFrame) -> DataFrame:
    """Per attacked host: its first attack, and the ``origin`` reached by tracing attackers back in time.

    ``attacks`` holds srcip, dstip and stime. Each host points to its attacker if that was attacked earlier still.
    Pointers then jump over the pointers they lead to, which halves what is left of every trace each time.
    """
    flows = attacks.select(trimmed(F.col("srcip")).alias("srcip"), trimmed(F.col("dstip")).alias("dstip"), "stime").where(
        (F.col("srcip") != MISSING) & (F.col("dstip") != MISSING) & (F.col("srcip") != F.col("dstip")))
    first = written(flows.groupBy(F.col("dstip").alias("host")).agg(F.min(F.struct("stime", "srcip")).alias("first")).select(
        "host", F.col("first.stime").alias("attacked_at"), F.col("first.srcip").alias("attacked_by")), "first")
    earlier = first.select(F.col("host").alias("up"), F.col("attacked_at").alias("up_at"))
    traced = written(first.join(earlier, (F.col("attacked_by") == F.col("up")) & (F.col("up_at") < F.col("attacked_at")), "left").select(
        "host", "up", F.when(F.col("up").isNull(), 0).otherwise(1).alias("steps"), F.col("attacked_by").alias("origin")), "traced")
    while not traced.where("up is not null").isEmpty():
        further = traced.select(F.col("host").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("origin").alias("reached"))
        traced = written(traced.join(further, "up", "left").select(
            "host", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.coalesce("reached", "origin").alias("origin")), "traced")
    return first.join(traced, "host").select("host", "attacked_at", "attacked_by", "origin", (F.col("steps") + 1).cast("int").alias("hops"))
