"""Attack flows grouped into incidents per source address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import trimmed
from flowlens.session import written

#: A flow that starts later than this after the one before it begins a new incident.
GAP_SECONDS = 3600
MISSING = "unknown"


def start_hour(time: str) -> Column:
    """Hours from 1970 to ``time``."""
    return F.floor(F.unix_micros(time) / (GAP_SECONDS * 1_000_000))


def _attacks(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("label") == 1).select(
        trimmed(F.col("srcip")).alias("srcip"), start_hour("stime").alias("hour"), trimmed(F.col("dstip")).alias("dstip"), "stime",
        "sbytes", "dbytes", "attack_type").where(F.col("srcip") != MISSING)


def incident_hours(attacks: DataFrame) -> DataFrame:
    """For each source and hour with flows in ``attacks``, when the incident began that they belong to."""
    hours = attacks.groupBy("srcip", "hour").agg(F.min("stime").alias("first"), F.max("stime").alias("last"))
    in_order = Window.partitionBy("srcip").orderBy("hour")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(waited.isNull() | (waited > GAP_SECONDS * 1_000_000), F.col("first"))
    return hours.withColumn("begins", begins).select(
        "srcip", "hour", F.last("begins", ignorenulls=True).over(in_order).alias("started_at"))


def attack_incidents(flows: DataFrame) -> DataFrame:
    """One row per incident of the cleaned, featured ``flows`` with label 1.

    Flows that start in the same hour are never more than the gap apart, so they are
    combined first, and only a source's hours are put in order. A scanner with very many
    flows thus costs no more ordering than any other source.
    """
    attacks = _attacks(flows).withColumn("bytes", F.col("sbytes") + F.col("dbytes"))
    per_target = attacks.groupBy("srcip", "hour", "dstip").agg(
        F.min("stime").alias("first"), F.max("stime").alias("last"), F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").alias("bytes"), F.collect_set("attack_type").alias("types"))
    started = incident_hours(attacks)

    return per_target.join(started, ["srcip", "hour"]).groupBy("srcip", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"),
        F.countDistinct(F.when(F.col("dstip") != MISSING, F.col("dstip"))).alias("targets"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("attack_types"))


def attack_sequences(flows: DataFrame) -> DataFrame:
    """Ordered pairs and triples of attack types that occur one after another within incidents.

    ``incidents`` contain the sequence, from so many ``sources``; ``follow_share`` is their share of those
    that contain it without its last type. For each type of an incident, its first attack opens a
    sequence: what matters next is the earliest attack of another type after it, and the last of a third.
    """
    attacks = _attacks(flows)
    incident = ["srcip", "started_at"]
    placed = attacks.join(incident_hours(attacks), ["srcip", "hour"]).select(*incident, "attack_type", "stime").distinct()
    types = written(placed.groupBy(*incident, "attack_type").agg(F.min("stime").alias("first"), F.max("stime").alias("last")), "types")
    opened = types.groupBy(*incident).agg(F.collect_list(F.struct(F.col("attack_type").alias("first_type"), "first")).alias("openings"))
    pairs = placed.join(opened, incident).select(*incident, "stime", F.col("attack_type").alias("second_type"), F.explode("openings").alias("opening")).where(
        F.col("stime") > F.col("opening.first")).groupBy(*incident, F.col("opening.first_type").alias("first_type"), "second_type").agg(F.min("stime").alias("second"))
    pairs = written(pairs, "pairs")
    triples = pairs.join(types.select(*incident, F.col("attack_type").alias("third_type"), "last"), incident).where(F.col("last") > F.col("second"))

    def counted(found: DataFrame, *names: str) -> DataFrame:
        return found.groupBy(*names).agg(F.count(F.lit(1)).alias("incidents"), F.countDistinct("srcip").alias("sources"))

    singles = types.groupBy(F.col("attack_type").alias("first_type")).agg(F.count(F.lit(1)).alias("before"))
    two = counted(pairs, "first_type", "second_type")
    three = counted(triples, "first_type", "second_type", "third_type").join(
        two.select("first_type", "second_type", F.col("incidents").alias("before")), ["first_type", "second_type"])
    both = two.withColumn("third_type", F.lit(None).cast("string")).join(singles, "first_type").unionByName(three)
    return both.select("first_type", "second_type", "third_type", "incidents", "sources", (F.col("incidents") / F.col("before")).alias("follow_share"))
