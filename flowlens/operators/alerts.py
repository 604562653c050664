"""Reports over scored live records: analysts' list of open alerts, and the table behind the traffic dashboard.

``scored`` has one row per record with the detector's ``probability`` and ``prediction``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import trimmed
from flowlens.operators.incidents import MISSING, incident_hours, start_hour
from flowlens.operators.live import latest_verdicts, with_sensor

DIMENSIONS = ("site", "proto", "service")


def _attacks_before(incidents: DataFrame, attacks: DataFrame) -> DataFrame:
    """``known_attacks`` of each incident (srcip, started_at): attacks from its source that began earlier.

    Incidents of one source start more than an hour apart, so an attack meets at most the one that
    starts in its own hour. Whole hours before that are added up.
    """
    starts = incidents.where(F.col("srcip").isNotNull()).select("srcip", start_hour("started_at").alias("hour"), "started_at")
    known = attacks.select(trimmed(F.col("srcip")).alias("srcip"), start_hour("stime").alias("hour"), "stime").where(F.col("srcip") != MISSING)
    early = F.coalesce((F.col("stime") < F.col("started_at")).cast("long"), F.lit(0))
    counted = known.join(starts, ["srcip", "hour"], "left").select("srcip", "hour", "started_at", F.lit(1).alias("n"), early.alias("early"))
    hours = counted.unionByName(starts.withColumns({"n": F.lit(0), "early": F.lit(0)})).groupBy("srcip", "hour").agg(
        F.max("started_at").alias("started_at"), F.sum("n").alias("n"), F.sum("early").alias("early"))
    before = Window.partitionBy("srcip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("known_attacks", F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("early")).where(
        F.col("started_at").isNotNull()).select("srcip", "started_at", "known_attacks")


def open_alert_incidents(scored: DataFrame, verdicts: DataFrame, sensors: DataFrame, attacks: DataFrame) -> DataFrame:
    """One row per incident of alerts that analysts haven't judged, those with most alerts first.

    A source's alerts belong to one incident while each starts within an hour of the one before;
    alerts without a source address share one source. ``targets`` are distinct destinations, ``sites``
    those of the sensors that saw the alerts, and ``known_attacks`` the labelled ``attacks`` from the
    same source that began before the incident.
    """
    alerts = scored.where("prediction = 1").join(latest_verdicts(verdicts), "record_id", "left_anti")
    alerts = with_sensor(alerts, sensors).select(
        trimmed(F.col("srcip")).alias("srcip"), start_hour("stime").alias("hour"), trimmed(F.col("dstip")).alias("dstip"), "stime", "probability", "site")
    per_target = alerts.groupBy("srcip", "hour", "dstip").agg(
        F.min("stime").alias("first"), F.max("stime").alias("last"), F.count(F.lit(1)).alias("alerts"),
        F.max("probability").alias("probability"), F.collect_set("site").alias("sites"))
    started = incident_hours(alerts).select(F.col("srcip").alias("source"), F.col("hour").alias("at"), "started_at")
    incidents = per_target.join(started, F.col("srcip").eqNullSafe(F.col("source")) & (F.col("hour") == F.col("at"))).groupBy("srcip", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("alerts").alias("alerts"), F.max("probability").alias("max_probability"),
        F.countDistinct("dstip").alias("targets"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("sites")))).alias("sites"))
    return incidents.join(_attacks_before(incidents, attacks), ["srcip", "started_at"], "left").withColumn(
        "known_attacks", F.coalesce("known_attacks", F.lit(0))).orderBy(F.desc("alerts"), "srcip", "started_at")


def traffic_cube(scored: DataFrame, sensors: DataFrame) -> DataFrame:
    """Records, bytes, alerts and distinct sources per hour and every combination of site, protocol and service.

    ``grouped_by`` names the columns that a row is grouped by, '' for an hour's total; the others are
    NULL. A missing value is a group of its own. ``flow_bytes`` of ``scored`` may be NULL.

    Rows are combined per source before they are repeated for each combination, so
    sources are counted exactly, and a busy one costs no more than others.
    """
    hour = F.date_trunc("hour", "stime").alias("hour_start")
    per_source = with_sensor(scored, sensors).groupBy(hour, *DIMENSIONS, trimmed(F.col("srcip")).alias("srcip")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("flow_bytes").alias("bytes"), F.sum(F.col("prediction").cast("long")).alias("alerts"))
    subsets = [some for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]
    subset = F.explode(F.array(*[F.array(*map(F.lit, some)).cast("array<string>") for some in subsets]))
    repeated = per_source.withColumn("subset", subset)
    keys = [F.array_join("subset", ",").alias("grouped_by"), *[F.when(F.array_contains("subset", c), F.col(c)).alias(c) for c in DIMENSIONS]]
    sums = [F.sum(c).alias(c) for c in ("records", "bytes", "alerts")]
    return repeated.groupBy("hour_start", *keys, "srcip").agg(*sums).groupBy("hour_start", "grouped_by", *DIMENSIONS).agg(
        *sums, F.count("srcip").alias("sources"))
