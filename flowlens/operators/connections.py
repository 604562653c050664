"""Connection-count features of live records: how often a record's service, addresses and
ports occurred among the most recent records of its sensor.

Each record gets its position in its sensor's order first: records are numbered inside one
minute, and the minutes' sizes add up to offsets. Positions then cut a sensor's records into
stretches of bounded length, each led in by the records before it, so that no sensor, however
busy, is counted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import normalized_sensor, trimmed
from flowlens.operators.live import first_delivery

#: A record is compared with itself and the records before it, so many in all.
WINDOW_RECORDS = 100
STRETCH_RECORDS = 50_000
#: Stretches that one task counts on average. Each of its seven sorts holds all of them.
TASK_STRETCHES = 4

#: What the records of a window must agree in, by feature.
AGREE_IN = {
    "ct_srv_src": ("service", "srcip"),
    "ct_srv_dst": ("service", "dstip"),
    "ct_dst_ltm": ("dstip",),
    "ct_src_ltm": ("srcip",),
    "ct_src_dport_ltm": ("srcip", "dsport"),
    "ct_dst_sport_ltm": ("dstip", "sport"),
    "ct_dst_src_ltm": ("srcip", "dstip"),
}


def in_sensor_order(records: DataFrame, tasks: int) -> DataFrame:
    """Add ``position``, counted from 0 per sensor_id in the order of ``at`` (microseconds), then record_id."""
    timed = records.withColumn("_minute", F.floor(F.col("at") / 60_000_000)).repartition(tasks, "sensor_id", "_minute")
    before = Window.partitionBy("sensor_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = timed.groupBy("sensor_id", "_minute").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("sensor_id").alias("_sensor"), F.col("_minute").alias("_m"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("sensor_id", "_minute").orderBy("at", "record_id")
    numbered = timed.withColumn("_place", F.row_number().over(inside) - 1)
    same = F.col("sensor_id").eqNullSafe(F.col("_sensor")) & (F.col("_minute") == F.col("_m"))
    return numbered.join(minutes, same).select(*records.columns, (F.col("_offset") + F.col("_place")).alias("position"))


def connection_counts(live: DataFrame, stretch: int = STRETCH_RECORDS) -> DataFrame:
    """One row per record: its normalised sensor_id and the seven counts, each from 1 to WINDOW_RECORDS.

    Uses each record's earliest delivery. Records without a sensor count as one sensor, records
    without ``ltime`` are ordered by ``stime``, and missing values agree with each other.
    """
    least = int(live.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil(live.count() / (stretch * TASK_STRETCHES)))  # a task's memory doesn't grow with the feed
    deliveries = first_delivery(live.repartition(tasks, "record_id"), ["sensor_id", "stime", "ltime", "srcip", "dstip", "sport", "dsport", "service"])
    placed = in_sensor_order(deliveries.select(
        "record_id", normalized_sensor(F.col("sensor_id")).alias("sensor_id"),
        F.unix_micros(F.coalesce("ltime", "stime")).alias("at"), trimmed(F.col("srcip")).alias("srcip"),
        trimmed(F.col("dstip")).alias("dstip"), "sport", "dsport", "service"), tasks)
    own = F.floor(F.col("position") / stretch)
    leads_in = F.col("position") % stretch > stretch - WINDOW_RECORDS
    cut = placed.withColumn("stretch", F.explode(F.when(leads_in, F.array(own, own + 1)).otherwise(F.array(own))))
    cut = cut.repartition(tasks, "sensor_id", "stretch")  # serves all seven windows

    def agreeing(columns: tuple[str, ...]):
        recent = Window.partitionBy("sensor_id", "stretch", *columns).orderBy("position").rangeBetween(1 - WINDOW_RECORDS, 0)
        return F.count(F.lit(1)).over(recent).cast("int")

    counted = cut.select("record_id", "sensor_id", "position", "stretch",
                         *[agreeing(columns).alias(name) for name, columns in AGREE_IN.items()])
    return counted.where(F.col("stretch") == own).select("record_id", "sensor_id", *AGREE_IN)
