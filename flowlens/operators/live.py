"""Operators over the live sensor feed: one delivery per record, sensor lookups,
delivery statistics and per-source traffic.

Delivery is at least once, so most reports first keep one delivery per
``record_id``. That is an aggregate keyed by record id with ``min_by`` (map-side
combinable), carrying only the columns the report needs, so column pruning still
reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.features import normalized_sensor


def first_delivery(live: DataFrame, columns: Sequence[str] | None = None,
                   latest: bool = False) -> DataFrame:
    """One row per record_id: its delivery with the earliest (or latest) received_at.

    Deliveries equal in record_id and received_at are identical, so the choice is
    deterministic. ``columns`` limits the carried columns (record_id and
    received_at are always kept).
    """
    keep = [c for c in (columns or live.columns) if c not in ("record_id", "received_at")]
    pick = F.max_by if latest else F.min_by
    carried = F.struct(F.col("received_at"), *[F.col(c) for c in keep])
    chosen = live.groupBy("record_id").agg(pick(carried, F.col("received_at")).alias("_d"))
    order = [c for c in live.columns if c in set(keep) | {"record_id", "received_at"}]
    return chosen.select("record_id", "_d.*").select(*order)


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per judged record_id: the label of its latest verdict, 1 for attacks, 0 for other numbers.

    Records whose latest verdict withdraws the label are left out.
    """
    latest = verdicts.groupBy("record_id").agg(F.max_by("label", "decided_at").alias("label"))
    return latest.where(F.col("label").isNotNull()).withColumn("label", (F.col("label") == 1).cast("int"))


def with_sensor(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Attach the register entry (site, retired_at) matching the normalised sensor id.

    Records whose id is NULL or unregistered get NULL register columns.
    """
    register = sensors.select(F.col("sensor_id").alias("_reg_id"), "site", "retired_at")
    keyed = records.withColumn("_norm_id", normalized_sensor(F.col("sensor_id")))
    return keyed.join(register, keyed["_norm_id"] == register["_reg_id"], "left")


def live_traffic_by_site(live: DataFrame, sensors: DataFrame) -> DataFrame:
    """Records, bytes and distinct trimmed sources per (site, UTC day of stime)."""
    records = first_delivery(live, ["sensor_id", "stime", "srcip", "sbytes", "dbytes"])
    joined = with_sensor(records, sensors)
    return joined.groupBy("site", F.to_date("stime").alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.col("sbytes") + F.col("dbytes")).cast("long").alias("bytes"),
        F.countDistinct(F.trim("srcip")).alias("sources"))


def unregistered_sensor_report(live: DataFrame, sensors: DataFrame) -> DataFrame:
    """Records from missing, unknown or retired sensors per (normalised sensor_id, reason)."""
    records = first_delivery(live, ["sensor_id", "stime"])
    joined = with_sensor(records, sensors)
    reason = (F.when(F.col("sensor_id").isNull(), "missing")
              .when(F.col("_reg_id").isNull(), "unknown")
              .when(F.col("retired_at").isNotNull() & (F.col("stime") >= F.col("retired_at")), "retired"))
    return (joined.select(F.col("_norm_id").alias("sensor_id"), reason.alias("reason"), "stime")
            .where(F.col("reason").isNotNull())
            .groupBy("sensor_id", "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.min("stime").alias("first_seen"),
                 F.max("stime").alias("last_seen")))


def redelivery_report(live: DataFrame) -> DataFrame:
    """Deliveries, records, repeated records, exact copies and the longest
    redelivery gap per normalised sensor id.

    Rows equal in record_id and received_at are identical copies, so counting
    copies per (record_id, received_at) finds the exact copies without shuffling
    whole rows.
    """
    keyed = live.select(normalized_sensor(F.col("sensor_id")).alias("sensor_id"),
                        "record_id", "received_at")
    per_delivery = keyed.groupBy("sensor_id", "record_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies"))
    per_record = per_delivery.groupBy("sensor_id", "record_id").agg(
        F.sum("copies").alias("deliveries"),
        F.sum(F.col("copies") - 1).alias("exact_copies"),
        ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 1e6)
        .alias("gap"))
    return per_record.groupBy("sensor_id").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("deliveries") > 1).cast("long").alias("repeated"),
        F.sum("exact_copies").cast("long").alias("exact_copies"),
        F.coalesce(F.max("gap"), F.lit(0.0)).alias("max_gap_seconds"))


def arrival_delays(live: DataFrame) -> DataFrame:
    """Earliest delivery per record with ltime present: normalised sensor_id and
    delay = received_at - ltime in seconds."""
    records = first_delivery(live, ["sensor_id", "ltime"]).where(F.col("ltime").isNotNull())
    return records.select(
        normalized_sensor(F.col("sensor_id")).alias("sensor_id"),
        ((F.unix_micros("received_at") - F.unix_micros("ltime")) / 1e6).alias("delay"))


def arrival_delay_quantiles(live: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Records, exact late counts (over 10 minutes, over 1 hour) and approximate
    delay percentiles per sensor."""
    delays = arrival_delays(live)
    return delays.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > 600).cast("long").alias("late_10m"),
        F.count_if(F.col("delay") > 3600).cast("long").alias("late_1h"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("sensor_id", "records", "late_10m", "late_1h",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def source_fan_out(live: DataFrame) -> DataFrame:
    """Per trimmed source address: records (earliest delivery of each), distinct
    trimmed destinations and destination ports, first and last flow start.

    Deliveries are reduced to one per record first, carrying only the four
    columns the report reads; the scanner's hot source is then combined inside
    each task before the second shuffle.
    """
    records = first_delivery(live, ["srcip", "dstip", "dsport", "stime"])
    return (records.where(F.col("srcip").isNotNull())
            .groupBy(F.trim("srcip").alias("srcip"))
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.countDistinct(F.trim("dstip")).alias("distinct_hosts"),
                 F.countDistinct("dsport").alias("distinct_ports"),
                 F.min("stime").alias("first_seen"), F.max("stime").alias("last_seen")))


def approx_distinct_hosts(live: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of stime: exact distinct records and approximate distinct
    trimmed source and destination addresses (HyperLogLog++, ``rsd`` error)."""
    day = F.to_date("stime").alias("day")
    flows = live.groupBy(day).agg(F.countDistinct("record_id").alias("flows"))
    hosts = live.groupBy(day).agg(
        F.approx_count_distinct(F.trim("srcip"), rsd).alias("sources"),
        F.approx_count_distinct(F.trim("dstip"), rsd).alias("destinations"))
    return flows.join(hosts, "day")
