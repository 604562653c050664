"""Networks of addresses: those that send most flows, and traffic between monitored sites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.addresses import address_bits, address_digits, address_text
from flowlens.operators.live import first_delivery
from flowlens.session import written

#: Prefix lengths in bits, by the number of an address's hexadecimal digits.
LEVELS = {8: (32, 24, 16, 8, 0), 32: (128, 64, 48, 32, 0)}


def heavy_networks(live: DataFrame, percent: int = 1) -> DataFrame:
    """Networks that send at least ``percent`` of all flows, not counting longer networks already reported.

    Each level adds up the level below, so flows are counted once per address and never again. The whole
    address space is always reported, which makes ``own_flows`` add up to all flows with a readable source.
    """
    sources = first_delivery(live, ["srcip"]).groupBy("srcip").agg(F.count(F.lit(1)).alias("flows")).select(
        address_digits(F.col("srcip")).alias("digits"), "flows").where("digits is not null").groupBy("digits").agg(F.sum("flows").alias("flows"))
    sources = written(sources, "sources")
    n = sources.agg(F.coalesce(F.sum("flows"), F.lit(0))).first()[0]
    reports = []
    for size, levels in LEVELS.items():
        below = sources.where(F.length("digits") == size).withColumn("left", F.col("flows"))
        for bits in levels:
            level = below.groupBy(F.substring("digits", 1, bits // 4).alias("digits")).agg(F.sum("flows").alias("flows"), F.sum("left").alias("left"))
            heavy = F.lit(True) if bits == 0 else F.col("left") * 100 >= F.lit(percent * n)
            reports.append(level.where(heavy).select(address_text(F.rpad("digits", size, "0")).alias("network"), F.lit(bits).alias("prefix_length"),
                                                     "flows", F.col("left").alias("own_flows")))
            below = level.withColumn("left", F.when(heavy, 0).otherwise(F.col("left")))
    return reduce(DataFrame.unionByName, reports)


def located(addresses: DataFrame, sensors: DataFrame) -> DataFrame:
    """``address`` and ``site`` of each distinct address that lies in a sensor's segment, the longest that holds it."""
    network = F.substring_index("segment", "/", 1)
    segments = sensors.select(address_bits(address_digits(network)).alias("bits"), F.substring_index("segment", "/", -1).cast("int").alias("length"), "sensor_id", "site")
    segments = segments.select(F.length("bits").alias("size"), "length", F.substring(F.col("bits"), F.lit(1), F.col("length")).alias("prefix"), "sensor_id", "site")
    lengths = sorted(row[0] for row in segments.where("length is not null").select("length").distinct().collect())  # at most 129
    bits = address_bits(address_digits(F.col("address")))
    tries = addresses.distinct().withColumn("bits", bits).where("bits is not null").select(
        "address", F.length("bits").alias("size"), "bits", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"))
    met = tries.withColumn("prefix", F.substring(F.col("bits"), F.lit(1), F.col("length"))).join(segments, ["size", "length", "prefix"])
    return met.groupBy("address").agg(F.min_by("site", F.struct(-F.col("length"), "sensor_id")).alias("site"))


def site_traffic_matrix(live: DataFrame, sensors: DataFrame) -> DataFrame:
    """Records and bytes per UTC day between sites, each located by its address; NULL is outside all of them."""
    records = first_delivery(live, ["stime", "srcip", "dstip", "sbytes", "dbytes"])
    pairs = records.groupBy(F.to_date("stime").alias("day"), "srcip", "dstip").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("sbytes") + F.col("dbytes")).alias("bytes"))
    pairs = written(pairs, "pairs")
    sites = located(pairs.select(F.col("srcip").alias("address")).union(pairs.select("dstip")), sensors)
    of = lambda end: sites.select(F.col("address").alias(f"{end}ip"), F.col("site").alias(f"{end}_site"))
    return pairs.join(of("src"), "srcip", "left").join(of("dst"), "dstip", "left").groupBy("day", "src_site", "dst_site").agg(
        F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
