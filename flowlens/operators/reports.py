"""Aggregate reports over curated, warehouse and cleaned flow rows.

Every report is a grouped aggregate with map-side partial aggregation, so a hot
group (one scanner address, one dominant category) is combined inside each task
before the shuffle. Top-k reports rank only the already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import finite_or_zero
from flowlens.schemas import DETECTOR_FEATURES


def order_by_count(df: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """Sort by count descending, ties by the keys ascending (NULLs first)."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, count_col: str, keys: Sequence[str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest count (ties at the cut by keys ascending), ranked 1..k.

    Planned as a take-ordered over the aggregated rows; the rank is numbered on
    the k survivors only.
    """
    ordering = [F.col(count_col).desc(), *[F.col(k_).asc_nulls_first() for k_ in keys]]
    kept = df.orderBy(*ordering).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def flow_counts(df: DataFrame) -> DataFrame:
    """Row count per split plus a total row (split NULL); empty input gives one 0 total."""
    spark = df.sparkSession
    grouped = df.rollup("dataset_split").agg(
        F.count(F.lit(1)).alias("flows"), F.grouping_id().alias("is_total"))
    zero_total = spark.createDataFrame([(None, 0, 1)], "dataset_split string, flows long, is_total int")
    return (grouped.unionByName(zero_total.withColumn("is_total", F.col("is_total").cast("long"))
                                .withColumn("flows", F.col("flows").cast("long")))
            .groupBy("dataset_split", "is_total").agg(F.sum("flows").cast("long").alias("flows"))
            .select("dataset_split", "flows"))


def attack_rate(df: DataFrame) -> DataFrame:
    """records, attacks and attack share in percent (2 decimals, NULL for no rows)."""
    agg = df.agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.count_if(F.col("is_attack") == 1), F.lit(0)).cast("long").alias("attacks"))
    pct = F.round(F.try_divide(F.col("attacks").cast("double"), F.col("records").cast("double")) * 100, 2)
    return agg.select("records", "attacks", pct.alias("attack_rate_pct"))


def attack_type_distribution(df: DataFrame) -> DataFrame:
    """Rows per attack_type, largest first."""
    counts = df.groupBy("attack_type").agg(F.count(F.lit(1)).alias("count"))
    return order_by_count(counts, "count", ["attack_type"])


def attack_summary(df: DataFrame) -> DataFrame:
    """Flows, mean duration and total bytes per (dataset_split, attack_cat, label).

    attack_cat is grouped as stored (untrimmed). total_bytes sums sbytes + dbytes
    over rows where both are present; NULL when none is.
    """
    agg = df.groupBy("dataset_split", "attack_cat", "label").agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.avg("dur").alias("avg_duration"),
        F.sum(F.col("sbytes").cast("long") + F.col("dbytes").cast("long")).cast("long").alias("total_bytes"),
    )
    return order_by_count(agg, "flow_count", ["dataset_split", "attack_cat", "label"])


def attacks_by_category(df: DataFrame) -> DataFrame:
    """Attack rows (label 1) per attack_cat as stored, largest first."""
    counts = (df.where(F.col("label") == 1).groupBy("attack_cat")
              .agg(F.count(F.lit(1)).alias("total")))
    return order_by_count(counts, "total", ["attack_cat"])


def class_balance(df: DataFrame) -> DataFrame:
    """Row count per label."""
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def split_class_table(df: DataFrame) -> DataFrame:
    """Normal (label 0), attack (label 1) and total rows per split."""
    return df.groupBy("dataset_split").agg(
        F.count_if(F.col("label") == 0).cast("long").alias("normal"),
        F.count_if(F.col("label") == 1).cast("long").alias("attack"),
        F.count(F.lit(1)).alias("total"),
    )


def top_attack_types(df: DataFrame, k: int = 5) -> DataFrame:
    """The k trimmed attack categories with most label-1 rows, with their share of
    all label-1 rows (one decimal)."""
    counts = (df.where(F.col("label") == 1)
              .groupBy(F.trim("attack_cat").alias("attack_cat"))
              .agg(F.count(F.lit(1)).alias("count")))
    # The share's denominator is summed over the aggregated groups, not the rows.
    with_total = counts.withColumn("all_attacks", F.sum("count").over(Window.partitionBy()))
    ranked = top_k(with_total, "count", ["attack_cat"], k)
    return ranked.select(
        "rank", "attack_cat", "count",
        F.round(F.col("count") / F.col("all_attacks") * 100, 1).alias("pct_of_attacks"))


def protocol_distribution(df: DataFrame) -> DataFrame:
    """Flows, attack flows and attack percentage (2 decimals) per proto as stored."""
    agg = df.groupBy("proto").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("is_attack") == 1).cast("long").alias("attacks"))
    return agg.withColumn("attack_pct", F.round(F.col("attacks") / F.col("flows") * 100, 2))


def traffic_volume_analysis(df: DataFrame) -> DataFrame:
    """Flows, attacks, total bytes and mean duration per traffic volume class."""
    return df.groupBy("traffic_volume").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("is_attack") == 1).cast("long").alias("attacks"),
        F.sum("total_bytes").cast("long").alias("total_bytes"),
        F.avg("dur").alias("avg_duration"),
    )


def service_distribution(df: DataFrame) -> DataFrame:
    """Flows and attack flows per (dataset_split, service)."""
    return df.groupBy("dataset_split", "service").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("is_attack") == 1).cast("long").alias("attacks"))


def duration_category_distribution(df: DataFrame) -> DataFrame:
    """Flows, attacks and attack share per duration class."""
    agg = df.groupBy("duration_category").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("is_attack") == 1).cast("long").alias("attacks"))
    return agg.withColumn("attack_share", F.col("attacks") / F.col("flows"))


def attacks_by_hour(df: DataFrame) -> DataFrame:
    """Flows, label-1 flows and bytes per (dataset_split, UTC hour of stime)."""
    return df.groupBy("dataset_split", F.date_trunc("hour", "stime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("label") == 1).cast("long").alias("attacks"),
        F.sum(F.col("sbytes") + F.col("dbytes")).cast("long").alias("bytes"))


def traffic_by_weekday(df: DataFrame) -> DataFrame:
    """Flows, attacks and contributing calendar days per (weekday, hour of day), UTC.

    weekday runs 1 (Sunday) to 7 (Saturday).
    """
    return df.groupBy(F.dayofweek("stime").alias("weekday"),
                      F.hour("stime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("label") == 1).cast("long").alias("attacks"),
        F.countDistinct(F.to_date("stime")).alias("days"))


def top_sources(df: DataFrame, k: int = 20) -> DataFrame:
    """The k trimmed source addresses (not 'unknown') with most rows."""
    src = F.trim("srcip")
    dst = F.trim("dstip")
    agg = (df.where(src != "unknown")
           .groupBy(src.alias("srcip"))
           .agg(F.count(F.lit(1)).alias("flows"),
                F.count_if(F.col("label") == 1).cast("long").alias("attacks"),
                F.countDistinct(F.when(dst != "unknown", dst)).alias("distinct_destinations")))
    return top_k(agg, "flows", ["srcip"], k).select(
        "rank", "srcip", "flows", "attacks", "distinct_destinations")


def top_attacked_ports(df: DataFrame, k: int = 10) -> DataFrame:
    """Per attack_type of attack rows, the k destination ports with most rows."""
    counts = (df.where(F.col("is_attack") == 1)
              .groupBy("attack_type", "dsport").agg(F.count(F.lit(1)).alias("flows")))
    w = Window.partitionBy("attack_type").orderBy(F.col("flows").desc(), F.col("dsport").asc_nulls_first())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("attack_type", "rank", "dsport", "flows"))


def feature_statistics_by_label(df: DataFrame, features: Sequence[str] = DETECTOR_FEATURES) -> DataFrame:
    """rows, mean, population deviation, min and max of each feature per
    (dataset_split, label), NaN and infinity read as 0.

    All statistics come from one wide aggregate; the result is then unpivoted to
    one row per feature.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in features:
        v = finite_or_zero(F.col(f))
        aggs += [F.avg(v).alias(f"{f}__mean"), F.stddev_pop(v).alias(f"{f}__std"),
                 F.min(v).alias(f"{f}__min"), F.max(v).alias(f"{f}__max")]
    wide = df.groupBy("dataset_split", "label").agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__std`, `{f}__min`, `{f}__max`" for f in features)
    return wide.select("dataset_split", "label", "rows", F.expr(
        f"stack({len(features)}, {stack}) AS (feature, mean, stddev, min, max)")).select(
        "dataset_split", "label", "feature", "rows", "mean", "stddev", "min", "max")


def category_protocol_pivot(df: DataFrame) -> DataFrame:
    """Rows per attack_type split into tcp, udp and everything else."""
    agg = df.groupBy("attack_type").agg(
        F.count_if(F.col("proto") == "tcp").cast("long").alias("tcp"),
        F.count_if(F.col("proto") == "udp").cast("long").alias("udp"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("attack_type", "tcp", "udp",
                      (F.col("total") - F.col("tcp") - F.col("udp")).alias("other"), "total")


def label_category_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose label disagrees with their attack category, per (split, kind)."""
    category = F.trim("attack_cat")
    normal_like = category.isin("Normal", "", "unknown")
    kind = (F.when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), "invalid_label")
            .when((F.col("label") == 1) & normal_like, "attack_without_category")
            .when((F.col("label") == 0) & ~F.coalesce(normal_like, F.lit(False)), "normal_with_category"))
    return (df.select("dataset_split", kind.alias("kind")).where(F.col("kind").isNotNull())
            .groupBy("dataset_split", "kind").agg(F.count(F.lit(1)).alias("rows")))
