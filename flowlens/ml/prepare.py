"""Feature preparation for the detector: sanitising, seeded exact splits, folds,
standardisation and class weights.

Splits are exact (the hold-out has exactly the requested size) and repeatable
whatever the partitioning: rows are ordered by a seeded hash of their key, and
each row's rank within its class is found with per-bucket counts instead of a
global sort, so no task ever holds a whole class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.features import finite_or_zero


def sanitize_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns and each feature as double with NULL, NaN and infinity as 0."""
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for f in features:
        src = F.col(f) if f in present else F.lit(None)
        cols.append(finite_or_zero(src).alias(f))
    return df.select(*cols)


def _bucket_bits(n: int, target_per_bucket: int = 4096) -> int:
    """Hash buckets so each (class, bucket) group holds about ``target_per_bucket`` rows."""
    return max(4, min(24, math.ceil(math.log2(max(n, 1) / target_per_bucket + 1))))


def hash_rank(df: DataFrame, key_cols: Sequence[str], seed: int,
              strata_col: str | None = None, total_rows: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based): the row's position within its stratum when rows are
    ordered by a seeded 64-bit hash of ``key_cols`` (ties by the key).

    Three steps, none of which puts a whole stratum in one task: count rows per
    (stratum, hash bucket); turn those counts into bucket offsets with a window
    over the small count table; number rows inside each bucket only.
    """
    n = total_rows if total_rows is not None else df.count()
    bits = _bucket_bits(n)
    strata = [F.col(strata_col)] if strata_col else []
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    group_cols = ([strata_col] if strata_col else []) + ["_bucket"]
    counts = hashed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    order_w = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(order_w), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group_cols).orderBy(
        F.col("_h").bitwiseXOR(F.lit(-(1 << 63))), *[F.col(c) for c in key_cols])
    ranked = hashed.join(offsets, on=group_cols, how="inner")
    return (ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_h", "_bucket", "_offset"))


def largest_remainder_quotas(class_counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to their counts.

    Each class gets floor(total x n_c / n); the leftover goes one by one to the
    largest remainders, ties to the smaller class value.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: (total * k) // n for c, k in class_counts.items()}
    rema = {c: (total * k) % n for c, k in class_counts.items()}
    left = total - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label_col: str) -> dict:
    """Rows per class value (a handful of rows reach the Spark driver)."""
    return {r[label_col]: int(r["n"]) for r in
            df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, id_col: str, label_col: str, fraction: float = 0.2,
                     seed: int = 42, part_col: str = "part",
                     held_out: str = "validation", rest: str = "train") -> DataFrame:
    """Seeded stratified split: exactly ceil(fraction x n) rows are held out, shared
    among classes by largest remainder; within a class the rows with the smallest
    seeded hash of ``id_col`` are held out."""
    counts = class_counts(df, label_col)
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(fraction * n - 1e-9))
    ranked = hash_rank(df, [id_col], seed, strata_col=label_col, total_rows=n)
    quota = _quota_expr(label_col, quotas)
    return ranked.withColumn(part_col, F.when(F.col("_rank") < quota, held_out).otherwise(rest)).drop("_rank")


def _quota_expr(label_col: str, quotas: dict) -> Column:
    expr = F.lit(0)
    for c, q in quotas.items():
        cond = F.col(label_col).isNull() if c is None else F.col(label_col) == c
        expr = F.when(cond, F.lit(q)).otherwise(expr)
    return expr


def random_split(df: DataFrame, id_col: str, fraction: float = 0.3, seed: int = 42,
                 part_col: str = "part", held_out: str = "test", rest: str = "train") -> DataFrame:
    """Seeded, unstratified split with exactly ceil(fraction x n) held-out rows."""
    n = df.count()
    quota = math.ceil(fraction * n - 1e-9)
    ranked = hash_rank(df, [id_col], seed, total_rows=n)
    return ranked.withColumn(part_col, F.when(F.col("_rank") < quota, held_out).otherwise(rest)).drop("_rank")


def assign_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5, seed: int = 42,
                 fold_col: str = "fold") -> DataFrame:
    """Deal rows into folds 1..k per class in seeded hash order, so fold sizes differ
    by at most one within each class."""
    ranked = hash_rank(df, [id_col], seed, strata_col=label_col)
    return ranked.withColumn(fold_col, (F.col("_rank") % k + 1).cast("int")).drop("_rank")


@dataclass
class ScalerStats:
    """Per-feature mean and deviation (population; 0 replaced by 1)."""

    features: list[str]
    means: list[float]
    scales: list[float]

    def to_rows(self) -> list[tuple]:
        return [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]


SCALER_SCHEMA = "position int, feature string, mean double, scale double"


def fit_scaler(df: DataFrame, features: Sequence[str]) -> ScalerStats:
    """Mean and population deviation of each feature, in one aggregate pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s")]
    row = df.agg(*aggs).first()
    means = [float(row[f"{f}__m"] or 0.0) for f in features]
    scales = [float(row[f"{f}__s"]) if row[f"{f}__s"] else 1.0 for f in features]
    return ScalerStats(list(features), means, scales)


def scaler_from_frame(stats: DataFrame) -> ScalerStats:
    rows = sorted(stats.collect(), key=lambda r: r["position"])
    return ScalerStats([r["feature"] for r in rows], [r["mean"] for r in rows], [r["scale"] for r in rows])


def standardize(df: DataFrame, stats: ScalerStats, keep: Sequence[str] = ()) -> DataFrame:
    """Z-score each feature with fitted statistics; ``keep`` columns pass through."""
    cols = [F.col(c) for c in keep]
    for f, m, s in zip(stats.features, stats.means, stats.scales):
        cols.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
    return df.select(*cols)


def balanced_weights(counts: dict) -> dict:
    """Weight per class n / (k x n_c); weights times counts sum to n."""
    n = sum(counts.values())
    k = len(counts)
    return {c: n / (k * m) for c, m in counts.items() if m}


def weight_column(label_col: str, weights: dict) -> Column:
    expr = F.lit(0.0)
    for c, w in weights.items():
        expr = F.when(F.col(label_col) == c, F.lit(float(w))).otherwise(expr)
    return expr
