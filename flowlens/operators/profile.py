"""Column profiles, flow signatures shared across files, quantiles and drift.

Each report is one aggregate pass per input (wide aggregates are unpivoted to
rows afterwards), so the work grows linearly with the data and a hot value is
combined inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.features import is_finite

_FLOATS = (T.FloatType, T.DoubleType)
_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def plain_text(col: Column, data_type: T.DataType) -> Column:
    """A value as text: numbers in plain decimal notation (no exponent), timestamps
    in ISO 8601 (UTC), text unchanged. Infinite values read 'Infinity' / '-Infinity'."""
    if isinstance(data_type, _FLOATS):
        d = col.cast("double")
        shortest = d.cast("string")
        digits = F.regexp_replace(
            F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
            r"\.$", "")
        wide = shortest.try_cast("decimal(38,0)").cast("string")
        return (F.when(d == float("inf"), F.lit("Infinity"))
                .when(d == float("-inf"), F.lit("-Infinity"))
                .otherwise(F.coalesce(digits, wide, shortest)))
    if isinstance(data_type, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return col.cast("string")


def _lane(data_type: T.DataType) -> str:
    if isinstance(data_type, _FLOATS):
        return "d"
    if isinstance(data_type, _NUMBERS):
        return "l"
    if isinstance(data_type, T.TimestampType):
        return "t"
    return "s"


def profile_table(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """One row per column: rows, nulls, nans, infinities, approximate distinct
    non-NULL values, and min / max (NaN ignored) as text.

    The table is unpivoted to (column, value) pairs with one typed lane per kind
    of column, then aggregated per column in a single pass; partial aggregation
    keeps the shuffle at one small row per column and task.
    """
    fields = df.schema.fields
    kinds = {f.name: _lane(f.dataType) for f in fields}
    entries = []
    for f in fields:
        ref = f"`{f.name}`"
        lanes = {k: "NULL" for k in "ldts"}
        lanes[kinds[f.name]] = ref
        entries.append(f"'{f.name}', CAST({lanes['l']} AS BIGINT), CAST({lanes['d']} AS DOUBLE), "
                       f"CAST({lanes['t']} AS TIMESTAMP), CAST({lanes['s']} AS STRING), "
                       f"{ref} IS NULL")
    long_form = df.select(F.expr(
        f"stack({len(fields)}, {', '.join(entries)}) AS (column_name, l, d, t, s, is_null)"))
    d = F.col("d")
    finite_d = F.when(~F.isnan(d), d)
    # One 64-bit hash per non-NULL value, whatever its lane, feeds the distinct sketch.
    any_value = F.when(~F.col("is_null"), F.xxhash64("l", "d", "t", "s"))
    agg = long_form.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_null")).cast("long").alias("nulls"),
        F.count_if(F.isnan(d)).cast("long").alias("nans"),
        F.count_if(F.abs(d) == float("inf")).cast("long").alias("infinities"),
        F.approx_count_distinct(any_value, rsd).alias("approx_distinct"),
        F.min("l").alias("l_lo"), F.max("l").alias("l_hi"),
        F.min(finite_d).alias("d_lo"), F.max(finite_d).alias("d_hi"),
        F.min("t").alias("t_lo"), F.max("t").alias("t_hi"),
        F.min("s").alias("s_lo"), F.max("s").alias("s_hi"))

    def text(side: str) -> Column:
        return F.coalesce(F.col(f"l_{side}").cast("string"),
                          plain_text(F.col(f"d_{side}"), T.DoubleType()),
                          plain_text(F.col(f"t_{side}"), T.TimestampType()),
                          F.col(f"s_{side}"))

    return agg.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                      "nans", "infinities", "approx_distinct",
                      text("lo").alias("min_value"), text("hi").alias("max_value"))


def train_test_overlap(train: DataFrame, test: DataFrame,
                       signature: Sequence[str]) -> DataFrame:
    """Signatures present in both files with row counts per side and whether the
    sides' label sets differ. NULL equals NULL and NaN equals NaN.

    One shuffle: both files are tagged and grouped together by signature, so the
    two sides never need a join; label sets are tiny per group.
    """
    label_key = F.coalesce(F.col("label").cast("string"), F.lit("null"))
    both = (train.select(*signature, F.lit(True).alias("_train"), label_key.alias("_label"))
            .unionByName(test.select(*signature, F.lit(False).alias("_train"),
                                     label_key.alias("_label"))))
    grouped = both.groupBy(*signature).agg(
        F.count_if(F.col("_train")).cast("long").alias("train_rows"),
        F.count_if(~F.col("_train")).cast("long").alias("test_rows"),
        F.array_sort(F.collect_set(F.when(F.col("_train"), F.col("_label")))).alias("_tl"),
        F.array_sort(F.collect_set(F.when(~F.col("_train"), F.col("_label")))).alias("_sl"))
    return (grouped.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
            .select(*signature, "train_rows", "test_rows",
                    (F.col("_tl") != F.col("_sl")).alias("label_conflict")))


def feature_quantiles(df: DataFrame, group_col: str, features: Sequence[str],
                      probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Non-NaN row count and approximate percentiles of each feature per group.

    Percentiles come from mergeable quantile sketches (rank error about
    rows / ``accuracy``), all features in one aggregate.
    """
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        kept = F.when(~F.isnan(v), v)
        aggs += [F.count(kept).alias(f"{f}__n"),
                 F.percentile_approx(kept, list(probs), accuracy).alias(f"{f}__q")]
    wide = df.groupBy(group_col).agg(*aggs)
    names = [f"p{int(round(p * 100))}" for p in probs]
    parts = [wide.select(group_col, F.lit(f).alias("feature"), F.col(f"{f}__n").alias("rows"),
                         *[F.col(f"{f}__q")[j].alias(n) for j, n in enumerate(names)])
             for f in features]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_bin(x: Column) -> Column:
    """Drift bin of a value: -1 below 0, else floor(log10(1 + x))."""
    return F.when(x < 0, F.lit(-1)).otherwise(F.floor(F.log10(F.lit(1.0) + x))).cast("int")


def bin_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows per (feature, bin) over finite values, counted in one pass."""
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long_form = df.select(F.expr(f"stack({len(features)}, {stack}) AS (feature, value)"))
    return (long_form.where(is_finite(F.col("value")))
            .groupBy("feature", log_bin(F.col("value")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def population_stability(baseline: DataFrame, current: DataFrame, features: Sequence[str],
                         floor: float = 0.0001) -> DataFrame:
    """PSI per feature between two samples over logarithmic bins.

    Shares per bin are floored at ``floor``; psi sums (current - baseline) x
    ln(current / baseline) over bins present on either side.
    """
    b = bin_counts(baseline, features).withColumnRenamed("n", "b_n")
    c = bin_counts(current, features).withColumnRenamed("n", "c_n")
    joined = b.join(c, ["feature", "bin"], "full_outer").na.fill(0, ["b_n", "c_n"])
    per_feature = Window.partitionBy("feature")
    shares = (joined.withColumn("b_tot", F.sum("b_n").over(per_feature))
              .withColumn("c_tot", F.sum("c_n").over(per_feature))
              .withColumn("b_s", F.greatest(F.try_divide(F.col("b_n"), F.col("b_tot")), F.lit(floor)))
              .withColumn("c_s", F.greatest(F.try_divide(F.col("c_n"), F.col("c_tot")), F.lit(floor))))
    return shares.groupBy("feature").agg(
        F.max("b_tot").cast("long").alias("baseline_rows"),
        F.max("c_tot").cast("long").alias("current_rows"),
        F.count(F.lit(1)).cast("int").alias("bins"),
        F.sum((F.col("c_s") - F.col("b_s")) * F.log(F.col("c_s") / F.col("b_s"))).alias("psi"))
