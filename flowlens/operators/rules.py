"""Simple combinations of flow attributes that typify attacks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import written

ATTRIBUTES = ("proto", "service", "state", "duration_category", "traffic_volume", "sttl", "dttl")
COUNTS = ("train_flows", "train_attacks", "test_flows", "test_attacks")


def attack_rules(flows: DataFrame, attributes: Sequence[str] = ATTRIBUTES, min_share_pct: int = 1, min_attacks_pct: int = 90) -> DataFrame:
    """Combinations that match enough flows of the train split, nearly all of them attacks, and that no simpler one covers.

    Attributes that a rule leaves open are NULL; the test split's counts check it. A value that too few rows
    hold can be in no rule, so such values are merged first. What is left are few distinct rows, which
    are counted for every choice of attributes at once. Attributes must not be NULL.
    """
    in_train = F.col("dataset_split") == "train"
    attack = F.col("is_attack") == 1
    rows = written(flows.groupBy(*attributes).agg(*[F.count_if(c).alias(n) for n, c in zip(
        COUNTS, (in_train, in_train & attack, ~in_train, ~in_train & attack), strict=True)]), "combinations")
    total = rows.agg(F.coalesce(F.sum("train_flows"), F.lit(0))).first()[0]
    enough = (F.col("train_flows") * 100 >= F.lit(total * min_share_pct)) & (F.col("train_flows") > 0)
    for name in attributes:  # at most 100 / min_share_pct values each
        common = rows.groupBy(name).agg(F.sum("train_flows").alias("train_flows")).where(enough).select(F.col(name).alias("_value"))
        rows = rows.join(common, F.col(name) == F.col("_value"), "left").withColumn(name, F.col("_value")).drop("_value")
    merged = rows.groupBy(*attributes).agg(*[F.sum(n).alias(n) for n in COUNTS])

    open_attributes = [F.grouping(name).alias(f"_open_{name}") for name in attributes]
    counted = merged.cube(*attributes).agg(*[F.sum(n).alias(n) for n in COUNTS], *open_attributes)
    for name in attributes:
        counted = counted.where((F.col(f"_open_{name}") == 1) | F.col(name).isNotNull())
    some = F.array_contains(F.array(*[F.col(f"_open_{name}") for name in attributes]), F.lit(0).cast("byte"))
    fitting = written(counted.where(some & enough & (F.col("train_attacks") * 100 >= F.col("train_flows") * min_attacks_pct)).select(*attributes, *COUNTS), "rules")

    parts = [chosen for size in range(1, len(attributes)) for chosen in combinations(attributes, size)]
    as_part = lambda names: F.struct(*[(F.col(n) if n in names else F.lit(None).cast(fitting.schema[n].dataType)).alias(n) for n in attributes])
    own = as_part(attributes)
    smaller = fitting.select(own.alias("rule"), F.explode(F.array(*map(as_part, parts))).alias("part")).where("part <> rule")
    covered = smaller.join(fitting.select(own.alias("part")), "part").select("rule").distinct()
    return fitting.withColumn("rule", own).join(covered, "rule", "left_anti").select(*attributes, *COUNTS)
