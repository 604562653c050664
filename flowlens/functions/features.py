"""Column expressions for the nine derived traffic features.

Each takes and returns Columns, so they compose into one projection that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_category(dur: Column) -> Column:
    """Duration class: below 1 s very_short, below 10 short, below 100 medium,
    below 1000 long, anything else (NaN, infinity and NULL included) very_long."""
    return (F.when(dur < 1, "very_short")
            .when(dur < 10, "short")
            .when(dur < 100, "medium")
            .when(dur < 1000, "long")
            .otherwise("very_long"))


def total_bytes(sbytes: Column, dbytes: Column) -> Column:
    """Bytes in both directions as a long; NULL when either side is NULL."""
    return F.try_add(sbytes.cast("long"), dbytes.cast("long"))


def byte_ratio(sbytes: Column, dbytes: Column) -> Column:
    """sbytes / dbytes when dbytes is positive, otherwise 0."""
    return F.when(dbytes > 0, sbytes.cast("double") / dbytes.cast("double")).otherwise(F.lit(0.0))


def log_plus_one(x: Column) -> Column:
    """ln(1 + x); NULL when x <= -1."""
    return F.log1p(x.cast("double"))


def flag_equals(col: Column, value: str) -> Column:
    """1 when ``col`` equals ``value`` exactly (case matters), else 0 (NULL too)."""
    return F.when(col == value, 1).otherwise(0)


def is_established(state: Column) -> Column:
    """1 for connection states FIN and CON, else 0."""
    return F.when(state.isin("FIN", "CON"), 1).otherwise(0)


def attack_type(attack_cat: Column) -> Column:
    """'normal' for a category of exactly one space, else the category with edge
    spaces removed (so 'Normal' stays 'Normal' and two spaces become '')."""
    return F.when(attack_cat == " ", "normal").otherwise(F.trim(attack_cat))


def is_attack(label: Column) -> Column:
    """1 when the label is 1, else 0 (other values and NULL too)."""
    return F.when(label == 1, 1).otherwise(0)


def traffic_volume(total: Column) -> Column:
    """Volume class of total bytes: below 1,000 low, below 100,000 medium, else high
    (NULL included)."""
    return F.when(total < 1000, "low").when(total < 100000, "medium").otherwise("high")


def trimmed(col: Column) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(col)


def normalized_sensor(sensor_id: Column) -> Column:
    """Sensor id with edge spaces removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(sensor_id))


def finite_or_zero(x: Column) -> Column:
    """The value as double, with NULL, NaN and +/- infinity as 0."""
    d = x.cast("double")
    return (F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0))
            .otherwise(d))


def is_finite(x: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    d = x.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))
