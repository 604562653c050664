"""Cleaning operators: split tagging, unions, column naming, exact-repeat removal,
missing-value filling, casting and surrogate ids.

All are narrow projections except ``dedup_flows``, which shuffles once on the
hash of the whole row (with map-side combining, so heavily repeated rows are
collapsed before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.schemas import numeric_columns, string_columns


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip, lower-case and replace spaces with underscores in column names.

    Raises ValueError when two columns would end up with the same name.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalising: {dupes}")
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def tag_split(df: DataFrame, split: str) -> DataFrame:
    """Add ``dataset_split`` naming the file the rows came from, as the first column."""
    return df.select(F.lit(split).alias("dataset_split"), *df.columns)


def union_splits(train: DataFrame, test: DataFrame, by_name: bool = True) -> DataFrame:
    """Bag union of the two split-tagged exports.

    By name by default; ``by_name=False`` unions by position, which silently mixes
    columns when the two files order them differently.
    """
    return train.unionByName(test) if by_name else train.union(test)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a frame is NULL there."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def dedup_flows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal on every column (or on ``subset``).

    NULL equals NULL and NaN equals NaN, but NULL differs from 0, so near copies
    survive. Run it before filling missing values to keep that distinction.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """NULL and NaN become ``value`` in integer and floating columns; infinity stays."""
    cols = numeric_columns(df.schema)
    return df.fillna(value, subset=cols) if cols else df


def fill_strings(df: DataFrame, value: str = "unknown") -> DataFrame:
    """NULL becomes ``value`` in text columns; '-', '' and ' ' stay as they are."""
    cols = string_columns(df.schema)
    return df.fillna(value, subset=cols) if cols else df


def stamp_load_time(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``load_timestamp``: the run time, or a fixed time given as a Column."""
    stamp = at if at is not None else F.current_timestamp()
    return df.withColumn("load_timestamp", stamp.cast(T.TimestampType()))


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def cast_numbers(df: DataFrame, doubles: Sequence[str], ints: Sequence[str] = ("label",),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Cast columns to double (``doubles``) and int (``ints``) leniently, then fill.

    Text that does not parse becomes NULL rather than failing the job; NULL and NaN
    then become 0, infinity stays. Integers are parsed through double so that
    '1.0' reads as 1. Absent columns become 0. ``keep`` columns pass through
    unchanged, NULLs included.
    """
    present = set(df.columns)
    out = []
    for c in doubles:
        val = F.col(c).try_cast("double") if c in present else F.lit(None).cast("double")
        out.append(F.coalesce(F.nanvl(val, F.lit(None).cast("double")), F.lit(0.0)).alias(c))
    for c in ints:
        if c in present:
            val = F.col(c).try_cast("double").try_cast("int")
        else:
            val = F.lit(None).cast("int")
        out.append(F.coalesce(val, F.lit(0)).alias(c))
    for c in keep:
        out.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    return df.select(*out)


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique long id per row.

    Unique but neither dense nor stable across re-partitioning: call it straight
    after a scan (no shuffle in between, so a recomputed partition gets the same
    ids) and persist the result before relying on the ids.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def clean_flows(train: DataFrame, test: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The cleaning stage of the daily ETL.

    Tags each export with its split, unions them, drops exact repeats (split and id
    included, so the same flow in both files stays twice), fills missing numbers
    with 0 (label included) and missing text with 'unknown', and stamps the load
    time. Output: dataset_split, load_timestamp, then every source column.
    """
    merged = union_splits(tag_split(train, "train"), tag_split(test, "test"))
    deduped = dedup_flows(normalize_columns(merged))
    filled = fill_strings(fill_numeric(deduped))
    stamped = stamp_load_time(filled, load_time)
    source_cols = [c for c in stamped.columns if c not in ("dataset_split", "load_timestamp")]
    return stamped.select("dataset_split", "load_timestamp", *source_cols)


def filter_flows(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given values, e.g. ``dataset_split="train"``.

    Plain column predicates, so Catalyst pushes them into the scan (and prunes
    lake partitions when they name a partition column).
    """
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)
