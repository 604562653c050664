"""Shaping rows for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.reports import attack_summary
from flowlens.schemas import WAREHOUSE_FLOW_SCHEMA


def conform_to_warehouse(df: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Fit curated rows to the warehouse flow schema.

    Columns the rows lack (the packet counts, for curated rows) become NULL,
    derived features other than ``traffic_volume`` are dropped, values are cast to
    the table's types, ``id`` is a unique surrogate and ``loaded_at`` the load time.
    Call it directly on a scan, before any shuffle, so recomputed partitions get
    the same ids.
    """
    present = set(df.columns)
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    cols = []
    for field in WAREHOUSE_FLOW_SCHEMA.fields:
        if field.name == "id":
            cols.append(F.monotonically_increasing_id().alias("id"))
        elif field.name == "loaded_at":
            cols.append(stamp.cast("timestamp").alias("loaded_at"))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def summary_rows(flows: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Attack summary rows for the summary table, with a surrogate id and refresh time."""
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    summary = attack_summary(flows)
    return summary.select(
        F.monotonically_increasing_id().alias("id"),
        "dataset_split", "attack_cat", "label", "flow_count", "avg_duration", "total_bytes",
        stamp.cast("timestamp").alias("updated_at"))
