"""Upserting batches of live records into a table keyed by record id.

The table is a folder: ``data`` holds the rows of each merge by day, ``log`` names for each day
the merge that wrote it last. A merge writes whole new versions of the days that it touches and
then adds one file to ``log``, which makes all of them current at once. Until then, readers see
the table as it was. Older versions stay until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flowlens.operators.live import first_delivery

LOG_SCHEMA = "day date, merge string, version long"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")
    except AnalysisException:
        return None


def merged_rows(spark: SparkSession, table: str, days: list | None = None) -> DataFrame | None:
    """The current rows of ``table`` with their ``day``, of ``days`` only if given; None if there are none."""
    log = _log(spark, table)
    if log is None:
        return None
    current = log.groupBy("day").agg(F.max_by("merge", "version").alias("merge"))
    if days is not None:
        current = current.where(F.col("day").isin(days))
    paths = [f"{table}/data/merge={r['merge']}/day={r['day']}" for r in current.collect()]
    return spark.read.option("basePath", f"{table}/data").parquet(*paths).drop("merge") if paths else None


def merge_latest(batch: DataFrame, table: str) -> None:
    """Merge ``batch`` into ``table``, keeping per record_id the delivery with the latest received_at.

    Only the days the batch touches are read and rewritten. A merge that fails at any point leaves
    the table as it was. Merging the same batch again changes nothing, and the result does not
    depend on how the deliveries were cut into batches. One merge may run at a time.
    """
    spark, columns = batch.sparkSession, batch.columns
    rows = batch.withColumn("day", F.to_date("stime"))
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    if not days:
        return
    current = merged_rows(spark, table, days)
    if current is not None:
        rows = current.select(*columns, "day").unionByName(rows)
    merge = f"m{uuid.uuid4().hex}"
    first_delivery(rows, latest=True).select(*columns, "day").write.partitionBy("day").parquet(f"{table}/data/merge={merge}")
    log = _log(spark, table)
    version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
    spark.createDataFrame([(day, merge, version) for day in days], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/log")
