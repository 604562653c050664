"""Structured Streaming jobs over the live sensor feed.

The feed is a folder of Parquet files written in arrival (received_at) order.
Every job keeps its progress in a checkpoint folder, so a restart resumes after
the last committed micro-batch, and every sink is idempotent per micro-batch, so
a batch replayed after a failure neither loses nor repeats rows:

* ingest: ``foreachBatch`` appends only records whose id the day-partitioned
  table does not hold yet (an anti-join pruned to the batch's days);
* traffic monitor: streams the ingested table (one row per record) through a
  watermarked window aggregation into the exactly-once file sink, each window
  once, when it is final;
* port-scan and alert counters: records are kept once in a day-partitioned table
  as above, and each batch recomputes only the windows it touched and appends
  them, tagged with the batch id, to a result log; the current result is the
  latest entry per window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from flowlens.functions.features import normalized_sensor
from flowlens.operators.live import first_delivery
from flowlens.schemas import LIVE_FLOW_SCHEMA
from flowlens.session import use_utc

LIVE_COLUMNS = [f.name for f in LIVE_FLOW_SCHEMA.fields]
INGESTED_SCHEMA = T.StructType(LIVE_FLOW_SCHEMA.fields + [T.StructField("day", T.DateType())])


def read_feed(spark: SparkSession, folder: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed as a stream with the declared schema (files in arrival order)."""
    use_utc(spark)
    reader = spark.readStream.schema(LIVE_FLOW_SCHEMA).option("latestFirst", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_records(records: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Append to ``table`` (partitioned by ``day``) the records whose id it lacks.

    Returns the rows appended (persisted) and their number, counted before the
    write. The anti-join reads only record_id and day of the days present in the
    batch, so the cost follows the batch, not the table. Replaying a batch
    appends nothing twice.
    """
    spark = records.sparkSession
    existing = _read_if_exists(spark, table)
    new = records
    if existing is not None:
        days = batch_days(records)
        current = existing.where(F.col("day").isin(days)).select("record_id", "day")
        new = records.join(current, ["record_id", "day"], "left_anti")
    new = new.persist()
    appended = new.count()
    new.write.mode("append").partitionBy("day").parquet(table)
    return new, appended


def batch_days(records: DataFrame) -> list:
    """The calendar days a batch touches (a handful of values per micro-batch), used
    to prune the day partitions a batch must read."""
    return [r["day"] for r in records.select("day").distinct().collect()]


def _batch_records(batch: DataFrame) -> DataFrame:
    """Earliest delivery per record within a micro-batch, sensor id normalised, day added."""
    rows = batch.withColumn("sensor_id", normalized_sensor(F.col("sensor_id")))
    return first_delivery(rows).withColumn("day", F.to_date("stime"))


class IngestBatch:
    """foreachBatch body of the ingest job: deduplicate into the day-partitioned table
    and log rows in, rows written and repeat deliveries dropped per batch.

    Each row keeps the id of the batch that wrote it. The rows written are counted in
    the table, so that a batch replayed after its write still logs their true number.
    """

    def __init__(self, table: str, progress: str):
        self.table = table
        self.progress = progress

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows_in = batch.count()
        records = _batch_records(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        new, _ = append_new_records(records, self.table)
        stored = spark.read.parquet(self.table).where(F.col("day").isin(batch_days(records)))
        written = stored.where(F.col("batch_id") == batch_id).count()
        new.unpersist()
        records.unpersist()
        spark.createDataFrame([(batch_id, rows_in, written, rows_in - written)],
                              "batch_id long, rows_in long, rows_written long, dropped long") \
            .coalesce(1).write.mode("append").parquet(self.progress)


def start_ingest(spark: SparkSession, feed: str, table: str, checkpoint: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Stream the feed into a deduplicated, day-partitioned Parquet table."""
    stream = read_feed(spark, feed, glob, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(IngestBatch(table, f"{table}_progress"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested records, columns in feed order plus ``day``."""
    return spark.read.parquet(table).select(*LIVE_COLUMNS, "day")


def dropped_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Repeat deliveries dropped per micro-batch.

    A replayed batch logs again, with the same counts.
    """
    return (spark.read.parquet(f"{table}_progress").groupBy("batch_id")
            .agg(F.max("rows_in").alias("rows_in"), F.max("rows_written").alias("rows_written"))
            .withColumn("dropped", F.col("rows_in") - F.col("rows_written")))


def traffic_windows(records: DataFrame, window: str = "5 minutes", lateness_minutes: int = 60,
                    watermark: str = "2 hours") -> DataFrame:
    """Flows and bytes per (window of stime, proto), counting a record only when it
    arrived by window end + ``lateness_minutes``.

    ``records`` holds one row per record (the ingested table). The event-time
    column is the window's deadline: a record only counts when received_at <=
    deadline, and records arrive in received_at order, so once the watermark
    (``watermark`` behind the latest deadline seen) passes a deadline, no more
    records can count for that window and it is emitted, once.
    """
    w = F.window("stime", window)
    windowed = (records.select("received_at", "proto", "sbytes", "dbytes",
                               w.start.alias("window_start"), w.end.alias("window_end"))
                .withColumn("deadline", F.col("window_end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
                .where(F.col("received_at") <= F.col("deadline")))
    return (windowed.withWatermark("deadline", watermark)
            .groupBy("deadline", "window_start", "proto")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.sum(F.col("sbytes") + F.col("dbytes")).cast("long").alias("bytes"))
            .select("window_start", "proto", "flows", "bytes"))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested-records table as a stream: each appended file once, in order."""
    return spark.readStream.schema(INGESTED_SCHEMA).option("basePath", table).parquet(table)


def start_traffic_monitor(spark: SparkSession, records_table: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Stream the ingested records (one row per record) into final traffic windows,
    written by the exactly-once file sink."""
    writer = (traffic_windows(read_ingested(spark, records_table)).writeStream.format("parquet")
              .outputMode("append").option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class WindowedRecordsBatch:
    """foreachBatch body shared by the port-scan and alert counters.

    Keeps each record once in ``records`` (prepared by ``prepare``), recomputes the
    windows the batch touched with ``summarize`` over all their records, and
    appends those windows with the batch id to ``results``.
    """

    def __init__(self, records: str, results: str, keys: list[str],
                 prepare: Callable[[DataFrame], DataFrame],
                 summarize: Callable[[DataFrame], DataFrame]):
        self.records, self.results, self.keys = records, results, keys
        self.prepare, self.summarize = prepare, summarize

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepared = self.prepare(_batch_records(batch)).persist()
        new, _ = append_new_records(prepared, self.records)
        # Windows of every record in the batch, not only the new ones: a batch
        # replayed after its records were stored still refreshes its windows.
        touched = prepared.select(*self.keys, "day").distinct()
        days = batch_days(prepared)
        all_records = spark.read.parquet(self.records).where(F.col("day").isin(days))
        same = [all_records[k].eqNullSafe(touched[k]) for k in (*self.keys, "day")]
        affected = all_records.join(touched, reduce(and_, same), "left_semi")
        (self.summarize(affected).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(self.results))
        new.unpersist()
        prepared.unpersist()


def latest_results(spark: SparkSession, results: str, keys: list[str]) -> DataFrame:
    """Current result per window key: its entry from the latest micro-batch."""
    log = spark.read.parquet(results)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .drop("_n", "batch_id"))


def _port_scan_records(records: DataFrame) -> DataFrame:
    return records.select("record_id", "day", F.trim("srcip").alias("srcip"), "dstip", "dsport",
                          F.window("stime", "1 minute").start.alias("window_start"))


def port_scan_summary(records: DataFrame, min_pairs: int = 100) -> DataFrame:
    """Per (minute window, source): distinct (dstip, dsport) pairs and records;
    only sources reaching ``min_pairs``. NULL source, host or port is ignored."""
    usable = records.where(F.col("srcip").isNotNull() & F.col("dstip").isNotNull()
                           & F.col("dsport").isNotNull())
    return (usable.groupBy("window_start", "srcip")
            .agg(F.countDistinct("dstip", "dsport").alias("pairs"),
                 F.count(F.lit(1)).alias("flows"))
            .where(F.col("pairs") >= min_pairs))


def start_port_scan_detector(spark: SparkSession, feed: str, work: str, checkpoint: str,
                             glob: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True, min_pairs: int = 100) -> StreamingQuery:
    """Stream the feed and keep port-scan alerts per (minute window, source) current."""
    body = WindowedRecordsBatch(f"{work}/records", f"{work}/alerts", ["window_start", "srcip"],
                                _port_scan_records, lambda r: port_scan_summary(r, min_pairs))
    writer = (read_feed(spark, feed, glob, max_files_per_trigger).writeStream
              .foreachBatch(body).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alert_summary(scored: DataFrame) -> DataFrame:
    """Records and predicted attacks per (five-minute window, sensor)."""
    return scored.groupBy("window_start", "sensor_id").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("prediction") == 1).cast("long").alias("alerts"))


def start_alert_counter(spark: SparkSession, feed: str, work: str, checkpoint: str,
                        score: Callable[[DataFrame], DataFrame], glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Score each record once as it arrives (kept in ``work/scores``) and keep
    alert counts per (five-minute window, sensor) current.

    ``score`` maps records to the same rows with ``probability`` and
    ``prediction`` added (a column expression over the saved model).
    """
    def prepare(records: DataFrame) -> DataFrame:
        return score(records).withColumn("window_start", F.window("stime", "5 minutes").start)

    body = WindowedRecordsBatch(f"{work}/scores", f"{work}/alerts", ["window_start", "sensor_id"],
                                prepare, alert_summary)
    writer = (read_feed(spark, feed, glob, max_files_per_trigger).writeStream
              .foreachBatch(body).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
