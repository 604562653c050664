"""Helpers the corpus operators share: Arrow tasks of bounded memory, cutting lineage and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import run_folder

#: Bytes of the rows that an Arrow task gets at once. Spark and the task hold several copies of each batch.
BATCH_BYTES = 4 << 20


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_texts(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with batches of about BATCH_BYTES, however long the texts are.

    Sets this limit for the session, as Spark reads it when the result is computed.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at files that outlive any executor, and gives the planner
    the table's real size, so that it broadcasts only what is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (src, dst).

    Returns ``node`` and ``component``, the smallest node that it reaches; nodes
    without edges don't appear. Alternates two steps that hang every node on the
    smallest neighbour it knows of ("large star" and "small star"), until nothing
    changes; the number of steps grows with the logarithm of the longest path. Hubs
    with very many edges are combined before each shuffle and split by skew joins.
    """
    def hang(pairs: DataFrame, keep_larger: bool) -> DataFrame:
        lowest = pairs.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        joined = pairs.join(lowest, "src")
        if keep_larger:
            return joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        ends = joined.select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        return ends.where("src <> dst")

    def print_of(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()

    down = [F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")]
    now = saved(edges.where("src <> dst").select(*down).distinct(), "edges")
    before, seen = None, print_of(now)
    while seen != before:
        both = now.union(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = hang(both, keep_larger=True).distinct()
        now = saved(hang(larger, keep_larger=False).distinct(), "edges")
        before, seen = seen, print_of(now)
    hung = now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return hung.union(now.select("dst", "dst").distinct().toDF("node", "component"))


def united(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``grouped`` (node, component) after further ``links`` (src, dst) between them.

    Only these links, each between whole components, are followed.
    """
    def placed(edges: DataFrame, end: str) -> DataFrame:
        own = grouped.select(F.col("node").alias(end), "component")
        return edges.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")

    joined = saved(components(placed(placed(links, "src"), "dst")), "united")
    lowest = joined.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    moved = grouped.join(lowest, "component", "left").select("node", F.coalesce("lowest", "component").alias("component"))
    return moved.union(joined.join(grouped, "node", "left_anti"))
