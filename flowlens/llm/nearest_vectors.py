"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random Gaussian directions and cut into steps, several directions to a
table. A query visits its own bucket of each table and then the neighbouring ones in the order in
which they most likely hold near vectors, judged by how close the query lies to each border.
All vectors of the visited buckets are compared exactly, bucket by bucket, and the best are merged.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved

NEIGHBOURS = 20
QUERY_EVERY = 20
TABLES, DIRECTIONS, STEP, PROBES = 4, 3, 1.2, 17
#: Vectors of one bucket that are compared in one task; larger buckets are split.
BUCKET_ROWS = 20_000
SEED = 5


def _projected(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Positions (row, table, direction) in steps.

    An extra component makes all vectors equally long, so that the largest inner product is the
    smallest distance.
    """
    unit = vectors / longest
    extra = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(1)))[:, None]
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((vectors.shape[1] + 1, TABLES * DIRECTIONS))
    offsets = rng.random(TABLES * DIRECTIONS)
    return (np.hstack([unit, extra]) @ directions / STEP + offsets).reshape(len(vectors), TABLES, DIRECTIONS)


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the table and its cells."""
    number = np.broadcast_to(np.arange(TABLES), cells.shape[:-1]).astype(np.int64)
    for k in range(DIRECTIONS):
        number = number * 4096 + cells[..., k].astype(np.int64) + 2048
    return number


def _probes(at: np.ndarray) -> np.ndarray:
    """Buckets (row, table, probe) by estimated success: a border's squared distance counts against crossing it."""
    cell = np.floor(at)
    below = at - cell
    moves = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
    cost = np.where(moves == 0, 0, np.where(moves < 0, below[:, :, None, :], 1 - below[:, :, None, :]) ** 2).sum(-1)
    best = np.argsort(cost, axis=-1, kind="stable")[..., :PROBES]
    return _bucket_of_probes(cell, moves[best])


def _bucket_of_probes(cell: np.ndarray, moves: np.ndarray) -> np.ndarray:
    cells = cell[:, :, None, :] + moves
    return np.stack([_bucket(cells[:, :, p]) for p in range(moves.shape[2])], axis=2)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both: vec_id, embedding) by inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the smaller id. A
    vector is no neighbour of its own id. Vectors that are NULL, zero or hold NULL or non-finite
    components take no part; repeated rows count once. All vectors need the same length. A query that
    visited buckets with fewer than ``k`` vectors is compared with every bucket of one table.
    """
    finite = lambda v: F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & finite("v") & F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id"])
    known, asked = saved(usable(vectors), "vectors"), saved(usable(queries), "queries")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    longest = known.union(asked).agg(F.max(length)).first()[0]

    def place(probe: bool):
        def run(frames):
            for frame in frames:
                if len(frame):
                    at = _projected(np.array(frame["v"].tolist()), longest or 1.0)
                    frame["bucket"] = list((_probes(at) if probe else _bucket(np.floor(at))).reshape(len(frame), -1))
                    yield frame[["vec_id", "v", "bucket"]]
        return lambda df: df.mapInPandas(run, "vec_id long, v array<double>, bucket array<long>").select(
            "vec_id", "v", F.explode("bucket").alias("bucket"))

    index = saved(place(False)(known), "buckets")
    parts = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("parts"))
    split = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")

    def best(key, queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(bucket):
            bucket = bucket.sort_values("vec_id")
            ids, matrix = bucket["vec_id"].to_numpy(), np.array(bucket["v"].tolist())
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                scores = np.array(some["v"].tolist()) @ matrix.T
                for query, row in zip(some["vec_id"], scores, strict=True):
                    row[ids == query] = -np.inf
                    limit = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    top = np.flatnonzero((row >= limit) & (row > -np.inf))
                    top = top[np.argsort(-row[top], kind="stable")][:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": row[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def search(visits: DataFrame) -> DataFrame:
        spread = visits.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        found = spread.groupBy("bucket", "part").cogroup(split.groupBy("bucket", "part")).applyInPandas(
            best, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = saved(search(place(True)(asked)), "neighbours")
    few = asked.join(first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if not few.isEmpty():
        table = index.where(F.col("bucket") < 4096 ** DIRECTIONS).select("bucket").distinct()
        rest = search(saved(few.crossJoin(table).select("vec_id", "v", "bucket"), "visits"))
        first = first.join(few.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return first.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
