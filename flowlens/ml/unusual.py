"""Isolation forest: how easily random cuts set a record apart from others, without any labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, SAMPLE, DEPTH = 200, 256, 8


def expected_path(n: int) -> float:
    """Mean depth at which a search among ``n`` values ends without success."""
    return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n if n > 1 else 0.0


def grow_tree(sample: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut of each inner node, and the path length of each place at full depth.

    Children of node i are 2i + 1 (below the cut) and 2i + 2. Where a leaf comes early, its cuts are
    infinite, so that all records go on to one place at full depth.
    """
    feature, cut = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
    path = np.zeros(2 ** depth)
    nodes = [(0, 0, sample)]
    while nodes:
        node, level, rows = nodes.pop()
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varying = np.flatnonzero(low < high)
        if level == depth or not len(varying):
            first = (node + 1) * 2 ** (depth - level) - 2 ** depth
            path[first] = level + expected_path(len(rows))
            continue
        feature[node] = rng.choice(varying)
        cut[node] = rng.uniform(low[feature[node]], high[feature[node]])
        below = rows[:, feature[node]] < cut[node]
        nodes += [(2 * node + 1, level + 1, rows[below]), (2 * node + 2, level + 1, rows[~below])]
    return feature, cut, path


def mean_paths(rows: np.ndarray, forest: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Mean path length of each row over all trees."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for feature, cut, path in forest:
        node = np.zeros(len(rows), np.int64)
        while node.size and node[0] < len(feature):
            node = 2 * node + 1 + (rows[every, feature[node]] >= cut[node])
        total += path[node - len(feature)]
    return total / len(forest)


def unusual_scores(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str], key: str, trees: int = TREES, seed: int = 42) -> DataFrame:
    """``id_cols`` and ``score`` (0 to 1, higher: more unusual) of each row. Features hold finite numbers.

    Values above 0 enter as logarithms. All trees draw their samples from a pool of about ``trees`` * SAMPLE rows,
    chosen by a hash of ``key``, or of all rows if there are fewer. Only this pool reaches the Spark driver.
    """
    scaled = rows.select(*id_cols, *[F.when(F.col(f) > 0, F.log1p(f)).otherwise(F.col(f)).alias(f) for f in features])
    n = scaled.count()
    share = min(1.0, trees * SAMPLE / max(n, 1))
    chosen = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)) if share < 1 else F.lit(True)
    pool = np.array([list(r) for r in scaled.where(chosen).select(*features, key).orderBy(key).drop(key).collect()]).reshape(-1, len(features))
    rng, size = np.random.default_rng(seed), min(SAMPLE, len(pool))
    forest = scaled.sparkSession.sparkContext.broadcast([grow_tree(pool[rng.choice(len(pool), size, replace=False)], rng) for _ in range(trees)] if size else [])
    usual = expected_path(size)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            values = np.column_stack([c.to_numpy(float) for c in columns])
            yield pd.Series(2 ** (-mean_paths(values, forest.value) / usual) if usual else np.full(len(values), 0.5))

    return scaled.select(*id_cols, score(*features).alias("score"))
