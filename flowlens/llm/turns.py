"""Helpers for conversations: numbering turns, running totals along them, and digests of ordered pieces.

A conversation's turns are cut into stretches by their turn number, so that one very long
conversation is spread over many tasks. Only the totals of its stretches are put in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_TURNS = 10_000


def running(rows: DataFrame, order: Sequence[str], totals: dict[str, Column], aggregate: Callable = F.sum,
            merge: Callable = Column.__add__, backwards: bool = False) -> DataFrame:
    """Add the running ``totals`` of each conversation up to each turn, or from it on if ``backwards``.

    ``rows`` need ``conv_id`` and ``stretch``; ``order`` sorts the turns of one stretch.
    """
    way, key = (F.desc if backwards else F.asc), ["conv_id", "stretch"]
    here = Window.partitionBy(*key).orderBy(*map(way, order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy(way("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*key).agg(*[aggregate(c).alias(n) for n, c in totals.items()]).select(
        *key, *[F.coalesce(aggregate(n).over(before), F.lit(0)).alias(f"_{n}") for n in totals])
    inside = rows.select(*rows.columns, *[aggregate(c).over(here).alias(n) for n, c in totals.items()])
    return inside.join(offsets, key).select(*rows.columns, *[merge(F.col(n), F.col(f"_{n}")).alias(n) for n in totals])


def numbered(turns: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``conv_id``, ``stretch``, ``place`` (from 1, in order of turn, NULL first) and ``columns`` of each turn.

    Turns of one number are ordered by role, then text. Rows without ``conv_id`` belong to
    no conversation and are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("_turn"), *[F.coalesce(c, F.lit("")).alias(f"_{c}") for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-(1 << 62))).alias("stretch"),
        *[c.alias(n) for n, c in columns.items()])
    return running(rows, ["_turn", "_role", "_text"], {"place": F.lit(1)}).select("conv_id", "stretch", "place", *columns)


def joined_digests(pieces: DataFrame, key: Sequence[str], order: Sequence[str], separator: str) -> DataFrame:
    """``key`` and ``sha256`` (hex) of its pieces (column ``piece``) in order, joined by ``separator``.

    The pieces of a key stream through one task, which holds no more than the digest so far.
    """
    joint = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, schema = None, None, None
        row = lambda: dict(zip(key, now, strict=True)) | {"sha256": digest.hexdigest()}
        for batch in batches:
            schema = pa.schema([*[batch.schema.field(k) for k in key], ("sha256", pa.string())])
            ended = []
            for *at, piece in zip(*(batch.column(c).to_pylist() for c in [*key, "piece"]), strict=True):
                if at == now:
                    digest.update(joint)
                else:
                    if now is not None:
                        ended.append(row())
                    now, digest = at, hashlib.sha256()
                digest.update(piece.encode())
            yield pa.RecordBatch.from_pylist(ended, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.select(*key).dtypes)
    return pieces.repartition(*key).sortWithinPartitions(*key, *order).select(*key, "piece").mapInArrow(run, f"{kinds}, sha256 string")
