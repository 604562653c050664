"""The trie of conversation prefixes: which conversations begin alike, and what sharing would save.

Each prefix of a conversation gets a digest. A count-min sketch of all digests tells how often each
occurs at most. Where it says once, no other conversation shares the prefix or any longer one, so the
rest of the conversation is a chain of its own that needs no comparing. Only prefixes that may be
shared are grouped exactly.

Totals over subtrees need no walk through the tree: each node counts for the smallest of its
conversations, which adds up its own nodes from the end to each of its prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import saved
from flowlens.llm.turns import joined_digests, numbered, running

#: Cells of each of the sketch's two rows per prefix. Four leave about one false alarm in twenty.
CELLS_PER_PREFIX = 4
#: The sketch grows with the data up to this many cells a row, of which 32 MB reach each executor.
#: Beyond that, more prefixes are grouped than need be, with the same result.
MAX_CELLS = 1 << 27
SLICE_CELLS = 1 << 19
NODE = ["high", "low"]


@dataclass
class PrefixTrie:
    """``nodes``: one row per distinct prefix. ``ends``: the node (high, low) at which each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def _cells(batch: pa.RecordBatch, cells: int) -> list[np.ndarray]:
    return [batch.column(name).to_numpy().view(np.uint64) % np.uint64(cells) for name in NODE]


def _count(cells: int):
    """One task's sketch as two bit maps: cells met at least once, and more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row, found in enumerate(_cells(batch, cells)):
                cell, n = np.unique(found, return_counts=True)
                counts[row, cell] = np.minimum(counts[row, cell] + np.minimum(n, 2), 2)
        for at, part in enumerate(np.split(counts.reshape(-1), 2 * cells // min(cells, SLICE_CELLS))):
            if part.any():
                maps = [pa.array([np.packbits(part >= k).tobytes()], pa.binary()) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), *maps], ["slice", "once", "twice"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for at, *maps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, twice = (np.frombuffer(x, np.uint8) for x in maps)
            if at in sums:
                a, b = sums[at]
                once, twice = once | a, twice | b | (once & a)
            sums[at] = once, twice
    for at, (_, twice) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([twice.tobytes()], pa.binary())], ["slice", "twice"])


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``alone``: the sketch estimates that the prefix occurs once, so it does."""
    wanted = max(1, prefixes.count()) * CELLS_PER_PREFIX
    cells = min(MAX_CELLS, 1 << max(10, math.ceil(math.log2(wanted))))
    parts = prefixes.select(*NODE).mapInArrow(_count(cells), "slice int, once binary, twice binary")
    merged = parts.repartition("slice").mapInArrow(_merge, "slice int, twice binary")
    bits = np.zeros(2 * cells // 8, np.uint8)  # bounded by MAX_CELLS
    size = min(cells, SLICE_CELLS) // 8
    for row in merged.toLocalIterator():
        bits[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = sketch.value.reshape(2, -1)
        for batch in batches:
            alone = np.zeros(len(batch), bool)
            for row, cell in enumerate(_cells(batch, cells)):
                alone |= (twice[row, cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], [*batch.schema.names, "alone"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(run, f"{kinds}, alone boolean")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per prefix: its digest, that of the prefix before it, and the length of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = numbered(turns, {"high": F.xxhash64(role, text), "low": F.xxhash64(text, F.lit(1), role), "chars": F.length(text).cast("long")})
    placed = placed.withColumns({"high": F.xxhash64("high", "place"), "low": F.xxhash64("place", "low")})
    xor = Column.bitwiseXOR
    digests = running(placed.withColumnsRenamed({"high": "own_high", "low": "own_low"}), ["place"],
                      {"high": F.col("own_high"), "low": F.col("own_low")}, F.bit_xor, xor)
    return digests.select("conv_id", "stretch", "place", "chars", *NODE,
                          xor(F.col("high"), F.col("own_high")).alias("up_high"), xor(F.col("low"), F.col("own_low")).alias("up_low"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns. Columns: ``high`` and ``low`` (its digest),
    ``conv_id`` (the smallest of its conversations), ``depth`` (0 for the root), ``parent_conv_id`` (the
    parent's ``conv_id``; NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in its subtree) and ``saved_chars`` (characters that its subtree's nodes need not repeat).

    NULL roles and texts count as empty. ``conversations`` lists further conv_ids, which have no turns
    and end at the root. Repeated rows are repeated turns. Other columns are ignored. Without any
    conversation there are no nodes.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    screened = saved(_screened(prefixes), "screened")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    reach = saved(ids.distinct().join(screened.groupBy("conv_id").agg(
        F.max("place").alias("n_turns"), F.min(F.when(F.col("alone"), F.col("place"))).alias("tail")), "conv_id", "left")
        .withColumn("n_turns", F.coalesce("n_turns", F.lit(0))), "reach")

    placed = screened.drop("alone").join(reach, "conv_id")
    shared = saved(placed.where("tail is null or place < tail"), "shared")
    tails = placed.where("place >= tail")
    up = ["up_high", "up_low"]
    grouped = saved(shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("first"), F.max("place").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), *[F.max(c).alias(c) for c in up]), "nodes")
    heads = tails.where("place = tail")
    children = grouped.select(*up).union(heads.select(*up)).groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(grouped.join(children.withColumnsRenamed({"up_high": "high", "up_low": "low"}), NODE, "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    met = shared.join(nodes.select(*NODE, "first", "n_convs", "n_children"), NODE)
    own = F.col("conv_id") == F.col("first")
    met = saved(met.select(
        "conv_id", "stretch", "place", "tail", *NODE, "first",
        F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("chars"),
        F.when(F.col("place") == F.col("tail") - 1, 1).when((F.col("n_children") == 0) & own, 1).otherwise(0).alias("leaf")), "met")
    below = running(met, ["place"], {"saved_chars": F.col("chars"), "n_leaves": F.col("leaf")}, backwards=True)
    sums = below.groupBy(*NODE).agg(F.sum("saved_chars").alias("saved_chars"), F.sum("n_leaves").alias("n_leaves"))

    everyone = reach.agg(F.min("conv_id"), F.count(F.lit(1)), F.count("tail"), F.max("n_turns")).first()
    leaves, chars = nodes.agg(F.count_if(F.col("n_children") == 0), F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("chars")), F.lit(0))).first()
    top, n_convs, n_tails, longest = everyone
    n_first = children.where("up_high = 0 and up_low = 0").agg(F.coalesce(F.sum("n_children"), F.lit(0))).first()[0]
    columns = "high long, low long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
    root = turns.sparkSession.createDataFrame(
        [(0, 0, top, 0, None, n_convs, n_first, leaves + n_tails if longest else 1, chars)] if n_convs else [], columns)

    parents = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("first").alias("parent"))
    inner = nodes.join(sums, NODE).join(parents, up, "left").select(
        *NODE, F.col("first").alias("conv_id"), "depth", F.coalesce("parent", F.lit(top)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_chars")
    number = lambda c: F.lit(c).cast("long")
    begun = met.where("place = tail - 1").select("conv_id", F.col("first").alias("parent"))
    parent: Column = F.when(F.col("place") > F.col("tail"), F.col("conv_id")).otherwise(F.coalesce("parent", F.lit(top)))
    chains = tails.join(begun, "conv_id", "left").select(
        *NODE, "conv_id", F.col("place").alias("depth"), parent.alias("parent_conv_id"), number(1).alias("n_convs"),
        (F.col("place") < F.col("n_turns")).cast("long").alias("n_children"), number(1).alias("n_leaves"), number(0).alias("saved_chars"))
    last = placed.where("place = n_turns").select(*NODE, "conv_id")
    ends = last.union(reach.where("n_turns = 0").select(number(0), number(0), "conv_id"))
    return PrefixTrie(root.unionByName(inner).unionByName(chains), ends)


def trie_report(trie: PrefixTrie) -> DataFrame:
    """The nodes with a digest of the conversations that end there (their ids in order, joined by commas)."""
    ends = joined_digests(trie.ends.withColumn("piece", F.col("conv_id").cast("string")), NODE, ["conv_id"], ",")
    return trie.nodes.join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
