"""Near-duplicate documents by bottom-k MinHash sketches.

A document is the set of its distinct five-word shingles, hashed once. Its sketch is
the k smallest of these hashes. Inverted lists from retained hash to documents propose
pairs, the k smallest hashes of two sketches' union estimate their similarity, and the
pairs left are confirmed on the full sets. Documents joined by links form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import components, read_table, saved, united
from flowlens.llm.words import mix, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PCT = 75
SKETCH_SIZE = 64
#: The share of a sketch that two similar documents have in common at least. At similarity 0.75 the
#: expected share is 0.75 or more; half is 4.6 standard deviations below that for 64 values.
COMMON_SHARE = 0.5
#: How far an estimate may lie below the threshold before a pair is dropped unconfirmed: 5 deviations.
ESTIMATE_SLACK = 0.27
#: Central documents of each inverted list with which all of the list is compared at first.
PIVOTS = 4

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    """Each row's id and the sorted distinct shingle hashes of its text."""
    words, starts, _ = word_hashes(*text_bytes(batch.column(1)), IS_WORD)
    for k, doc in enumerate(batch.column(0)):
        yield doc, np.unique(shingle_hashes(words[starts[k]:starts[k + 1]], SHINGLE_WORDS))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, sketches = [], [], [], []
        for _, found in _sets(batch):
            sizes.append(len(found))
            low.append(int(found.sum()))
            high.append(int(mix(found.view(np.uint64)).sum().view(np.int64)))
            sketches.append(found[:SKETCH_SIZE])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_low", "set_high", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([found for _, found in _sets(batch)], pa.list_(pa.int64()))],
            ["doc_id", "shingles"])


def _rare_postings(reps: DataFrame) -> DataFrame:
    """Inverted lists (value, doc_id, n_shingles, common) that hold each pair of similar documents together at least once.

    Two similar documents share at least COMMON_SHARE of a sketch, so they share one of
    the rarest values that make up the rest of it and one more. Only these are listed.
    Passages that very many documents have are thus listed only for documents that hold
    little else. Values of one document alone come first and need no list. ``common`` is
    high for documents whose values many others have, such as the original of many copies.
    """
    values = reps.select("doc_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    own = Window.partitionBy("doc_id")
    listed = values.join(shared, "value").withColumns({
        "common": F.sum("docs").over(own),
        "place": F.row_number().over(own.orderBy("docs", "value")) + F.col("size") - F.count(F.lit(1)).over(own),
    })
    return listed.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * COMMON_SHARE) + 1).select(
        "value", "doc_id", "n_shingles", "common")


def _links(pairs: DataFrame, reps: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose estimated and then exact similarity reaches the threshold."""
    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        side = lambda end, name: table.select(F.col("doc_id").alias(end), F.col(column).alias(name))
        return pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst")

    union = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH_SIZE)
    near = both(pairs, reps, "sketch").withColumn("u", union).where(
        F.size(F.array_intersect("u", F.array_intersect("a", "b")))
        >= F.size("u") * (SIMILARITY_PCT / 100 - ESTIMATE_SLACK)).select("src", "dst")
    common = both(near, sets, "shingles").select(
        "src", "dst", (F.size("a") + F.size("b")).alias("sizes"), F.size(F.array_intersect("a", "b")).alias("common"))
    return common.where(100 * F.col("common") >= SIMILARITY_PCT * (F.col("sizes") - F.col("common"))).select("src", "dst")


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def _unlinked_pairs(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) in different components that may yet be similar.

    Only documents of lists that hold several components are asked. Their full sets are
    ordered by how rare each shingle is among them. Of two similar sets, the larger has one of
    the smaller's rarest shingles among its own rarest, so only these are joined, and the first
    one in common leaves enough further shingles in both (``spare``). Documents that have just
    the common part of a large group of copies thus don't meet all of it.
    """
    mixed = placed.groupBy("value").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    asked = placed.join(mixed.select("value"), "value", "left_semi").select("doc_id", "component").distinct()
    shingles = saved(sets.join(asked, "doc_id").select(
        "doc_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "shingles")
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    ranked = shingles.join(shared, "shingle").withColumn(
        "spare", F.col("size") - F.row_number().over(Window.partitionBy("doc_id").orderBy("docs", "shingle")))
    rare = saved(ranked.where(F.col("docs") > 1).where(
        F.col("spare") >= F.ceil(F.col("size") * SIMILARITY_PCT / 100) - 1).drop("docs"), "rare_shingles")
    smaller = rare.where(F.col("spare") >= F.ceil(F.col("size") * 2 * SIMILARITY_PCT / (100 + SIMILARITY_PCT)) - 1).select(
        "shingle", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "component", "size", "spare")])
    met = rare.join(smaller, "shingle").where(
        (F.col("component") != F.col("x_component")) & (F.col("x_size") <= F.col("size"))
        & ((F.least("spare", "x_spare") + 1) * (100 + SIMILARITY_PCT) >= (F.col("size") + F.col("x_size")) * SIMILARITY_PCT))
    return met.select(*_ordered("doc_id", "x_doc_id")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its set size, its component and whether it is the one to keep.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach,
    its own included) and ``kept`` (its own id is that one). Words are runs without ASCII
    white space, A-Z lower-cased; a text of fewer than five words is one shingle. Texts
    that are NULL or hold no words have an empty set and no links. Ids identify documents;
    repeated rows stay, with equal results. A row without an id is kept, without a component.

    Equal sets are merged first. Each document is then compared with the pivot that shares
    most of its lists, and only if that is no link, with the other pivots. This links large groups of copies
    with about as many pairs as they have members. Where a list
    still holds several components, an exact prefix filter on the full sets finds all further pairs
    that could join two of them, so no such link is missed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_low long, set_high long, sketch array<long>"), "signatures")
    same = ["n_shingles", "set_low", "set_high"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    reps = saved(signed.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch"), "sketches")
    lists = saved(_rare_postings(reps), "postings")
    sets = saved(texts.join(lists.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                 .mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "sets")

    central = F.max(F.struct("common", "doc_id", "n_shingles"))
    pivots = lists.groupBy("value", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS))).agg(central.alias("pivot"))
    pivots = pivots.select("value", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.n_shingles").alias("pivot_shingles"))
    sizes = "n_shingles", "pivot_shingles"
    # Two sets have at most the smaller one in common, and their union is at least the larger one.
    alike = 100 * F.least(*sizes) >= SIMILARITY_PCT * F.greatest(*sizes)
    met = saved(lists.join(pivots, "value").where("doc_id <> pivot").where(alike)
                .groupBy("doc_id", "pivot").agg(F.count(F.lit(1)).alias("shared")), "met")
    closest = met.groupBy("doc_id").agg(F.max(F.struct("shared", "pivot")).getField("pivot").alias("pivot"))
    pairs = saved(closest.select(*_ordered("doc_id", "pivot")).distinct(), "pairs")
    links = saved(_links(pairs, reps, sets), "links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    others = met.join(linked, "doc_id", "left_anti").select(*_ordered("doc_id", "pivot")).distinct().join(pairs, ["src", "dst"], "left_anti")
    first = saved(pairs.union(others), "pairs")
    links = links.union(saved(_links(others, reps, sets), "links"))
    grouped = components(links)

    placed = lists.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "value", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    rest = _unlinked_pairs(saved(placed, "placed"), sets)
    more = saved(_links(rest.join(first, ["src", "dst"], "left_anti"), reps, sets), "links")
    if not more.isEmpty():
        grouped = united(grouped, more)

    of_class = classes.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("joined"))
    return signed.select("doc_id", *same).join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("joined", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("joined", "doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
