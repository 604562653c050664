"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over the words and word beginnings that toxic
examples hold clearly more often than others. An inverted index over the examples keeps, for each term and
block of examples, the largest weight. The blocks that can reach the highest cosine are
searched first, and then only those that may still hold a nearer example, so the nearest
examples are exact. They vote by their nearness, and the votes are calibrated on examples
that are left out of their own vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts, read_table
from flowlens.llm.words import text_bytes, word_hashes

#: The examples of each label that are indexed at most, chosen by a hash of their ids.
EXAMPLES_PER_LABEL = 2000
#: Terms that are indexed at most, and how clearly (chi-square) each must tell the labels apart.
MAX_TERMS = 2048
MIN_CHI_SQUARE = 15
NEIGHBOURS = 20
BLOCK = 64
#: Blocks that are searched first, to know how near an example must be to matter.
FIRST_BLOCKS = 6
THRESHOLD = 0.3
BEGINNINGS = (3, 4, 5)
#: Texts whose words are hashed at once, which bounds a task's memory.
TEXTS_AT_ONCE = 256

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each text's words and word beginnings."""
    for at in range(0, len(column), TEXTS_AT_ONCE):
        words, starts, begun = word_hashes(*text_bytes(column.slice(at, TEXTS_AT_ONCE)), IS_LETTER, BEGINNINGS)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            terms = np.concatenate([words[a:b], *(x[a:b] for x in begun)]).view(np.int64)
            yield terms[terms != 0]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [np.unique(x, return_counts=True) for x in _terms(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([x for x, _ in counted], pa.list_(pa.int64())),
             pa.array([n for _, n in counted], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms", "counts"])


class ExampleIndex:
    """Inverted index over labelled examples with block maxima."""

    def __init__(self, ids, labels, vectors, terms, priors):
        """vectors: for each example its positions in ``terms`` (sorted hashes) and their counts."""
        n = len(ids)
        found = np.zeros(len(terms))
        for at, _ in vectors:
            found[at] += 1
        self.terms, self.idf = terms, np.log((n + 1) / (found + 1)) + 1
        lead = [int(at[np.argmax(self.idf[at])]) if len(at) else len(terms) for at, _ in vectors]
        order = np.argsort(lead, kind="stable")
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, float)[order]
        self.vectors = [(vectors[k][0], self.weights(*vectors[k])) for k in order]
        self.priors = np.where(self.labels == 1, priors[1], priors[0])
        blocks = -(-n // BLOCK)
        self.lists = np.zeros((len(terms), blocks * BLOCK), np.float32)
        for k, (at, w) in enumerate(self.vectors):
            self.lists[at, k] = w
        self.highest = self.lists.reshape(len(terms), blocks, BLOCK).max(2)
        self.no_terms = self.share(np.array([k for k, (at, _) in enumerate(self.vectors) if not len(at)], int), None)
        self.steps = None

    def weights(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.idf[at]
        return w / (np.sqrt((w * w).sum()) or 1)

    def share(self, who: np.ndarray, near: np.ndarray | None) -> float:
        """Toxic share of the examples ``who``, weighted by nearness and by how many rows each stands for."""
        w = self.priors[who] * (1 if near is None else near)
        return float((w * self.labels[who]).sum() / w.sum()) if len(who) and w.sum() else 0.0

    def nearest(self, at: np.ndarray, w: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of largest cosine above 0, nearest first; of equally near ones, any."""
        bounds = w @ self.highest[at]
        order = np.argsort(-bounds, kind="stable")
        who, near = np.zeros(0, int), np.zeros(0)
        for some in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = near[-1] if len(near) == NEIGHBOURS else 0
            some = some[bounds[some] > least + 1e-6]
            if len(some):
                places = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
                scores = w @ self.lists[np.ix_(at, places)]
                scores[places == but] = 0
                hit = np.flatnonzero(scores > least)
                who, near = np.concatenate([who, places[hit]]), np.concatenate([near, scores[hit]])
                best = np.lexsort((who, -near))[:NEIGHBOURS]
                who, near = who[best], near[best]
        return who, near

    def calibrate(self) -> None:
        """Learn the toxic share for each tenth of the raw votes, each example left out of its own."""
        raw = np.array([self.share(*self.nearest(at, w, but=k)) if len(at) else -1 for k, (at, w) in enumerate(self.vectors)])
        bins = np.minimum((raw * 10).astype(int), 9)
        shares = [self.share(np.flatnonzero((raw >= 0) & (bins == b)), None) if ((raw >= 0) & (bins == b)).any() else b / 10 + 0.05 for b in range(10)]
        self.steps = np.maximum.accumulate(shares)
        self.vectors = None

    def score(self, terms: np.ndarray) -> tuple[float, list[int]]:
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        at, counts = np.unique(place[self.terms[place] == terms] if len(self.terms) else place[:0], return_counts=True)
        if not len(at):
            return self.no_terms, []
        who, near = self.nearest(at, self.weights(at, counts))
        raw = self.share(who, near)
        return float(np.interp(raw, np.arange(10) / 10 + 0.05, self.steps)), self.ids[who[:3]].tolist()


def build_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index a bounded number of labelled documents (``labels``: doc_id, toxic 0 or 1)."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda y: known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL)
    chosen = pick(0).union(pick(1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").select("doc_id", "toxic", "text")
    rows = map_texts(texts.repartition("doc_id"), _example_terms, "doc_id long, toxic int, terms array<long>, counts array<long>").persist()
    try:
        used = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        n, p = max(1, sum(used.values())), used.get(1, 0)
        seen = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
            F.count(F.lit(1)).cast("double").alias("docs"), F.sum("toxic").cast("double").alias("bad"))
        apart = F.col("bad") * n - F.col("docs") * p
        spread = F.col("docs") * (n - F.col("docs")) * p * (n - p)
        strong = seen.where((spread > 0) & (apart > 0)).withColumn("chi", apart * apart * n / spread).where(F.col("chi") >= MIN_CHI_SQUARE)
        terms = np.sort(np.array([r["term"] for r in strong.orderBy(F.desc("chi"), "term").limit(MAX_TERMS).collect()], np.int64))
        kept = F.broadcast(docs.sparkSession.createDataFrame([(int(x), k) for k, x in enumerate(terms)], "term long, at int"))
        pairs = rows.select("doc_id", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("doc_id", "x.terms", "x.counts")
        vectors: dict[int, list] = {}
        for r in pairs.join(kept, pairs["terms"] == kept["term"]).select("doc_id", "at", "counts").collect():
            vectors.setdefault(r["doc_id"], []).append((r["at"], r["counts"]))
        examples = sorted({(r["doc_id"], r["toxic"]) for r in rows.select("doc_id", "toxic").collect()})
    finally:
        rows.unpersist()
    split = lambda x: tuple(np.array(c, int) for c in zip(*sorted(x), strict=True)) if x else (np.zeros(0, int), np.zeros(0, int))
    priors = [total.get(y, 0) / max(1, used.get(y, 0)) for y in (0, 1)]
    index = ExampleIndex([d for d, _ in examples], [y for _, y in examples], [split(vectors.get(d, [])) for d, _ in examples], terms, priors)
    index.calibrate()
    return index


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``evidence``.

    ``evidence`` holds the ids of the three nearest examples. A text without telling terms, an
    empty or NULL one too, gets the toxic share of such examples and no evidence. Without any
    labels every score is 0. Labels other than 0 and 1 are ignored; repeated rows stay.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [index.value.score(terms) for terms in _terms(batch.column(1))]
            score = np.array([s for s, _ in scored], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)),
                 pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, score double, predicted int, evidence array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns as they were, that score below THRESHOLD."""
    index, at = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels)), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([index.value.score(x)[0] < THRESHOLD for x in _terms(batch.column(at))], pa.bool_()))

    return map_texts(docs, run, docs.schema)


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for evaluation (a fixed quarter by a checksum of the id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return toxicity_scores(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")
