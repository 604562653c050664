"""Remove passages that occur more than once, within a text or across texts.

A passage is a window of so many consecutive words. Comparing every window with all others would
move one row for each word of the corpus. Instead, shorter runs of words, the anchors, are hashed
only where a text's word number, modulo a period, belongs to a difference cover: whatever the
distance between two copies of a passage, both have an anchor at the same place inside. Around
anchors that occur more than once, the passages are then hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved
from flowlens.llm.words import CASED_LETTERS, mix, run_hashes, text_bytes, word_hashes

WINDOW_WORDS = 35
#: Every number below PERIOD is the difference of two of these, modulo PERIOD.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
#: Text that is hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 23

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the hashes of their words and where each text's words start."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(1))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            part = batch.slice(at, end - at)
            words, starts, _ = word_hashes(*text_bytes(part.column(1)), IS_WORD, letters=CASED_LETTERS)
            yield part, words, starts
            at = end


def _rows(part: pa.RecordBatch, starts: np.ndarray, chosen: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per chosen word number: its document, its place there and the hash of the run it begins.

    Runs that occur several times among these texts are known to be ``repeated``. One of them asks for
    others elsewhere by its hash; the rest get numbers of their own, so that no run, however common, fills a task.
    """
    ids = part.column(0).to_numpy(zero_copy_only=False)
    row = np.searchsorted(starts, chosen, "right") - 1
    once = np.zeros(len(ids), bool)
    once[np.unique(ids, return_index=True)[1]] = True  # repeated rows are one document
    chosen, row = chosen[once[row]], row[once[row]]
    run = hashes[chosen]
    _, first, group, times = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[group] > 1
    doc, at = ids[row], chosen - starts[row]
    rest = repeated.copy()
    rest[first] = False
    own = mix(doc.astype(np.int64).view(np.uint64) + mix(at.astype(np.uint64))).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(at.astype(np.int32)), pa.array(np.where(rest, own, run)), pa.array(repeated)], ["doc", "at", "run", "repeated"])


def _begins(starts: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether a run of ``size`` words that begins there ends in the same text."""
    begins = np.zeros(int(starts[-1]), bool)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        begins[a:max(a, b - size + 1)] = True
    return begins


def _anchors(window: int):
    size = window - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, starts in _slices(batches):
            place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
            # Texts without room for a window need no anchors.
            room = np.repeat(np.diff(starts) >= window, np.diff(starts))
            chosen = np.flatnonzero(_begins(starts, size) & covered[place % PERIOD] & room)
            yield _rows(part, starts, chosen, run_hashes(words, size))
    return run


def _around(window: int):
    """The windows that hold one of the anchors in the third column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, starts in _slices(batches):
            steps = np.zeros(len(words) + 1, np.int32)
            for start, anchors in zip(starts, part.column(2), strict=False):
                places = anchors.values.to_numpy()
                np.add.at(steps, start + np.maximum(places - PERIOD + 1, 0), 1)
                np.add.at(steps, start + places + 1, -1)
            chosen = np.flatnonzero((np.cumsum(steps)[:-1] > 0) & _begins(starts, window))
            yield _rows(part, starts, chosen, run_hashes(words, window))
    return run


def _cut(window: int):
    """Each text's number of words, number of removed words, and the words left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                if found.is_valid:
                    places = np.unique(found.values.to_numpy())
                    np.add.at(gone, places, 1)
                    np.add.at(gone, places + window, -1)
                stays = np.cumsum(gone)[:-1] == 0
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(w for w, stay in zip(words, stays.tolist(), strict=True) if stay) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def _repeated(runs: DataFrame, name: str) -> DataFrame:
    """Per document, the places (array ``name``) of runs that occur at more than one place."""
    same = Window.partitionBy("run")
    place = F.xxhash64("doc", "at")
    several = runs.select("doc", "at", "repeated", F.min(place).over(same).alias("low"), F.max(place).over(same).alias("high"))
    return several.where("repeated or low <> high").groupBy("doc").agg(F.collect_list("at").alias(name))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = WINDOW_WORDS) -> DataFrame:
    """Each text without the words of any ``window`` consecutive words that also occur elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one
    space. Words are runs without ASCII white space, and case counts. No copy stays, not even the
    first, and all copies are judged on the texts as given. NULL texts have no words, and texts of fewer
    than ``window`` words stay whole. Ids identify documents: repeated rows count as one document
    and have equal results. Rows without an id are told apart by their texts. ``window`` must be
    greater than the cover's period.
    """
    if window <= PERIOD:
        raise ValueError(f"passages need more than {PERIOD} words")
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "doc", F.coalesce("doc_id", F.xxhash64("text")))
    texts = rows.select("doc", "text")
    kind = "doc long, at int, run long, repeated boolean"
    anchors = saved(_repeated(texts.mapInArrow(_anchors(window), kind), "anchors"), "anchors")
    windows = texts.join(anchors, "doc").select("doc", "text", "anchors").mapInArrow(_around(window), kind)
    found = saved(_repeated(windows, "found"), "passages")
    return rows.join(found, "doc", "left").select("doc_id", "text", "found").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents after removing repeated passages."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
