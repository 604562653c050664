"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenise.

STAGES lists the stages in order. Each takes the documents that the one before has kept, and all
but the last return them with the same columns. ``run`` writes each stage's result under
``spark.checkpoint.dir`` and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_bpe import RANKS_FILE, token_digests
from flowlens.llm.decontamination import contaminated
from flowlens.llm.fuzzy_lines import without_repeated_lines
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.tables import read_table, saved
from flowlens.llm.toxicity import held_out, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't scored as toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each repeated line in its first place only."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = saved(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "near_duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    gone = saved(found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number and digests of ids and decoded text."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
