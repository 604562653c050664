"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded one by one. Longer ones are cut into overlapping chunks, which are
pre-tokenised in parallel. Where two neighbouring chunks begin a pre-token at the same place,
both go on alike, so the text can be cut there. The pieces between such cuts are then
encoded in parallel and their ids joined. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts, read_table, saved

#: How texts are split into pre-tokens: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 1 << 11
#: The end of a chunk may cut short a pre-token that depends on so many characters.
LOOKAHEAD = 4
RANKS_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), pieces


def _rank_bytes(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(df: DataFrame, ranks) -> DataFrame:
    """Replace ``text``, the last column, by ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _tokenizer(ranks.value)
        for batch in batches:
            found = [encoder.encode_to_numpy(x.as_py() or "", disallowed_special=()) for x in batch.column(batch.num_columns - 1)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
            step = max(1, len(found) * (1 << 24) // max(1, int(ends[-1])))
            for at in range(0, len(found), step):  # a batch's ids may be many
                part = found[at:at + step]
                ids = pa.ListArray.from_arrays(pa.array(ends[at:at + len(part) + 1] - ends[at], pa.int32()),
                                               pa.array(np.concatenate(part).astype(np.int32)))
                rest = [c.slice(at, len(part)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, ids], [*batch.schema.names[:-1], "ids"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes[:-1])
    return map_texts(df, run, f"{kinds}, ids array<int>")


def _chunk_starts(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Chunks of each text with an overlap on either side: doc_id, text_hash, chunk, begin, part."""
    for batch in batches:
        for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for k, at in enumerate(range(0, len(text), size)):
                begin = max(0, at - overlap)
                row = [[doc], [key], [k], [begin], [text[begin:at + size + overlap]]]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds, strict=True)],
                                                 ["doc_id", "text_hash", "chunk", "begin", "part"])


def _boundaries(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Where pre-tokens begin in the overlaps on the left and on the right of each chunk.

    After white space there is no cut, as white space is split differently at the end of a text.
    """
    split = regex.compile(SPLIT_PATTERN)
    for batch in batches:
        left, right = [], []
        for k, begin, part in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            starts = np.array([begin + m.start() for m in split.finditer(part) if not part[max(0, m.start() - 1):m.start()].isspace()], np.int64)
            starts = starts[starts < begin + len(part) - LOOKAHEAD]
            left.append(starts[starts < k * size + overlap])
            right.append(starts[starts >= (k + 1) * size - overlap])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "chunk", "left_starts", "right_starts"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text between neighbouring cuts; from the first missing cut on, the rest is one piece."""
    for batch in batches:
        for doc, key, text, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            known = [0]
            for cut in cuts or []:
                if cut is None:
                    break
                known.append(cut)
            for a, b in zip(known, [*known[1:], len(text)], strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([doc], pa.int64()), pa.array([key], pa.int64()),
                                                  pa.array([a], pa.int64()), pa.array([text[a:b]])],
                                                 ["doc_id", "text_hash", "begin", "text"])


def _encode_long(texts: DataFrame, ranks, size: int, overlap: int) -> DataFrame:
    keys = ["doc_id", "text_hash"]
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    chunks = keyed.mapInArrow(partial(_chunk_starts, size=size, overlap=overlap), "doc_id long, text_hash long, chunk long, begin long, part string")
    starts = saved(chunks.repartition(*keys, "chunk").mapInArrow(
        partial(_boundaries, size=size, overlap=overlap), "doc_id long, text_hash long, chunk long, left_starts array<long>, right_starts array<long>"
    ).dropDuplicates([*keys, "chunk"]), "boundaries")
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
    seams = starts.alias("r").join(starts.alias("l"), same("r", "l") & (F.col("l.chunk") == F.col("r.chunk") + 1)).select(
        "l.doc_id", "l.text_hash", "l.chunk", F.array_min(F.array_intersect("r.right_starts", "l.left_starts")).alias("cut"))
    cuts = seams.groupBy(*keys).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "cut"))), lambda x: x["cut"]).alias("cuts"))
    pieces = keyed.alias("t").join(cuts.alias("c"), same("t", "c"), "left").select("t.*", "c.cuts").mapInArrow(
        _pieces, "doc_id long, text_hash long, begin long, text string")
    encoded = _encode(pieces.dropDuplicates([*keys, "begin"]), ranks)
    whole = encoded.groupBy(*keys).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("begin", "ids"))), lambda x: x["ids"])).alias("ids"))
    rows = keyed.select(*keys)
    return rows.alias("t").join(whole.alias("w"), same("t", "w")).select("t.doc_id", "w.ids")


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``.

    ``ranks_path`` is a rank file on the Spark driver's machine (token in base64 and rank on each
    line). Texts of more than ``chunk_chars`` are chunked. NULL and empty texts have no ids. Repeated rows stay. A text without any place where
    chunks agree, such as one endless word, is encoded in one piece from there on.
    """
    ranks = _rank_bytes(docs.sparkSession, ranks_path)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short, long = _encode(texts.where(~is_long), ranks), texts.where(is_long)
    return short if long.isEmpty() else short.union(_encode_long(long, ranks, chunk_chars, overlap_chars))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids``, the last column, stand for."""
    ranks = _rank_bytes(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = _tokenizer(ranks.value)
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, x.values.to_pylist())) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return map_texts(encoded, run, f"{kinds}, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the text decoded from them.

    With ``keep_ids``, the ids follow as the last column.
    """
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"] * keep_ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
