"""Find benchmark passages in documents with a positional inverted index.

The index lists, for each pair of neighbouring words that a benchmark item has, the documents
and positions that hold it (single words for items of one word). Each window of an item is
looked up by its rarest pair; the lists of its second rarest pair, shifted by the distance between the two, must name the same alignment. What is
left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved

WINDOW_WORDS = 10
#: A word is a run of ASCII digits and letters and of all characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(word: Column) -> Column:
    """Lower-case A-Z only; most words need no change, which a plain ``lower`` tells quickly."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _LOWER))


def _words(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """One row per word with its position ``at`` (from 0); a text's leading separator makes none."""
    parts = df.select(*keep, F.split(F.regexp_replace(text, "^" + NO_WORD, ""), NO_WORD).alias("words"))
    return parts.select(*keep, F.posexplode("words").alias("at", "word")).where("word <> ''").withColumn("word", _lower(F.col("word")))


def _pairs(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """One row per word and its follower: position ``at`` of the first and a hash of both as ``term``."""
    parts = df.select(*keep, F.array_remove(F.split(F.regexp_replace(text, "^" + NO_WORD, ""), NO_WORD), "").alias("words"))
    both = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))
    return parts.where(F.size("words") > 1).select(*keep, F.posexplode(both).alias("at", "pair")).where("pair.b is not null").select(
        *keep, "at", F.xxhash64(_lower(F.col("pair.a")), _lower(F.col("pair.b"))).alias("term"))


def _anchors(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The positions (first, second) of the two rarest terms of each window."""
    ranked = windows.join(counts, "term", "left").groupBy("item", "start").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"))), 1, 2).alias("rare"))
    first, last = F.col("rare")[0], F.element_at("rare", -1)
    return ranked.select("item", first["at"].alias("at"), first["term"].alias("term"),
                         last["at"].alias("at2"), last["term"].alias("term2")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a found window) and ``items`` (sorted item ids).

    A window is ``window`` consecutive words of a benchmark item; an item of fewer words is one
    window. NULL texts and texts without words have no words; such items have no window. Ids
    identify documents and items; repeated rows count as one document, and each stays in the
    result. Terms are looked up by hashes; what they find is confirmed on the words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null").distinct()
    terms = saved(_words(items, "text", "item"), "item_words")
    words_of = terms.groupBy("item").agg(F.count(F.lit(1)).alias("length"))
    single = terms.join(words_of.where("length = 1"), "item").select("item", "at", F.xxhash64("word").alias("term"))
    listed = saved(_pairs(items, "text", "item").union(single), "item_terms")
    windows = listed.join(words_of, "item").select("item", "at", "term", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("at") - window + 2),
        F.least(F.col("at"), F.greatest(F.lit(0), F.col("length") - window)))).alias("start"))

    vocabulary = saved(listed.select("term").distinct(), "vocabulary")
    known = texts.where("doc_id is not null")
    postings = _pairs(known, "text", "doc_id")
    if not single.isEmpty():
        postings = postings.union(_words(known, "text", "doc_id").select("doc_id", "at", F.xxhash64("word").alias("term")))
    index = saved(postings.join(vocabulary, "term").select("doc_id", "at", "term"), "index")
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    anchors = saved(_anchors(windows, counts), "anchors")
    align = lambda at, term: index.withColumnRenamed("at", "place").join(
        anchors.select("item", at, F.col(term).alias("term")).distinct(), "term").select(
        "doc_id", "item", (F.col("place") - F.col(at)).alias("shift"))
    found = align("at", "term").join(align("at2", "term2"), ["doc_id", "item", "shift"], "left_semi").distinct()
    found = saved(found, "alignments")

    asked = texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    theirs = _words(asked, "text", "doc_id").withColumnRenamed("at", "place")
    due = found.join(terms, "item").select("doc_id", "item", "shift", (F.col("at") + F.col("shift")).alias("place"), "at", "word")
    equal = due.join(theirs, ["doc_id", "place", "word"]).distinct()
    run = Window.partitionBy("doc_id", "item", "shift")
    runs = equal.withColumn("run", F.col("place") - F.row_number().over(run.orderBy("place"))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("doc_id", "item", "shift", "run")))
    hits = saved(runs.join(words_of, "item").where(F.col("n") >= F.least(F.lit(window), "length"))
                 .select("doc_id", "item", "place"), "hits")
    places = hits.select("doc_id", "place").distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.select("doc_id", "item").distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return texts.select("doc_id", n_words.alias("n_words")).join(places.join(named, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
