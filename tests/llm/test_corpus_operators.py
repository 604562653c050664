"""Corpus operators on small made-up rows, against brute force, exact round trips or known answers."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import (byte_bpe, decontamination, near_duplicates, nearest_vectors, pseudonyms,
                          sharding, tables, toxicity, url_filter, warc_archive)
from flowlens.llm.tables import components, united

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
LONG = " ".join(f"word{k}" for k in range(200))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: copies, near copies, NULL and empty texts, NULL columns, a missing id and a very long text."""
    texts = [(1, LONG), (2, LONG), (3, LONG.replace("word50 ", "other ")), (4, None), (5, ""), (6, "a b"), (7, "A B"),
             (8, "x" * 50_000), (9, LONG.replace("word", "term")), (None, "no id here at all")]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 60), (60, 50), (7, 7)], "src long, dst long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, 50: 50, 60: 50}


def test_text_tasks_get_little_at_once(spark):
    """A batch doesn't grow with the length of its texts."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = tables.map_texts(texts, sizes, "n long, size long").collect()
    assert sum(r["n"] for r in found) == 3000
    assert max(r["size"] for r in found) < 1.1 * tables.BATCH_BYTES


def test_links_between_components_unite_them(spark, monkeypatch):
    """Links within components aren't followed again."""
    old = [(k, k + 1) for k in range(1, 10)] + [(20, 21), (21, 22), (40, 41)]
    new = [(9, 21), (2, 22), (3, 7), (22, 30), (50, 51)]
    edges = lambda rows: spark.createDataFrame(rows, "src long, dst long")
    expected = {r["node"]: r["component"] for r in components(edges(old + new)).collect()}
    grouped, asked = components(edges(old)), []
    monkeypatch.setattr(tables, "components", lambda links: asked.extend(links.where("src <> dst").distinct().collect()) or components(links))
    found = united(grouped, edges(new)).collect()
    assert len(found) == len(expected) and {r["node"]: r["component"] for r in found} == expected
    assert sorted((r["src"], r["dst"]) for r in asked) == [(1, 20), (20, 30), (50, 51)]


def test_near_duplicates(docs, no_docs):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, None: None}
    assert [i for i, r in found.items() if not r["kept"]] == [2, 3, 7] or {i for i, r in found.items() if not r["kept"]} == {2, 3, 7}
    assert found[1]["n_shingles"] == 196 and found[4]["n_shingles"] == found[5]["n_shingles"] == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_bpe_round_trip_over_small_chunks(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    whole = {r["doc_id"]: r["ids"] for r in byte_bpe.encode(docs, path).collect()}
    chunked = byte_bpe.encode(docs, path, chunk_chars=300, overlap_chars=40)
    assert {r["doc_id"]: r["ids"] for r in chunked.collect()} == whole
    decoded = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode(chunked, path).collect()}
    assert decoded == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_decontamination_matches_brute_force(spark, docs, no_docs):
    items = [("10", "word10 WORD11 word12"), ("9", " ".join(f"Word{k}" for k in range(20, 35))), ("x", None), ("y", ""), ("z", "a")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    expected = {}
    for row in docs.where("doc_id is not null").collect():
        own, hit, named = words(row["text"]), set(), set()
        for item, text in items:
            theirs = words(text)
            n = min(10, len(theirs))
            windows = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named.add(item)
        expected[row["doc_id"]] = (len(own), len(hit), sorted(named))
    found = decontamination.contaminated(docs, benchmark).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
    assert decontamination.contaminated(no_docs, benchmark).count() == 0


def test_pipeline_drops_lines_that_agree_only_in_the_middle(spark):
    """Made-up lines of 40 words, the second with words replaced in the first and last ten."""
    words = [f"{chr(97 + at % 26)}{'lmnopq'[at % 6] * 4}{chr(97 + at // 26)}" for at in range(40)]
    rows = [(1, " ".join(words)), (2, " ".join("other" if at in (0, 3, 9, 30, 36, 39) else word for at, word in enumerate(words)))]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: rows[0][1], 2: ""}


def test_toxicity_separates_made_up_insults(spark, no_docs):
    rows = [(k, f"plain talk number{k} of the day" + (" you blorgon fool" if k % 4 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows] + [(999, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert found == {**{k: int(k % 4 == 0) for k in range(400)}, 999: 0}
    assert toxicity.without_toxic(docs, labels).count() == 301
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    nodes = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 400, 1).when(F.col("id") < 500, F.col("id") % 20 + 2).alias("link"))
    rows = sharding.balanced_shards(nodes, shards=7).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 1000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.balanced_shards(nodes.limit(0), shards=7).count() == 0


def test_shards_keep_sizes_and_checksums_of_each_document(spark, scratch_dir):
    texts = {k: None if k % 7 == 0 else f"text number {k // 2 if k < 40 else k} é" for k in range(100)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = sharding.sharded_documents(spark, str(scratch_dir)).select("doc_id", "size", "text_crc32").collect()
    raw = {k: (text or "").encode() for k, text in texts.items()}
    assert sorted(map(tuple, found)) == [(k, len(x) + 16, zlib.crc32(x)) for k, x in raw.items()]


def test_small_groups_stay_whole_beside_a_large_one(spark):
    """A third of the rows in one group, the others in groups of 2 to 21."""
    links = [0] * 2000 + [g for g in range(1, 350) for _ in range(2 + g % 20)]
    nodes = spark.createDataFrame(list(enumerate(links)), "doc_id long, link long")
    rows = sharding.balanced_shards(nodes, shards=20).toPandas()
    sizes, spread = rows.groupby("shard").size(), rows.groupby("link")["shard"].nunique()
    assert len(rows) == len(links) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert spread[0] == -(-2000 // sizes.max()) and (spread[1:] > 1).sum() < 20


def test_warc_round_trip(spark, scratch_dir):
    rows = [(1, "http://a/\r\nb", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "a\r\n\r\nb" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_archive.write_archives(pages, scratch_dir)
    found = {r["page_id"]: r for r in warc_archive.read_records(index, scratch_dir).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    assert all(r["payload_bytes"] == len((html or "").encode()) for (i, _, html) in rows for r in [found[i]])
    assert bytes(found[5]["payload"]).decode() == rows[4][2]


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 32))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    best = {20 * k: set(np.argsort(-row)[:20]) for k, row in enumerate(scores)}
    assert sorted(found["query_id"].unique()) == sorted(best) and (found.groupby("query_id").size() == 20).all()
    assert np.mean([len(best[q] & set(g["vec_id"])) / 20 for q, g in found.groupby("query_id")]) >= 0.9
    few = nearest_vectors.nearest(table.where("vec_id < 5"), table.where("vec_id = 0")).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]


def test_url_rules_and_link_graph(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [(1, "http://www.EXAMPLE.com/en/a?b", None), (2, "http://example.com/en/", ""), (3, "http://a.net/fr/1", ""), (4, "http://b.org/1", link("a.net")),
            (5, "http://c.org/", link("d.com")), (6, None, None), (7, "no address", ""), (8, "http://d.com/q#x", ""), (9, "http://d.com", "")]
    found = {r["page_id"]: r for r in url_filter.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r["rule"], r["verdict"]) for i, r in found.items()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/fr/", "block"), 4: (None, "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("com/", "allow"), 9: (None, "allow")}
    assert (found[1]["host"], found[1]["path"], found[6]["host"], found[7]["path"]) == ("www.example.com", "/en/a", "", "")


def test_pseudonyms_keep_format_and_links(spark):
    text = "mail jo.7@mail.example or +1 (212) 555-0100, 10.0.0.255, 2024-02-29, 4111 1111 1111 1111; not 1999-13-01 or 4111111111111112"
    rows = [(1, text), (2, text), (3, None), (4, "nothing 12 here")]
    found = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"\d+", "9", re.sub(r"[a-z]", "a", t))
    assert found[0] == found[1] and found[0][1] == 5 and found[2:] == [(None, 0), ("nothing 12 here", 0)]
    assert shape(found[0][0]) == shape(text) and found[0][0].endswith("; not 1999-13-01 or 4111111111111112")


def test_phone_and_date_forms(spark):
    """Made-up numbers and dates; those in the last row are neither."""
    phones = ["(212) 555-0100", "212-555-0100", "+1 212 555 0100", "+44 20 7946 0958", "+4930123456", "030 1234567", "1 (212) 555-0100"]
    dates = ["31.12.1999", "12/31/1999", "1/31/2001", "3.4.2001", "29-02-2024"]
    others = ["31.02.1999", "13/32/1999", "0.12345678", "1.2.3", "12-34", "4111111111111112"]
    rows = [(k, f"see {v}, please") for k, v in enumerate(phones + dates + others)]
    found = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert [n for _, n in found] == [1] * len(phones + dates) + [0] * len(others)
    assert all(re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old) for (new, _), (_, old) in zip(found, rows[:len(phones)]))
    days = spark.sql("select explode(sequence(date'1999-12-13', date'2000-03-31')) as day").where("day(day) > 12").select(F.date_format("day", "MM/dd/yyyy").alias("text"))
    new = [r["new"] for r in days.select(pseudonyms.pseudonym(F.col("text"), "k").alias("new")).collect()]
    assert len(set(new)) == len(new) and all(re.fullmatch(r"(0\d|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}", x) for x in new)


def test_numbers_link_across_notations(spark):
    """Made-up numbers: equal ones in several notations, and many different ones."""
    same = [["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["+1 (212) 555-0100", "212-555-0100", "(212) 555 0100", "+12125550100"]]
    many = [f"+{n:011d}" for n in range(19_999_999_900, 20_000_000_100)]
    rows = [(k, v, "own") for k, v in enumerate([v for group in same for v in group] + many)]
    got = [r["text"] for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string, found_values string"), "k").orderBy("doc_id").collect()]
    digits = [re.sub(r"\D", "", v) for v in got]
    assert len(set(digits[:3])) == 1 and len({d[-10:] for d in digits[3:7]}) == 1 and digits[3][0] == digits[6][0] == "1"
    assert all(re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old) and new != old for new, (_, old, _) in zip(got, rows))
    checked = [int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits[0]))]
    assert sum(checked) % 10 == 0 and len(set(got[7:])) == len(many)


def test_pseudonyms_of_an_empty_table_keep_own_columns(spark):
    empty = spark.createDataFrame([], "text string, found_values string, new_values int")
    found = pseudonyms.pseudonymised(empty, "k")
    assert found.columns == ["text", "found_values", "new_values", "n_replaced"] and found.count() == 0


def test_bpe_seams_at_every_offset_from_blank_lines(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    words = ["one", " two", "\n\n", "three", "  ", "4", "\n \n", "five's", "!?"]
    texts = [(shift, "x" * shift + "".join(words[(k * 7 + k // 5) % len(words)] for k in range(150))) for shift in range(40)]
    given = spark.createDataFrame(texts, "doc_id long, text string")
    whole = {r["doc_id"]: list(r["ids"]) for r in byte_bpe.encode(given, path).collect()}
    cut = {r["doc_id"]: list(r["ids"]) for r in byte_bpe.encode(given, path, chunk_chars=64, overlap_chars=24).collect()}
    assert cut == whole


def test_near_duplicates_match_brute_force(spark):
    """Made up: random near copies of a few texts, in chains and large groups."""
    rng = np.random.default_rng(9)
    texts, bases = [], [[f"{b}w{k}" for k in range(60)] for b in range(4)]
    for doc in range(160):
        words = list(bases[doc % 4]) if doc % 5 or not texts else texts[-1].split()
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(len(words))] = f"new{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(given).collect()} == dict(enumerate(component))


def test_near_duplicates_compare_only_sets_of_like_size(spark, monkeypatch):
    """Made-up texts that share a beginning and go on for longer and longer."""
    rows = [(k, " ".join(f"w{i}" for i in range(40)) + "".join(f" x{k}y{i}" for i in range(k * 4))) for k in range(30)]
    size = {k: 36 + 4 * k for k, _ in rows}
    asked, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda pairs, *rest: asked.extend(pairs.collect()) or links(pairs, *rest))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == size
    assert asked and all(100 * min(size[a], size[b]) >= 75 * max(size[a], size[b]) for a, b in asked)
