"""Threat reports against reference SQL and plain versions, on the given tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions.addresses import address_digits, address_text
from flowlens.ml.calibrate import calibrated, fit_calibration, save_calibration, with_step
from flowlens.ml.unusual import expected_path, unusual_scores
from flowlens.operators.host_graph import attack_origins, host_cores
from flowlens.sources.tables import read_live_flows


@pytest.fixture(params=["odd_dir", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def first_deliveries(spark, folder):
    records = {}
    for row in read_live_flows(spark, folder).collect():
        if row["record_id"] not in records or row["received_at"] < records[row["record_id"]]["received_at"]:
            records[row["record_id"]] = row
    return records.values()


def plain_cores(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    sizes, left, cores, k = {h: len(n) for h, n in near.items()}, {h: set(n) for h, n in near.items()}, {}, 0
    while left:
        host = min(left, key=lambda h: len(left[h]))
        k = max(k, len(left[host]))
        cores[host] = (sizes[host], k)
        for other in left.pop(host):
            left[other].discard(host)
    return cores


def test_host_cores(spark):
    rng = random.Random(2)
    edges = {(f"h{a}", f"h{b}") for a, b in ((rng.randrange(60), int(60 * rng.random() ** 2)) for _ in range(400)) if a != b}
    edges |= {(f"chain{k}", f"chain{k + 1}") for k in range(12)}
    rows = [(a, f" {b} ") for a, b in edges] + [("h1", "h1"), (None, "h2"), ("alone", None)]
    found = host_cores(spark.createDataFrame(rows + rows[:20], "srcip string, dstip string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_cores(edges)


def test_attack_origins(spark):
    rng = random.Random(3)
    at = lambda k: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=k)
    rows = [(f"h{k}", f"h{k + 1}", at(k)) for k in range(40)]
    rows += [(f"g{rng.randrange(50)}", f"g{rng.randrange(50)}", at(rng.randrange(100))) for _ in range(120)] + [("unknown", "h0", at(0)), ("h5", "unknown", at(0))]
    first = {}
    for src, dst, when in rows:
        if "unknown" not in (src, dst) and src != dst:
            first[dst] = min(first.get(dst, (when, src)), (when, src))
    expected = {}
    for host, (when, src) in first.items():
        hops, start = 1, when
        attacker = src
        while attacker in first and first[attacker][0] < start:
            start, attacker = first[attacker]
            hops += 1
        expected[host] = (when, src, attacker, hops)
    found = attack_origins(spark.createDataFrame(rows, "srcip string, dstip string, stime timestamp"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


ADDRESSES = ["10.0.0.1", " 10.0.0.1 ", "256.1.1.1", "1.2.3", "01.2.3.4", "::", "::1", "1::", "fe80::1%eth0", "FE80:0::0001", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::",
             "1:2:3:4:5:6:7:8:9", "1::2::3", "::ffff:10.1.2.3", "1:2:3:4:5:6:1.2.3.4", "12345::", ":1", "1:", "x", "", None, "1:2:3:4:5:6:7", ":::"]


def parsed(text):
    try:
        return ipaddress.ip_address(text.strip(" ").split("%")[0])
    except (ValueError, AttributeError):
        return None


def shown(ip):
    """Dotted decimals, or eight groups of four digits."""
    return str(ip) if ip.version == 4 else ":".join(ip.packed.hex()[k:k + 4] for k in range(0, 32, 4))


def test_addresses(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "a string").select("a", address_digits(F.col("a")).alias("d")).select("*", address_text(F.col("d")).alias("t"))
    for address, digits, text in rows.collect():
        ip = parsed(address)
        assert digits == (ip and ip.packed.hex()), address
        assert text == (ip and shown(ip)), address


def test_unusual_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(k, *map(float, rng.normal(0, 1, 2))) for k in range(3000)] + [(9000, -40.0, -40.0), (9001, 0.0, 0.0), (9002, 0.0, 0.0)]
    given = spark.createDataFrame(rows, "id long, a double, b double").repartition(6)
    scores = {r[0]: r[1] for r in unusual_scores(given, ["id"], ["a", "b"], "id").collect()}
    assert len(scores) == 3003 and max(scores, key=scores.get) == 9000 and scores[9001] == scores[9002] < 0.5
    again = {r[0]: r[1] for r in unusual_scores(given, ["id"], ["a", "b"], "id", seed=7).collect()}
    assert all(abs(scores[k] / again[k] - 1) < 0.1 for k in scores)
    assert expected_path(2) == pytest.approx(1) and expected_path(1) == 0
    assert [r[1] for r in unusual_scores(given.where("id = 3"), ["id"], ["a", "b"], "id").collect()] == [0.5]
    assert unusual_scores(given.limit(0), ["id"], ["a", "b"], "id").count() == 0


def test_calibration(spark, scratch_dir):
    rng = random.Random(6)
    rows = [(p, int(rng.random() < p * p)) for p in (rng.randrange(60) / 60 for _ in range(700))]
    scored = spark.createDataFrame(rows, "probability double, label int").repartition(5)
    steps = fit_calibration(scored)
    levels = sorted({p for p, _ in rows})
    share = lambda a, b: np.mean([y for p, y in rows if a <= p <= b])
    best = {p: max(min(share(a, b) for b in levels if b >= p) for a in levels if a <= p) for p in levels}
    save_calibration(steps, scratch_dir)
    for row in calibrated(spark, scored, scratch_dir).distinct().collect():
        assert row["calibrated"] == pytest.approx(best[row["probability"]])
    found = steps.orderBy("step").collect()
    assert sum(r["rows"] for r in found) == 700 and len({r["calibrated"] for r in found}) == len(found) == len(set(best.values()))
    assert with_step(spark.createDataFrame([(-1.0,)], "probability double"), steps).first()["step"] == 1
