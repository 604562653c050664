"""Open alerts and the dashboard's table against plain Python over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from flowlens.operators.alerts import open_alert_incidents, traffic_cube

T0 = dt.datetime(2026, 3, 2, 10, 0)
SENSORS = [("s1", "north", None), ("s2", "south", None), ("s3", None, None)]


def _sensors(spark):
    return spark.createDataFrame(SENSORS, "sensor_id string, site string, retired_at timestamp")


def _site(sensor):
    return {s: site for s, site, _ in SENSORS}.get(sensor.strip().lower()) if sensor else None


def test_open_alerts_match_brute_force(spark):
    rng = random.Random(5)
    at = lambda: T0 + dt.timedelta(minutes=rng.choice([*range(0, 900, 20), 60, 61, 120]))
    scored = [(f"r{i}", rng.choice([" S1", "s2", "s3", "gone", None]), at(), rng.choice(["a", " a ", "b", "unknown", None]),
               rng.choice(["x", "x ", "y", None]), rng.random(), int(rng.random() < 0.7)) for i in range(120)]
    first = dt.datetime(2026, 3, 9)
    verdicts = [(f"r{i}", first, rng.choice([0, 1])) for i in range(0, 120, 7)] + [("r0", first + dt.timedelta(days=1), None)]
    attacks = [(rng.choice(["a", "a ", "b", "c", "unknown"]), at() - dt.timedelta(minutes=rng.choice([0, 100, 5000]))) for _ in range(200)]

    latest = {record: label for record, _, label in sorted(verdicts, key=lambda v: v[1])}
    trim = lambda text: text.strip(" ") if text is not None else None
    groups = {}
    for record, sensor, start, source, target, probability, prediction in sorted(scored, key=lambda r: r[2]):
        if prediction and latest.get(record) is None:
            found = groups.setdefault(trim(source), [])
            if not found or start - found[-1][-1][0] > dt.timedelta(hours=1):
                found.append([])
            found[-1].append((start, trim(target), probability, _site(sensor)))
    expected = [
        (source, one[0][0], one[-1][0], len(one), max(r[2] for r in one), len({r[1] for r in one} - {None}), sorted({r[3] for r in one} - {None}),
         0 if source == "unknown" else sum(trim(s) == source and t < one[0][0] for s, t in attacks))
        for source, found in groups.items() for one in found]
    got = open_alert_incidents(
        spark.createDataFrame(scored, "record_id string, sensor_id string, stime timestamp, srcip string, dstip string, probability double, prediction int"),
        spark.createDataFrame(verdicts, "record_id string, decided_at timestamp, label int"), _sensors(spark),
        spark.createDataFrame(attacks, "srcip string, stime timestamp"))
    assert [tuple(r) for r in got.collect()] == sorted(expected, key=lambda r: (-r[3], r[0] is not None, r[0] or "", r[1]))
    assert any(r[7] for r in expected) and len(expected) > 10


def test_cube_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["s1", "s2", "gone"]), T0 + dt.timedelta(minutes=rng.randrange(120)), rng.choice(["a", " a", "b", None]), rng.choice(["tcp", "udp", None]),
             rng.choice(["http", None]), rng.choice([None, 5, 7]), rng.randrange(2)) for _ in range(80)]
    expected = {}
    for sensor, start, source, proto, service, size, alert in rows:
        values = {"site": _site(sensor), "proto": proto, "service": service}
        for n in range(4):
            for some in combinations(values, n):
                key = (start.replace(minute=0), ",".join(some), *[v if c in some else None for c, v in values.items()])
                expected.setdefault(key, []).append((size, alert, source and source.strip()))
    expected = {key: (len(found), sum(s for s, _, _ in found if s) or None, sum(a for _, a, _ in found), len({s for _, _, s in found} - {None}))
                for key, found in expected.items()}
    got = traffic_cube(spark.createDataFrame(
        rows, "sensor_id string, stime timestamp, srcip string, proto string, service string, flow_bytes long, prediction int"), _sensors(spark)).collect()
    assert len(got) == len(expected) and {tuple(r)[:5]: tuple(r)[5:] for r in got} == expected
