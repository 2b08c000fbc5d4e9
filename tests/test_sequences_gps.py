"""Bucketed sequence helpers and GPS operators against brute-force
versions, with one hot key holding most rows and buckets small enough that
every sequence crosses many of them."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from transitlens import schemas
from transitlens.functions.sequences import dense_index, segments, time_bucket, with_previous
from transitlens.operators import gps
from transitlens.sources import tables

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _sequence_rows(n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.6 else rng.choice(["k1", "k2", "k3"])
        ts = T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        marker = rng.choice([None, None, None, i])
        rows.append((key, ts, i, marker))
    return rows


def test_with_previous_equals_plain_lag(spark):
    df = spark.createDataFrame(_sequence_rows(), "key string, ts timestamp_ntz, id long, marker long")
    got = with_previous(df, ["key"], ["ts", "id"], time_bucket("ts", 300), ["id"])
    w = Window.partitionBy("key").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"))
    assert sorted(tuple(r) for r in got.select("id", F.col("prev.id")).collect()) == sorted(
        tuple(r) for r in want.collect())


def test_segments_equal_a_sequential_scan(spark):
    rows = _sequence_rows()
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id long, marker long")

    def opens(prev, cur):
        return cur["marker"].isNotNull() | (F.timestamp_diff("SECOND", prev["ts"], cur["ts"]) > 400)

    got = segments(df, ["key"], ["ts", "id"], time_bucket("ts", 120), ["ts", "marker"], opens, out="seg")
    got = {r.id: r.seg.id for r in got.select("id", "seg").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        seg, prev = None, None
        for r in seq:
            if prev is None or r[3] is not None or (r[1] - prev[1]).total_seconds() > 400:
                seg = r[2]
            want[r[2]] = seg
            prev = r
    assert got == want


def test_dense_index_numbers_rows_in_order(spark):
    df = spark.createDataFrame(_sequence_rows(300, seed=3), "key string, ts timestamp_ntz, id long, marker long")
    got = dense_index(df, ["ts", "id"], time_bucket("ts", 600), out="k").orderBy("k").collect()
    assert [r.k for r in got] == list(range(300))
    ordered = sorted((r.ts, r.id) for r in got)
    assert [(r.ts, r.id) for r in got] == ordered


def _brute_sessions(pdf, gap):
    out = []
    for vid, g in pdf.groupby("vehicle_id"):
        g = g.sort_values(["timestamp", "ping_id"])
        start = prev = None
        rows = []
        for r in g.itertuples():
            if prev is None or (r.timestamp - prev) > gap:
                if rows:
                    out.append((vid, start, len(rows)))
                start, rows = r.timestamp, []
            rows.append(r)
            prev = r.timestamp
        out.append((vid, start, len(rows)))
    return sorted(out)


def test_vehicle_sessions_equal_brute_force_with_hot_vehicle(spark):
    rng = random.Random(11)
    rows = []
    ping = 0
    for vid, trips in (("VEH_0000", 40), ("VEH_1", 5), ("VEH_2", 3)):
        t = T0
        for _ in range(trips):
            t += dt.timedelta(minutes=rng.choice([3, 10, 11, 30, 240]))
            for _ in range(rng.randrange(1, 30)):
                t += dt.timedelta(seconds=rng.choice([0, 5, 20, 600]))
                ping += 1
                rows.append((ping, t, 51.5, -0.1, float(rng.randrange(0, 120)), vid, "Central", t))
    # a duplicate delivery and a ping without vehicle id
    rows.append(rows[5][:7] + (rows[5][7] + dt.timedelta(hours=2),))
    rows.append((10**9, T0, 51.5, -0.1, 10.0, None, "Central", T0))
    df = spark.createDataFrame(rows, schemas.GPS_PINGS)
    pdf = pd.DataFrame([r for r in rows[:-2]], columns=schemas.GPS_PINGS.fieldNames())
    want = _brute_sessions(pdf, dt.timedelta(minutes=10))
    fixed = gps.vehicle_sessions(gps.dedup_pings(df), bucket_seconds=900).collect()
    assert sorted((r.vehicle_id, r.session_start, r.pings) for r in fixed) == want
    # buckets sized from the data: a target of 3 rows gives buckets of a few minutes
    adaptive = gps.vehicle_sessions(gps.dedup_pings(df), bucket_rows=3).collect()
    assert sorted((r.vehicle_id, r.session_start, r.pings) for r in adaptive) == want


def test_dedup_keeps_first_landing(spark):
    a = (1, T0, 51.0, 0.0, 50.0, "V", "Central", T0 + dt.timedelta(seconds=5))
    b = a[:7] + (T0 + dt.timedelta(hours=3),)
    c = (2, T0, 51.0, 0.0, 90.0, "V", "Central", T0)
    got = gps.dedup_pings(spark.createDataFrame([b, a, c, c], schemas.GPS_PINGS)).orderBy("ping_id").collect()
    assert [(r.ping_id, r.received_at) for r in got] == [(1, a[7]), (2, T0)]


def test_sketches_within_their_bounds_on_odd_tables(spark):
    g = tables.read_gps(spark, tables_dir("odd"))
    exact = {r.location: r for r in g.groupBy("location").agg(
        F.count_distinct("vehicle_id").alias("v"), F.count("*").alias("n")).collect()}
    for r in gps.approx_vehicles_by_location(g).collect():
        e = exact[r.location].v
        assert r.pings == exact[r.location].n
        assert (r.vehicles_estimate == 0) if e == 0 else abs(r.vehicles_estimate - e) <= 0.05 * e
    speeds = g.where(F.col("speed_kmh").isNotNull()).groupBy("location").agg(
        F.array_sort(F.collect_list("speed_kmh")).alias("s")).collect()
    sorted_speeds = {r.location: r.s for r in speeds}
    for r in gps.speed_quantiles_by_location(g).collect():
        s = sorted_speeds.get(r.location, [])
        assert r.n == len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not s:
                assert v is None
                continue
            target = -(-q * len(s) // 1)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert any(abs(rank - target) <= 0.01 * len(s) + 1e-9 for rank in ranks)


def test_speed_alert_predicate_reaches_the_scan(spark, capsys):
    gps.speed_alerts(tables.read_gps(spark, tables_dir("sf0.01"))).explain()
    assert "GreaterThan(speed_kmh,70.0)" in capsys.readouterr().out
