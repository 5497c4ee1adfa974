"""Live map, pixels, hit tests, boxes and tiles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedgen import feed_df, message
from shipwake.functions.geo import map_tile, pixel_x, pixel_y
from shipwake.operators import live


def test_zero_fix_is_ignored_and_late_time_still_wins(spark):
    values = [message("PositionReport", 9, 10.0, 20.0, time_utc="2026-03-02 10:00:00 +0000 UTC"),
              message("PositionReport", 9, 0.0, 21.0),
              message("PositionReport", 8, 1.0, 1.0, time_utc="2026-03-02 10:00:00 +0000 UTC"),
              message("PositionReport", 8, 2.0, 2.0, time_utc="2026-03-02 09:00:00 +0000 UTC")]
    got = {r.ShipMMSI: (r.Latitude, r.Longitude, r.first_seq, r.last_seq) for r in live.live_map(feed_df(spark, values)).collect()}
    assert got == {9: (10.0, 20.0, 1, 1), 8: (2.0, 2.0, 3, 4)}


def test_pixels_truncate_and_are_not_clamped(spark):
    df = spark.createDataFrame([(90.0, -180.0), (0.0, 0.0), (-90.0, 180.0), (91.0, 181.0), (-0.1, -179.99)], "lat double, lon double")
    got = [(r.x, r.y) for r in df.select(pixel_x(F.col("lon")).alias("x"), pixel_y(F.col("lat")).alias("y")).collect()]
    assert got == [(0, 0), (640, 360), (1280, 720), (1283, -4), (0, 360)]


def test_hit_prefers_first_seen_over_nearest(spark):
    ships = spark.createDataFrame([(1, 100, 100, 5), (2, 105, 100, 1), (3, 300, 300, 1), (4, 306, 300, 0)],
                                  "ShipMMSI bigint, x int, y int, first_seq bigint")
    probes = spark.createDataFrame([(1, 100, 100), (2, 300, 300), (3, 800, 10)], "probe_id bigint, x int, y int")
    got = dict(live.hit_test(probes, ships).select("probe_id", "ShipMMSI").collect())
    assert got == {1: 2, 2: 3}


def test_grid_hit_test_equals_brute_force(spark):
    rng = random.Random(11)
    ships = [(i, rng.randint(-3, 60), rng.randint(-3, 40), rng.randint(0, 10_000)) for i in range(300)]
    probes = [(i, rng.randint(0, 60), rng.randint(0, 40)) for i in range(200)]
    want = {}
    for pid, px, py in probes:
        hits = [(fs, mmsi) for mmsi, sx, sy, fs in ships if abs(sx - px) <= 5 and abs(sy - py) <= 5]
        if hits:
            want[pid] = min(hits)[1]
    got = dict(live.hit_test(spark.createDataFrame(probes, "probe_id bigint, x int, y int"),
                             spark.createDataFrame(ships, "ShipMMSI bigint, x int, y int, first_seq bigint")).collect())
    assert got == want


def test_boxes_include_edges_and_skip_bad_boxes(spark):
    boxes = spark.createDataFrame([
        (1, "a", 49.0, 0.0, 52.0, 1.0), (2, "b", 49.0, 1.0, 52.0, 3.0), (3, "swapped", 40.0, 20.0, 30.0, 10.0),
        (4, "open", 50.0, 0.0, 53.0, None), (5, "point", 1.0, 104.0, 1.0, 104.0), (6, "world", -90.0, -180.0, 90.0, 180.0)],
        "box_id bigint, box_name string, lat_min double, lon_min double, lat_max double, lon_max double")
    points = spark.createDataFrame([(1, 50.0, 1.0), (2, 1.0, 104.0), (3, 35.0, 15.0), (4, 91.0, 181.0), (5, -90.0, 180.0)],
                                   "seq bigint, Latitude double, Longitude double")
    got = sorted((r.seq, r.box_id) for r in live.match_boxes(points, boxes).collect())
    assert got == [(1, 1), (1, 2), (1, 6), (2, 5), (2, 6), (3, 6), (5, 6)]


def test_brute_force_boxes(spark):
    rng = random.Random(2)
    boxes = [(i, "b", *sorted([rng.uniform(-95, 95), rng.uniform(-95, 95)]), 0.0, 0.0) for i in range(20)]
    boxes = [(i, n, a, rng.uniform(-185, 0), b, rng.uniform(0, 185)) for i, n, a, _, b, _ in boxes]
    pts = [(i, rng.uniform(-95, 95), rng.uniform(-185, 185)) for i in range(300)]
    want = sorted((p[0], b[0]) for p in pts for b in boxes if b[2] <= p[1] <= b[4] and b[3] <= p[2] <= b[5])
    got = live.match_boxes(spark.createDataFrame(pts, "seq bigint, Latitude double, Longitude double"),
                           spark.createDataFrame(boxes, "box_id bigint, box_name string, lat_min double, lon_min double, "
                                                        "lat_max double, lon_max double"))
    assert sorted((r.seq, r.box_id) for r in got.collect()) == want


def test_tiles_are_half_open_but_closed_at_the_edges(spark):
    df = spark.createDataFrame([(-0.0001, -180.0), (0.0, 0.0), (90.0, 180.0), (-90.0, 179.9999), (10.0, 60.0)], "lat double, lon double")
    got = [tuple(r) for r in df.select(*[map_tile(F.col("lat"), F.col("lon"), n) for n in (4, 6, 8)]).collect()]
    assert got == [(0, 0, 0), (3, 4, 6), (3, 5, 7), (1, 2, 3), (3, 5, 6)]


def test_every_tile_is_listed(spark):
    live_rows = spark.createDataFrame([(1, 10.0, 10.0), (2, -10.0, -170.0)], "ShipMMSI bigint, Latitude double, Longitude double")
    got = {(r.n_tiles, r.tile): r.n_ships for r in live.ships_per_tile(live_rows).collect()}
    assert len(got) == 18 and sum(got.values()) == 6 and got[(4, 3)] == 1 and got[(4, 0)] == 1


def test_hit_test_as_of_uses_the_map_at_click_time(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 12, 0)
    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    positions = spark.createDataFrame([
        (1, 7, 1.0, 1.0, at(0)),      # ship 7 near the click spot
        (2, 7, 40.0, 40.0, at(30)),   # ship 7 moves away before the second click
        (3, 8, 1.0, 1.1, at(10)),     # ship 8 arrives near the spot
        (4, 9, 1.0, 1.0, at(50)),     # ship 9 appears only after both clicks
        (5, 8, 1.0, 1.1, at(10)),     # ship 8 again at the same arrival time
    ], "seq bigint, ShipMMSI bigint, Latitude double, Longitude double, broker_time timestamp")
    x, y = int((1.0 + 180) * (1280 / 360)), int((90 - 1.0) * (720 / 180))
    probes = spark.createDataFrame([(1, 1, at(20), x, y), (2, 1, at(40), x, y), (3, 1, at(5), x, y)],
                                   "probe_id bigint, viewer_id bigint, clicked_at timestamp, x int, y int")
    got = dict(live.hit_test_as_of(probes, positions).select("probe_id", "ShipMMSI").collect())
    assert got == {1: 7, 2: 8, 3: 7}
