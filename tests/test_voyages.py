"""Voyages, ports, encounters and map tracks against the plain models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import model as M
import voyage_model as V
from shipwake.operators.encounters import collision_risks
from shipwake.operators.nearby import close_pairs, group_places
from shipwake.operators.ports import exact_median
from shipwake.operators.routes import distances_between, sea_cell
from shipwake.plans import batch, voyages
from test_tables import check


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, data_root):
    d = str(data_root / request.param)
    return d, M.read_rows(f"{d}/voyage_feed.parquet")


def test_voyage_segments(spark, feed):
    want = V.voyages(feed[1])
    assert len(want) > 20
    check(voyages.voyage_segments(spark, feed[0]).collect(), want, ["ShipMMSI", "from_seq"],
          ["to_seq", "from_time", "to_time", "destination", "hours", "distance_km"])


def test_ports(spark, feed):
    check(voyages.discover_ports(spark, feed[0]).collect(), V.ports(feed[1]), ["port_id"],
          ["port_name", "latitude", "longitude", "n_stays", "n_ships", "mean_hours"])


def test_port_flows(spark, feed):
    check(voyages.port_flows(spark, feed[0]).collect(), V.flows(feed[1]), ["from_port", "to_port"],
          ["n_trips", "n_ships", "median_hours", "mean_km"])


def test_sea_routes(spark, feed):
    want = V.sea_routes(feed[1])
    assert want
    check(voyages.sea_routes(spark, feed[0]).collect(), want, ["from_port", "to_port"], ["distance_km"])


def test_ways_through_many_squares(spark):
    draw = random.Random(4)
    cells = [row * 3600 + column for row in range(880, 1020, 7) for column in [*range(0, 120, 9), *range(3500, 3600, 9)]]
    best = np.full((len(cells), len(cells)), np.inf)
    np.fill_diagonal(best, 0)
    for a in range(len(cells)):
        for b in draw.sample(range(len(cells)), 2):
            if a != b:
                best[a, b] = best[b, a] = draw.randint(1, 9)
    links = [(cells[a], cells[b], float(best[a, b])) for a, b in np.argwhere(np.isfinite(best)) if a != b]
    for k in range(len(cells)):
        best = np.minimum(best, best[:, k, None] + best[k])
    ends = range(0, len(cells), 20)
    got = distances_between(spark.createDataFrame(links, "a long, b long, km double"),
                            spark.createDataFrame([(cells[i],) for i in ends], "cell long")).collect()
    assert {(r.source, r.cell): r.km for r in got} == {(cells[i], cells[j]): best[i, j] for i in ends for j in ends if best[i, j] < np.inf}


def test_cells_at_the_edges_of_the_map(spark):
    row = spark.range(1).select(sea_cell(F.lit(3.14), F.lit(180.0)) == sea_cell(F.lit(3.14), F.lit(-180.0)),
                                sea_cell(F.lit(-90.0), F.lit(-180.0)), sea_cell(F.lit(90.0), F.lit(179.99))).first()
    assert tuple(row) == (True, 0, 1800 * 3600 + 3599)


def test_port_congestion(spark, feed):
    check(voyages.port_congestion(spark, feed[0]).collect(), V.congestion(feed[1]), ["port_id", "hour"],
          ["arrivals", "departures", "most_at_once", "ship_hours"])


def test_fleet_activity_report(spark, feed):
    check(voyages.fleet_activity_report(spark, feed[0]).collect(), V.fleet_activity(feed[1]), ["day", "category"],
          ["n_ships", "port_hours", "sea_hours", "sea_km"])


def test_encounters(spark, feed):
    check(voyages.encounter_pairs(spark, feed[0]).collect(), V.encounters(feed[1]), ["mmsi_a", "mmsi_b", "start_time"],
          ["end_time", "min_distance_km"])


def test_places_that_were_multiplied_are_not_sent_to_every_task(spark):
    """A small table can grow to many places, which its size does not tell."""
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.001), (3, 0.0, 1.0)], "ship long, Latitude double, Longitude double") \
        .withColumn("instant", F.explode(F.sequence(F.lit(1), F.lit(50))))
    pairs = close_pairs(places, "instant", "ship", 0.5)
    assert [(r.ship_a, r.ship_b, r["count"]) for r in pairs.groupBy("ship_a", "ship_b").count().collect()] == [(1, 2, 50)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_collision_risk(spark, feed):
    check(voyages.collision_risk(spark, feed[0]).collect(), V.collisions(feed[1]), ["mmsi_a", "mmsi_b"], ["closest_km", "closest_at"])


def test_map_tracks(spark, data_root):
    for name in ("sf0.001", "odd"):
        want = V.map_tracks(M.read_rows(f"{data_root}/{name}/ais_feed.parquet"))
        check(batch.map_tracks(spark, str(data_root / name)).collect(), want, ["ShipMMSI", "step"], ["x", "y", "entered_at", "left_at", "n_fixes"])


def some_places(n, seed):
    """Crowded, chained and lone places, some at a pole and some on both sides of the date line."""
    draw, places = random.Random(seed), []
    for lat, lon in [(90, 0), (-89.999, 40), (0, 180), (10, -180), (52, 4), (52, 4.03)]:
        places += [(max(-90.0, min(90.0, lat + draw.gauss(0, 0.008))), (lon + draw.gauss(0, 0.02) + 180) % 360 - 180) for _ in range(n)]
    return places + [(5.0, 0.0085 * i) for i in range(n)]


def test_places_are_grouped_like_comparing_all(spark):
    places = some_places(50, 1)
    label = list(range(len(places)))
    changed = True
    while changed:
        changed = False
        for a in range(len(places)):
            for b in range(a):
                if label[a] != label[b] and M.haversine(*places[a], *places[b]) <= 1:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id long, Latitude double, Longitude double")
    groups = {}
    for r in group_places(df, 1.0).collect():
        groups.setdefault(r.group, set()).add(r.id)
    want = {}
    for i, x in enumerate(label):
        want.setdefault(x, set()).add(i)
    assert len(want) > 10
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_close_pairs_equal_comparing_all(spark):
    places = some_places(25, 2)
    df = spark.createDataFrame([(i % 2, i, *p) for i, p in enumerate(places)], "t long, s long, Latitude double, Longitude double")
    got = close_pairs(df, "t", "s", 0.7)
    assert "Cartesian" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()
    want = {(a, b, a % 2) for a in range(len(places)) for b in range(a + 1, len(places))
            if a % 2 == b % 2 and M.haversine(*places[a], *places[b]) <= 0.7}
    assert {(r.s_a, r.s_b, r.t) for r in got.collect()} == want


def test_exact_median(spark):
    draw = random.Random(3)
    rows = [(g, draw.choice([draw.random(), 0.5, -draw.random() * 9])) for g in range(12) for _ in range(g + 1)]
    got = {r.g: r.m for r in exact_median(spark.createDataFrame(rows, "g int, v double"), ["g"], "v", 0.1, "m").collect()}
    assert got == {g: pytest.approx(V.median(v for h, v in rows if h == g)) for g in range(12)}


def test_no_reports(spark):
    none = spark.createDataFrame([], "MMSI long, seq long, Latitude double, Longitude double, Sog double, Cog double, time_utc string")
    assert collision_risks(none).collect() == []


@pytest.fixture(scope="module")
def sailing(data_root):
    """A larger feed, with finished trips of more than a hundred ships."""
    d = str(data_root / "sf0.1")
    rows = M.read_rows(f"{d}/voyage_feed.parquet")
    return d, {(s, f[b]["seq"]): ((f[nxt[0]]["t"] - f[b]["t"]) / V.HOUR if nxt else None, nxt and f[nxt[0]]["seq"], f[a]["seq"])
               for s, f in V.by_ship(rows).items() for st in [V.stays(f)]
               for (a, b), nxt in zip(st, [*st[1:], None]) if b + 1 < len(f)}, V.port_of_stays(rows)


def test_arrival_times_beat_the_median_on_held_out_ships(spark, sailing):
    d, trips, _ = sailing
    rows = voyages.predict_arrival_time(spark, d).collect()
    check(rows, {k: dict(actual_hours=h, held_out=k[0] % 5 == 0) for k, (h, _, _) in trips.items()}, ["ShipMMSI", "from_seq"],
          ["actual_hours", "held_out"])
    assert all(r.predicted_hours >= 0 for r in rows)
    usual = V.median(r.actual_hours for r in rows if r.actual_hours is not None and not r.held_out)
    tested = [r for r in rows if r.actual_hours is not None and r.held_out]
    error = lambda guess: sum(abs(guess(r) - r.actual_hours) for r in tested) / len(tested)
    assert len(tested) > 20
    assert error(lambda r: r.predicted_hours) < 0.6 * error(lambda r: usual)


def test_next_ports_beat_the_usual_one_on_held_out_ships(spark, sailing):
    d, trips, port = sailing
    rows = voyages.predict_next_port(spark, d).collect()
    check(rows, {k: dict(actual_port=port.get(n), from_port=port[s]) for k, (_, n, s) in trips.items()}, ["ShipMMSI", "from_seq"],
          ["actual_port", "from_port"])
    assert {r.predicted_port for r in rows} <= set(port.values())
    follows = {}
    for r in rows:
        if r.actual_port is not None and not r.held_out:
            follows.setdefault(r.from_port, []).append(r.actual_port)
    usual = {p: min(set(n), key=lambda x: (-n.count(x), x)) for p, n in follows.items()}
    tested = [r for r in rows if r.actual_port is not None and r.held_out]
    right = lambda guess: sum(guess(r) == r.actual_port for r in tested) / len(tested)
    print(right(lambda r: r.predicted_port), right(lambda r: usual.get(r.from_port)))
    assert right(lambda r: r.predicted_port) > right(lambda r: usual.get(r.from_port)) + 0.1
