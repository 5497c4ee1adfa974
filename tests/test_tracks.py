"""Legs between consecutive fixes: the skew-safe link against a plain window, and forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shipwake.functions.geo import destination_point, haversine_km
from shipwake.operators.sequences import carry_forward
from shipwake.operators.tracks import link_previous
from shipwake.operators.voyages import running_count


def test_link_previous_equals_a_window_lag(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, 3, 3, 3, 3]), rng.randint(0, 500), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, seq bigint")
    linked = link_previous(df, "k", ["t", "seq"], F.floor(F.col("t") / 37), ["seq", "t"])
    got = {r.seq: r.prev_seq for r in linked.collect()}
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = {r.seq: r.p for r in df.select("seq", F.lag("seq").over(w).alias("p")).collect()}
    assert got == want


def test_haversine_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert math.isclose(got[0], math.pi / 2 * 6371, rel_tol=1e-12) and got[1] == 0.0


def test_dead_reckoning_moves_along_the_course(spark):
    df = spark.createDataFrame([(0.0, 179.9, 60.0, 90.0), (10.0, 10.0, 0.0, 45.0), (0.0, 0.0, 60.0, 0.0)],
                               "lat double, lon double, sog double, cog double")
    lat2, lon2 = destination_point(F.col("lat"), F.col("lon"), F.col("sog"), F.col("cog"), 60)
    got = [tuple(r) for r in df.select(lat2, lon2).collect()]
    one_degree_of_arc_km = math.pi / 180 * 6371
    assert abs(got[0][0]) < 1e-9 and -180 <= got[0][1] < 180 and got[0][1] < 0
    assert math.isclose(got[1][0], 10.0, abs_tol=1e-12) and math.isclose(got[1][1], 10.0, abs_tol=1e-12)
    assert math.isclose(got[2][0], 60 * 1.852 / one_degree_of_arc_km, rel_tol=1e-9)


def test_running_count_equals_a_window_sum(spark):
    from shipwake.operators.voyages import running_count

    rng = random.Random(8)
    rows = [(rng.choice([1, 2, 2, 2]), rng.randint(0, 300), i, rng.choice([0, 1])) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, seq bigint, f int")
    got = {r.seq: r.c for r in running_count(df, "k", ["t", "seq"], F.floor(F.col("t") / 29), "f", "c").collect()}
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.seq: r.c for r in df.select("seq", F.sum("f").over(w).alias("c")).collect()}
    assert got == want


def test_port_calls_split_on_movement_and_need_thirty_minutes(spark):
    import datetime as dt

    from shipwake.operators.voyages import port_calls

    t0 = dt.datetime(2026, 3, 2, 10, 0)
    rows = [
        (1, 5, t0, 0.1, 10.0, 20.0), (2, 5, t0 + dt.timedelta(minutes=20), 0.2, 10.0, 20.2),
        (3, 5, t0 + dt.timedelta(minutes=40), 0.0, 10.0, 20.1),          # first stay: 40 minutes
        (4, 5, t0 + dt.timedelta(minutes=50), 12.0, 10.5, 20.5),         # moving again
        (5, 5, t0 + dt.timedelta(minutes=60), 0.3, 11.0, 21.0),
        (6, 5, t0 + dt.timedelta(minutes=80), 0.3, 11.0, 21.0),          # second stay: 20 minutes, too short
        (7, 6, t0 + dt.timedelta(hours=3), 0.0, 1.0, 1.0),
        (8, 6, t0, 0.0, 1.0, 1.0),                                       # late report, earlier event time
    ]
    reports = spark.createDataFrame(rows, "seq bigint, MMSI bigint, event_time timestamp, Sog double, "
                                          "Latitude double, Longitude double")
    got = sorted((r.MMSI, r.first_seq, r.last_seq, r.n_reports, round(r.stay_minutes, 6)) for r in port_calls(reports).collect())
    assert got == [(5, 1, 3, 3, 40.0), (6, 7, 8, 2, 180.0)]


def test_forecast_uses_the_latest_usable_report(spark):
    from feedgen import feed_df, message
    from shipwake.operators.tracks import forecast_positions, usable_position_reports

    def report(mmsi, lat, lon, sog, cog, time_utc="2026-03-02 10:00:00 +0000 UTC"):
        body = {"Latitude": lat, "Longitude": lon, "Sog": sog, "Cog": cog}
        return message("PositionReport", mmsi, lat, lon, body=body, time_utc=time_utc)

    values = [report(5, 10.0, 20.0, 0.0, 90.0),
              report(5, 11.0, 21.0, 102.3, 90.0),    # speed not available
              report(5, 12.0, 22.0, 10.0, 360.0),    # course not available
              report(6, 0.0, 179.99, 60.0, 90.0, time_utc="junk")]
    rows = {r.MMSI: r for r in forecast_positions(usable_position_reports(feed_df(spark, values))).collect()}
    assert rows[5].from_seq == 1 and rows[5].Latitude == 10.0 and rows[5].Longitude == 20.0
    assert rows[5].forecast_time == dt.datetime(2026, 3, 2, 11, 0)
    assert rows[6].Longitude < 0 and rows[6].forecast_time is None


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_of_ships_are_not_sent_to_every_task(spark):
    """A long feed has far more ships' hours than fit into one message."""
    df = spark.createDataFrame([(1, 5, 1), (1, 6, 2)], "k bigint, t bigint, seq bigint")
    followed = carry_forward(df, "k", ["t", "seq"], F.col("t"), before={"last": F.col("seq")})
    assert {r.seq: r.last for r in followed.collect()} == {1: None, 2: 1}
    assert "Broadcast" not in plan_of(followed)


def test_counts_of_hours_are_not_sent_to_every_task(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 6, 1)], "k bigint, t bigint, flag int")
    counted = running_count(df, "k", ["t"], F.col("t"), "flag", "n")
    assert {r.t: r.n for r in counted.collect()} == {5: 1, 6: 2}
    assert "Broadcast" not in plan_of(counted)
