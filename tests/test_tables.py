"""Jobs over the test tables against the row-by-row models in ``model``."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

import model as M
from shipwake.plans import batch as B


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def check(rows, want, key, cols):
    got = {tuple(r[k] for k in key): r for r in rows}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in cols:
            assert _same(got[k][c], w[c]), (k, c, got[k][c], w[c])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = str(data_root / request.param)
    return d, M.read_rows(f"{d}/ais_feed.parquet"), M.read_rows(f"{d}/ship_register.parquet"), \
        M.read_rows(f"{d}/stored_positions.parquet")


def test_reject_malformed(spark, tables):
    d, feed, _, _ = tables
    want = {}
    for r in M.unique_feed(feed):
        reason, _ = M.decode(r["msg_value"])
        if reason:
            want[(r["seq"],)] = {"reject_reason": reason}
    check(B.reject_malformed(spark, d).collect(), want, ["seq"], ["reject_reason"])


def test_live_ship_map(spark, tables):
    d, feed, _, _ = tables
    want = {(k,): v for k, v in M.live_map(feed).items()}
    check(B.live_ship_map(spark, d).collect(), want, ["ShipMMSI"], ["Latitude", "Longitude", "x", "y", "first_seq", "last_seq"])


def test_ship_records_and_registration(spark, tables):
    d, feed, register, _ = tables
    want = {(c["first_seq"],): c for c in M.ship_records(feed)}
    check(B.ship_records_job(spark, d).collect(), want, ["first_seq"],
          ["batch_id", "ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width"])
    want = {(c["first_seq"],): c for c in M.register_alone(feed)}
    check(B.register_ships(spark, d).collect(), want, ["first_seq"], ["ImoNumber", "MMSI", "ShipName"])


def test_load_ships_table_and_conflicts(spark, tables):
    d, feed, register, _ = tables
    acc, ref = M.load_ships(feed, register)
    want = {(s["ImoNumber"],): dict(s, source="existing") for s in register}
    for a in acc:
        want[(a["ImoNumber"],)] = dict(a, Length=float(a["Length"]), Width=float(a["Width"]),
                                       timestamp=a["broker_time"], source="feed")
    check(B.load_ships_table(spark, d).collect(), want, ["ImoNumber"],
          ["MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width", "timestamp", "source"])
    pairs = {(s["ImoNumber"], s["MMSI"]) for s in register} | {(a["ImoNumber"], a["MMSI"]) for a in acc}
    want = {}
    for c, reason, holder in ref:
        if (c["ImoNumber"], c["MMSI"]) not in pairs:
            want[(c["first_seq"],)] = dict(reason=reason, holder_imo=holder and holder["ImoNumber"],
                                           holder_mmsi=holder and holder["MMSI"])
    check(B.registry_conflicts(spark, d).collect(), want, ["first_seq"], ["reason", "holder_imo", "holder_mmsi"])


@pytest.mark.parametrize("cap,chunk", [(250_000, 10_000), (600, 50)])
def test_load_positions_table(spark, tables, cap, chunk):
    d, feed, register, stored = tables
    want = {(h["id"],): h for h in M.load_positions(feed, register, stored, cap, chunk)}
    check(B.load_positions_table(spark, d, cap=cap, chunk=chunk).collect(), want, ["id"], ["ShipMMSI", "Latitude", "Longitude", "timestamp"])


def test_trajectories(spark, tables):
    d, feed, _, _ = tables
    check(B.trajectories(spark, d).collect(), M.legs(feed, True), ["ShipMMSI", "to_seq"],
          ["from_seq", "from_time", "to_time", "seconds", "distance_km"])


def test_registry_quarantine(spark, tables):
    d, feed, register, _ = tables
    got = {(r.stage, r.seq, r.reason) for r in B.registry_quarantine(spark, d).collect()}
    assert got == M.registry_quarantine(feed, register)


def test_foreign_key_and_orphans(spark, tables):
    d, feed, register, _ = tables
    since, accepted = M.registry_keys(feed, register)
    records = M.position_records(feed)
    known = {r["seq"] for r, m, _, _ in records if m in since}
    assert {r.seq for r in B.positions_of_known_ships(spark, d).collect()} == known
    orphans = defaultdict(list)
    for r, m, _, _ in records:
        if not (m in since and (since[m] is None or since[m] <= r["seq"])):
            orphans[m].append(r["seq"])
    later = {a["MMSI"] for a in accepted}
    want = {(m,): dict(n_orphans=len(s), first_seq=min(s), last_seq=max(s), registered_later=m in later)
            for m, s in orphans.items()}
    check(B.orphan_positions(spark, d).collect(), want, ["ShipMMSI"], ["n_orphans", "first_seq", "last_seq", "registered_later"])


def test_live_map_joined_to_the_ships_table(spark, tables):
    d, feed, register, _ = tables
    live = M.live_map(feed)
    accepted, _ = M.load_ships(feed, register)
    ships = {s["MMSI"]: s for s in register} | {a["MMSI"]: a for a in accepted}
    rows = {r.ShipMMSI: r for r in B.live_map_with_registry(spark, d).collect()}
    assert set(rows) == set(live)
    for mmsi, r in rows.items():
        s = ships.get(mmsi)
        assert r.ImoNumber == (s["ImoNumber"] if s else None)
        assert r.ShipName == (s["ShipName"] if s else None)
    assert {r.ShipMMSI for r in B.live_known_ships(spark, d).collect()} == {m for m in live if m in ships}


def test_identity_clusters(spark, tables):
    d, feed, _, _ = tables
    got = {r.cluster_id: (list(r.imo_numbers), list(r.mmsis), r.n_messages) for r in B.identity_clusters(spark, d).collect()}
    assert got == M.identity_clusters(feed)


def test_probe_ship_details(spark, tables):
    d, feed, register, _ = tables
    probes = M.read_rows(f"{d}/map_probes.parquet")
    got = {r.probe_id: (r.ShipMMSI, r.ImoNumber, r.ShipName) for r in B.probe_ship_details(spark, d).collect()}
    assert got == M.probe_details(feed, register, probes)


def test_approximate_jobs_stay_within_their_bounds(spark, tables):
    d, feed, _, _ = tables
    cells = defaultdict(set)
    fixes_per_cell = defaultdict(int)
    for r, m, la, lo in M.position_records(feed):
        if -90 <= la <= 90 and -180 <= lo <= 180:
            key = (math.floor(la), math.floor(lo))
            cells[key].add(m)
            fixes_per_cell[key] += 1
    got = {(r.cell_lat, r.cell_lon): r for r in B.approx_distinct_ships_per_cell(spark, d).collect()}
    assert set(got) == set(cells)
    for key, ships in cells.items():
        n = len(ships)
        assert got[key].n_fixes == fixes_per_cell[key]
        assert abs(got[key].n_ships_est - n) <= (1 if n <= 100 else 0.15 * n)
    counts = defaultdict(int)
    for r, m in M.readable(feed):
        mmsi = M.as_int(M.meta(m, "MMSI"))
        if mmsi is not None:
            counts[mmsi] += 1
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    top = {r.MMSI: r.est_count for r in B.approx_top_transmitters(spark, d).collect()}
    assert len(top) <= 20
    assert all(m in top for m, c in counts.items() if c > total / 20)
    assert all(counts[m] >= c20 - total / 1000 and abs(e - counts[m]) <= total / 1000 for m, e in top.items())


def test_port_calls(spark, tables):
    d, feed, _, _ = tables
    check(B.port_calls(spark, d).collect(), M.port_calls(feed), ["MMSI", "first_seq"],
          ["last_seq", "arrival", "departure", "stay_minutes", "Latitude", "Longitude", "n_reports"])


def test_ais_gaps(spark, tables):
    d, feed, _, _ = tables
    want = {k: dict(v, gap_minutes=v["seconds"] / 60) for k, v in M.legs(feed, True).items() if v["seconds"] > 1800}
    check(B.ais_gaps(spark, d).collect(), want, ["ShipMMSI", "to_seq"], ["from_seq", "gap_minutes", "distance_km"])


def test_speed_quantiles_and_hourly_estimates_within_bounds(spark, tables):
    d, feed, _, _ = tables
    types = {}
    for r, m in M.readable(feed):
        if m["MessageType"] in ("ShipStaticData", "ExtendedClassBPositionReport"):
            code = M.as_int(M.body(m, m["MessageType"], "Type"))
            mmsi = M.as_int(M.meta(m, "MMSI"))
            if code is not None and mmsi is not None:
                types[mmsi] = code
    def category(code):
        if code is None:
            return "unknown"
        for cat, codes in (("fishing", {30}), ("tug", {31, 32, 52}), ("yacht", {36, 37}),
                           ("passenger", set(range(60, 70))), ("cargo", set(range(70, 80))), ("tanker", set(range(80, 90)))):
            if code in codes:
                return cat
        return "other"
    speeds = defaultdict(list)
    for r, m in M.readable(feed):
        if m["MessageType"] != "PositionReport":
            continue
        mmsi, sog = M.as_int(M.meta(m, "MMSI")), M.as_float(M.body(m, "PositionReport", "Sog"))
        if mmsi is not None and sog is not None and 0 <= sog <= 102.2:
            speeds[category(types.get(mmsi))].append(sog)
    got = {r.category: r for r in B.approx_speed_quantiles(spark, d).collect()}
    assert set(got) == set(speeds)
    for cat, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
    hours = defaultdict(set)
    msgs = defaultdict(int)
    for r, m in M.readable(feed):
        mmsi = M.as_int(M.meta(m, "MMSI"))
        if mmsi is not None:
            h = r["broker_time"].replace(minute=0, second=0, microsecond=0)
            hours[h].add(mmsi)
            msgs[h] += 1
    est = {_norm(r.hour): r for r in B.approx_hourly_active_ships(spark, d).collect()}
    assert set(est) == {_norm(h) for h in hours}
    for h, ships in hours.items():
        row = est[_norm(h)]
        assert row.n_messages == msgs[h] and abs(row.n_ships_est - len(ships)) <= 0.05 * len(ships)
