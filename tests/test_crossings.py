"""Box alerts and shared identities against plain loops over each ship."""

from __future__ import annotations

from collections import defaultdict

import pytest

import model as M
from shipwake.plans import batch
from test_tables import check


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def by_ship(d, kind=None):
    kinds = {r["seq"]: m["MessageType"] for r, m in M.readable(M.read_rows(f"{d}/ais_feed.parquet"))}
    out = defaultdict(list)
    for f in M.fixes(M.read_rows(f"{d}/ais_feed.parquet")):
        if f["ShipMMSI"] and f["Latitude"] and f["Longitude"] and kind in (None, kinds[f["seq"]]):
            out[f["ShipMMSI"]].append(f)
    return out


def test_separate_tracks(spark, folder):
    want = {}
    for ship, fixes in by_ship(folder, "PositionReport").items():
        tracks = []
        for f in sorted(fixes, key=lambda f: (f["event_time"], f["seq"])):
            near = []
            for i, last in enumerate(tracks):
                km = M.haversine(last["Latitude"], last["Longitude"], f["Latitude"], f["Longitude"])
                if km <= 0.5 + 60 * 1.852 * (f["event_time"] - last["event_time"]).total_seconds() / 3600:
                    near.append((km, i))
            i = min(near)[1] if near else len(tracks)
            tracks[i:i + 1] = [f]
            want[f["seq"],] = dict(ShipMMSI=ship, track_no=i + 1, event_time=f["event_time"])
    assert max(w["track_no"] for w in want.values()) > 1
    check(batch.separate_tracks(spark, folder).collect(), want, ["seq"], ["ShipMMSI", "track_no", "event_time"])
