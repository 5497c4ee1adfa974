"""Balanced map parts: whole cover, exact numbers and equal load."""

from __future__ import annotations

from collections import Counter

import pytest

import model as M
from shipwake.operators.parts import balanced_parts, count_by_part
from shipwake.plans import batch


def verify(rows, points):
    for n in (4, 6, 8):
        parts = [r for r in rows if r.n_parts == n]
        assert sorted(r.part for r in parts) == list(range(n))
        assert all(r.lat_min < r.lat_max and r.lon_min < r.lon_max for r in parts)
        assert sum((r.lat_max - r.lat_min) * (r.lon_max - r.lon_min) for r in parts) == pytest.approx(360 * 180)
        within = lambda x, low, high, edge: low <= x and (x < high or x == high == edge)
        inside = lambda r, la, lo: within(la, r.lat_min, r.lat_max, 90) and within(lo, r.lon_min, r.lon_max, 180)
        assert {r.part: r.n_positions for r in parts} == {r.part: sum(inside(r, *p) for p in points) for r in parts}
        assert sum(r.n_positions for r in parts) == len(points)
        shared = max([*Counter(la for la, _ in points).values(), *Counter(lo for _, lo in points).values()], default=0)
        assert max(r.n_positions for r in parts) <= 1.2 * len(points) / n + 2 * shared


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_parts_of_the_feed(spark, data_root, tmp_path, name):
    d = str(data_root / name)
    points = [(la, lo) for _, _, la, lo in M.position_records(M.read_rows(f"{d}/ais_feed.parquet")) if abs(la) <= 90 and abs(lo) <= 180]
    verify(batch.balanced_map_parts(spark, d, str(tmp_path)).collect(), points)
    stored = spark.read.parquet(str(tmp_path / "positions_by_part4"))
    assert stored.count() == len(points) and stored.select("part").distinct().count() == 4


@pytest.mark.parametrize("points", [[], [(90.0, 180.0)] * 9, [(-90.0, -180.0)] * 5 + [(1.0, 2.0)], [(0.0, float(i)) for i in range(50)]])
def test_parts_of_odd_positions(spark, points):
    positions = spark.createDataFrame(points, "Latitude double, Longitude double")
    verify(count_by_part(positions, {n: balanced_parts(positions, n) for n in (4, 6, 8)}).collect(), points)
