"""Messages that a live feed can hold and that must neither stop a job nor be misread (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from shipwake.operators import live, messages
from shipwake.operators.voyages import port_calls


def _feed(spark, texts):
    start = dt.datetime(2026, 3, 2)
    rows = [(i, 0, start + dt.timedelta(seconds=i), None, bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "seq long, batch_id long, broker_time timestamp, msg_key binary, msg_value binary")


def _position(mmsi="7", lat=1.0, lon=2.0, sog=0.1, cog=360.0, minute=0, tag="PositionReport"):
    return (f'{{"MessageType": "{tag}", "Message": {{"PositionReport": {{"Latitude": {lat}, "Longitude": {lon}, "Sog": {sog}, '
            f'"Cog": {cog}}}}}, "MetaData": {{"MMSI": {mmsi}, "latitude": {lat}, "longitude": {lon}, '
            f'"time_utc": "2026-03-02 10:{minute:02d}:00.123456789 +0000 UTC"}}}}')


@pytest.mark.parametrize("text, readable", [
    ('{"MessageType":"A"}', True), (' {"MessageType":"A"}\n', True), ('{"MessageType":"A","x":1,"x":2}', True),
    ('{"MessageType":"A"} trailing', False), ('{"MessageType":"A"}{"MessageType":"B"}', False),
    ('{"MessageType":"A"},{"MessageType":"B"}', False), ('{"MessageType":"A"', False), ("[1]", False)])
def test_only_one_complete_object_is_readable(spark, text, readable):
    assert messages.rejected_records(_feed(spark, [text])).count() == (not readable)


def test_mmsi_must_be_a_whole_number(spark):
    feed = _feed(spark, [_position(m) for m in ("257990001", '"123"', "12.7", "99999999999", "null")])
    assert [r.MMSI for r in messages.metadata(feed).orderBy("seq").collect()] == [257990001, None, None, None, None]


def test_a_huge_coordinate_does_not_stop_the_map(spark):
    feed = _feed(spark, [_position("1"), _position("2", lon=1e12), _position("3", lat=91, lon=181)])
    assert 1 in {r.MMSI if "MMSI" in r else r.ShipMMSI for r in live.live_map(feed).collect()}
