"""Small hand-built feeds for tests.

Every message, MMSI, IMO number and name below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
FEED_SCHEMA = ("seq bigint, kafka_partition int, kafka_offset bigint, batch_id bigint, broker_time timestamp, "
               "msg_key binary, msg_value binary")


def message(mtype, mmsi=None, lat=None, lon=None, name="TEST SHIP", time_utc="2026-03-02 00:00:00.123456789 +0000 UTC",
            body=None, meta_extra=None):
    meta = {"MMSI": mmsi, "MMSI_String": mmsi, "ShipName": name, "latitude": lat, "longitude": lon,
            "time_utc": time_utc}
    meta = {k: v for k, v in meta.items() if v is not None}
    meta.update(meta_extra or {})
    return json.dumps({"MessageType": mtype, "Message": {mtype: body or {}}, "MetaData": meta}).encode()


def static(mmsi, imo, name="TEST SHIP", draught=5.0, dims=(10, 2, 3, 4), batch_note=None, **kw):
    a, b, c, d = dims
    body = {"ImoNumber": imo, "MaximumStaticDraught": draught, "Dimension": {"A": a, "B": b, "C": c, "D": d},
            "Type": kw.pop("type_code", 70), "Destination": kw.pop("destination", "PORT"), "CallSign": "XX1"}
    return message("ShipStaticData", mmsi, 10.0, 20.0, name=name, body=body, **kw)


def feed_rows(values, batch_size=3, seconds=10):
    """Feed rows from message bytes: seq 1, 2, ...; batch_id by ``batch_size``; broker time every ``seconds``."""
    rows = []
    for i, v in enumerate(values):
        seq = i + 1
        rows.append((seq, 0, i, i // batch_size, T0 + dt.timedelta(seconds=seconds * i), None, v))
    return rows


def feed_df(spark, values, batch_size=3, seconds=10, replay_batches=()):
    rows = feed_rows(values, batch_size, seconds)
    rows += [r for r in rows if r[3] in set(replay_batches)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
