"""Decoding feed records: reject reasons, typed fields, event time and text clean-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedgen import feed_df, message, static
from shipwake.functions.text import normalize_destination, trim_spaces
from shipwake.functions.timeparse import parse_event_time
from shipwake.operators import messages, registry


def test_reject_reasons_follow_check_order(spark):
    values = [None, b"\xff\xfe{}", b"{bad", b"", b"[1, 2]", b'"text"', b"{}", b'{"MessageType": 5}',
              b'{"messagetype": "PositionReport"}', b'{"MessageType": null}', message("PositionReport", 1, 1.0, 2.0)]
    got = dict(messages.rejected_records(feed_df(spark, values)).select("seq", "reject_reason").collect())
    assert got == {1: "null_value", 2: "not_utf8", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json",
                   7: "no_message_type", 8: "no_message_type", 9: "no_message_type", 10: "no_message_type"}


def test_every_record_is_readable_or_rejected_once(spark):
    values = [b"{bad", message("PositionReport", 1, 1.0, 2.0), message("ShipStaticData", 2, 3.0, 4.0), None]
    feed = feed_df(spark, values, batch_size=2, replay_batches=(0,))
    rejected = {r.seq for r in messages.rejected_records(feed).collect()}
    readable = {r.seq for r in messages.metadata(feed).collect()}
    assert rejected.isdisjoint(readable)
    assert rejected | readable == {1, 2, 3, 4}
    assert messages.metadata(feed).count() == 2


def test_mmsi_beyond_32_bits_gives_null_and_drops_the_position(spark):
    feed = feed_df(spark, [message("PositionReport", 3_000_000_000, 1.0, 2.0), message("PositionReport", 7, 0.0, 91.0)])
    raw = {r.seq: r for r in messages.raw_positions(feed).collect()}
    assert raw[1].ShipMMSI is None
    kept = messages.position_records(feed).collect()
    assert [(r.seq, r.ShipMMSI, r.Latitude, r.Longitude) for r in kept] == [(2, 7, 0.0, 91.0)]
    meta = {r.seq: r for r in messages.metadata(feed).collect()}
    assert meta[1].MMSI is None and meta[1].MMSI_String == "3000000000"


def test_metadata_names_are_case_sensitive(spark):
    feed = feed_df(spark, [message("PositionReport", 5, meta_extra={"Latitude": 1.0, "latitude": 2.5})])
    (row,) = messages.metadata(feed).collect()
    assert row.latitude == 2.5 and row.longitude is None


def test_parse_event_time_truncates_to_microseconds(spark):
    texts = ["2026-03-02 10:00:07 +0000 UTC", "2026-03-02 10:00:07.1 +0000 UTC",
             "2026-03-02 10:00:07.1234567 +0000 UTC", "2026-03-02 10:00:07.123456789 +0000 UTC", "junk",
             "2026-03-02 10:00:07.123 UTC", "2026-13-02 10:00:07 +0000 UTC", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    base = dt.datetime(2026, 3, 2, 10, 0, 7)
    assert got == [base, base.replace(microsecond=100000), base.replace(microsecond=123456),
                   base.replace(microsecond=123456), None, None, None, None]


def test_parse_event_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:07.5 +0000 UTC",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(dt.datetime(2026, 3, 2, 10, 0, 7, 500000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == expected


def test_trim_spaces_keeps_tabs_and_empty_names(spark):
    df = spark.createDataFrame([("AB  ",), ("   ",), ("\tAB \t",), (None,), ("  A B  ",)], "n string")
    assert [r[0] for r in df.select(trim_spaces(F.col("n"))).collect()] == ["AB", "", "\tAB \t", None, "A B"]


def test_normalize_destination(spark):
    df = spark.createDataFrame([("  new  harrow@@@",), ("NEW HARROW",), ("@@@",), ("   ",), ("rotterdam\t",)], "d string")
    got = [r[0] for r in df.select(normalize_destination(F.col("d"))).collect()]
    assert got == ["NEW HARROW", "NEW HARROW", None, None, "ROTTERDAM"]


def test_hull_sums_truncate_on_the_wire_and_null_terms_reject(spark):
    feed = feed_df(spark, [static(11, 100, dims=(10.5, 2.25, 3, 4)), static(12, 101, dims=(None, 2, 3, 4))])
    rows = {r.first_seq: r for r in registry.ship_rows(feed).collect()}
    assert rows[1].Length == 12 and rows[1].Width == 7
    assert rows[2].Length is None
    assert [r.first_seq for r in registry.ship_records(feed).collect()] == [1]


def test_invalid_imo_numbers_are_dropped(spark):
    feed = feed_df(spark, [static(1, None), static(2, 0), static(3, -1), static(4, 1)], batch_size=10)
    assert [r.ImoNumber for r in registry.ship_records(feed).collect()] == [1]


def test_duplicates_collapse_within_a_batch_only(spark):
    same = static(5, 500, name="SAME   ")
    feed = feed_df(spark, [same, same, same], batch_size=2)
    rows = sorted((r.batch_id, r.first_seq) for r in registry.ship_records(feed).collect())
    assert rows == [(0, 1), (1, 3)]


def test_class_b_handler_reads_body_fields(spark):
    body = {"UserID": 9, "Name": "PAD   ", "Type": 37, "Latitude": 1.5, "Longitude": 2.5, "Sog": 3.0, "Cog": 4.0,
            "TrueHeading": 5, "Dimension": {"A": 1, "B": 2, "C": 3, "D": 4}}
    feed = feed_df(spark, [message("ExtendedClassBPositionReport", 9, body=body), message("extendedclassbpositionreport", 9, body=body)])
    rows = messages.extract_message_type(feed, messages.CLASS_B_EXTENDED).collect()
    assert len(rows) == 1 and rows[0].Name == "PAD   " and rows[0].A == 1 and rows[0].Type == 37


def test_identity_text_keeps_its_digits(spark):
    values = ["257990001.0", "1e3", "3000000000", '"0012"', "true", "null", '"a\\"b"', "12.50"]
    rows = [(i, f'{{"MessageType": "T", "Message": {{}}, "MetaData": {{"MMSI": 5, "MMSI_String": {v}}}}}'.encode()) for i, v in enumerate(values)]
    got = {r.seq: r.MMSI_String for r in messages.metadata(spark.createDataFrame(rows, "seq long, msg_value binary")).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 5, 6, 7)] == ["257990001.0", "1e3", "3000000000", "0012", None, 'a"b', "12.50"]


def test_a_message_is_parsed_once(spark):
    plan = messages.decode(feed_df(spark, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
