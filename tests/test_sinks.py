"""Record sinks (Parquet, Avro) and JDBC table appends, checked by reading back."""

from __future__ import annotations

from feedgen import feed_df, message, static
from shipwake.operators import messages, registry
from shipwake.session import scratch_dir
from shipwake.sources.sinks import append_jdbc, read_jdbc, read_records, write_records
from shipwake.sources.kafka import publish_by_type


def test_position_records_round_trip_through_avro(spark):
    feed = feed_df(spark, [message("PositionReport", 5, 1.5, 2.5), message("ShipStaticData", 6, 3.0, 4.0)])
    records = messages.with_record_key(messages.position_records(feed))
    path = scratch_dir(spark, "avro-records")
    write_records(records, path, fmt="avro")
    back = read_records(spark, path, fmt="avro")
    assert sorted(map(tuple, back.select("seq", "ShipMMSI", "Latitude", "Longitude", "record_key").collect())) == \
        sorted(map(tuple, records.select("seq", "ShipMMSI", "Latitude", "Longitude", "record_key").collect()))


def test_ship_records_append_over_jdbc(spark):
    feed = feed_df(spark, [static(11, 100, name="ONE"), static(12, 101, name="TWO")])
    ships = registry.ship_records(feed).select("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width")
    # An in-memory embedded database that only this process sees.
    url = "jdbc:derby:memory:shipwake_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc(ships, url, "SHIPS", props)
    append_jdbc(ships.limit(0), url, "SHIPS", props)
    back = read_jdbc(spark, url, "SHIPS", props)
    assert sorted((r.IMONUMBER if "IMONUMBER" in r else r.ImoNumber) for r in back.collect()) == [100, 101]


def test_publish_by_type_keys_messages(spark):
    msgs = spark.createDataFrame([("PositionReport", b"{}")], "message_type string, msg_value binary")
    (row,) = publish_by_type(msgs).collect()
    assert bytes(row.key) == b"PositionReport" and bytes(row.value) == b"{}"
