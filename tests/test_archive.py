"""Archives: the CSV round trip and loading Python-literal captures."""

from __future__ import annotations

from feedgen import feed_df, message
from shipwake.plans.batch import archive_messages_by_type

# Made-up capture lines in the style of the recorded captures: Python literals,
# doubled quotes, a name with an apostrophe, escapes and repeated headers.
LINES = [
    ("c/A.csv", 1, "Message,MessageType,MetaData"),
    ("c/A.csv", 2, "\"{'A': {'UserID': 5, 'Valid': True, 'Name': \"\"O'NEIL\"\"}}\",A,"
                   "\"{'MMSI': 5, 'ShipName': 'PAD   ', 'latitude': 1.5, 'longitude': 2, 'time_utc': 't'}\""),
    ("c/A.csv", 3, "Message,MessageType,MetaData"),
    ("c/A.csv", 4, "\"{'A': {'UserID': 6, 'Payload': '\\x00\\x01', 'Spare': False}}\",A,"
                   "\"{'MMSI': 6, 'ShipName': '', 'latitude': 91, 'longitude': 181, 'time_utc': 't2'}\""),
    ("c/A.csv", 5, "\"{'A': {'UserID': 7\",A,\"{'MMSI': 7}\""),
]


def test_archive_is_read_back_once(spark, tmp_path):
    """Replayed records count once, and the counts do not come from another reading of the archive."""
    values = [message("PositionReport", 1, 1.0, 2.0), message("positionreport", 2, 3.0, 4.0), message("PositionReport", 3, 5.0, 6.0), b"{bad"]
    feed_df(spark, values, replay_batches=[0]).write.parquet(f"{tmp_path}/ais_feed.parquet")
    counts = archive_messages_by_type(spark, str(tmp_path))
    assert sorted(map(tuple, counts.collect())) == [("PositionReport", 2), ("positionreport", 1)]
    assert "csv" not in counts._jdf.queryExecution().toString().lower()
