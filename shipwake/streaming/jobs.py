"""The stream jobs: fan-out into the ships and history tables, the live map,
windowed counts, first sightings, quarantine, the recent-positions view and
trajectory legs.

Each function takes the raw feed as a streaming DataFrame (from Kafka or a
replay), starts one query with its own checkpoint and returns it.  Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that
skip epochs that are complete, so a re-run epoch never writes twice.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shipwake.functions import json as J
from shipwake.functions.geo import EARTH_RADIUS_KM, valid_coordinates
from shipwake.functions.timeparse import parse_event_time
from shipwake.operators import audit, history, live, messages, registry
from shipwake.operators.density import with_cells
from shipwake.operators.ranking import number_rows
from shipwake.streaming.tables import EpochTable, KeyedTable

SHIPS_SCHEMA = ("ImoNumber bigint, MMSI bigint, ShipName string, MaximumStaticDraught double, Length double, "
                "Width double, timestamp timestamp, source string, first_seq bigint")
HISTORY_SCHEMA = "id bigint, ShipMMSI bigint, Latitude double, Longitude double, timestamp timestamp"
QUARANTINE_SCHEMA = "stage string, seq bigint, reason string"
STEPS_SCHEMA = ("last_seq bigint, last_batch bigint, last_id bigint, n_rows bigint, cut_age bigint, cut_id bigint, "
                "offsets map<int, bigint>")
LIVE_SCHEMA = ("ShipMMSI bigint, Latitude double, Longitude double, x int, y int, first_seq bigint, "
               "last_seq bigint")
SIGHTINGS_SCHEMA = ("MMSI bigint, first_seq bigint, first_broker_time timestamp, message_type string, "
                    "ShipName string")
RECENT_SCHEMA = "seq bigint, broker_time timestamp, ShipMMSI bigint, Latitude double, Longitude double"
RECENT_MAX_SCHEMA = "max_broker_time timestamp"


def stored_columns(schema: str) -> list[str]:
    """The column names of a table's schema."""
    return [column.split()[0] for column in schema.split(", ")]


def _start(writer, checkpoint: str, trigger_seconds: float | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def kept_for_reuse(rows: DataFrame) -> DataFrame:
    """Keep the shuffled rows of a micro-batch in one part per core.

    Adaptive execution leaves the last shuffle of kept rows in as many parts as the session
    has shuffle partitions, which costs more than the rows themselves.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()


# ------------------------------------------------------------------ fan-out

class FeedTables:
    """The ships table and the position history, extended by one micro-batch at a time.

    New ships and positions are appended.  A trim only moves ``cut``, the age of the
    newest deleted row, which readers filter on.  One row of progress per
    step holds the cut and the counters that the next step starts from; it is
    written last, so a step without one is run again, and tables that it has
    written already are not written twice.
    """

    def __init__(self, spark, root: str, register: DataFrame, stored: DataFrame, cap: int = history.DEFAULT_CAP,
                 chunk: int = history.DEFAULT_CHUNK):
        self.ships = EpochTable(spark, f"{root}/ships", SHIPS_SCHEMA)
        self.positions = EpochTable(spark, f"{root}/history", HISTORY_SCHEMA)
        self.quarantine = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.steps = EpochTable(spark, f"{root}/steps", STEPS_SCHEMA)
        self.spark, self.register, self.stored, self.cap, self.chunk = spark, register, stored, cap, chunk
        self._last: tuple[int, Row] | None = None

    def progress(self, before: int | None = None) -> Row:
        """The counters after the last finished step."""
        if self._last and (before is None or self._last[0] < before):
            return self._last[1]
        latest = self.steps.latest(before)
        if latest is not None:
            return latest.first()
        n, last_id = self.stored.agg(F.count(F.lit(1)), F.coalesce(F.max("id"), F.lit(0))).first()
        return Row(last_seq=0, last_batch=None, last_id=last_id, n_rows=n, cut_age=None, cut_id=None, offsets={})

    def finish(self, epoch: int, progress: Row) -> None:
        values = progress.asDict() | {"offsets": F.create_map(*(F.lit(x) for pair in progress.offsets.items() for x in pair))}
        columns = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(STEPS_SCHEMA)]
        self.steps.write_version(self.spark.range(0, 1, 1, 1).select(*columns), epoch)
        self._last = (epoch, progress)

    def ships_table(self, before: int | None = None) -> DataFrame:
        """The register and the ships of the feed, with the arrival number that registered each (null: the register)."""
        old = self.register.select("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width",
                                   "timestamp", F.lit("existing").alias("source"), F.lit(None).cast("long").alias("first_seq"))
        return old.unionByName(self.ships.read(before))

    def history_table(self, progress: Row | None = None, before: int | None = None) -> DataFrame:
        """The stored positions and the feed's, without those that trims deleted."""
        progress = progress or self.progress()
        rows = self.stored.select(*history.HISTORY_COLUMNS).unionByName(self.positions.read(before))
        return rows if progress.cut_age is None else rows.filter(history.newer_than(progress.cut_age, progress.cut_id))

    def insert(self, batch: DataFrame, epoch: int, progress: Row) -> Row:
        """Register the ships of a batch, then store the positions of registered ships; returns the new counters.

        Refused rows go to the quarantine table with the stage that refused them.
        """
        load = registry.ShipsLoad(registry.ship_records(batch), self.ships_table(before=epoch))
        self.ships.write(load.inserted_with("first_seq"), epoch)
        keys = self.ships_table().select("MMSI", F.col("first_seq").alias("since"))
        records = messages.position_records(batch, keep=("seq", "batch_id", "broker_time"))
        kept = history.positions_of_known_ships(records, keys, at_arrival=True)
        numbered = number_rows(kept, ["seq"], F.date_trunc("second", F.col("broker_time")), progress.last_id, "id")
        self.positions.write(numbered.select("id", "ShipMMSI", "Latitude", "Longitude", F.col("broker_time").alias("timestamp")), epoch)
        orphans = history.orphan_positions(records, keys).select(
            F.lit("orphan").alias("stage"), "seq", F.lit("unregistered_ship").alias("reason"))
        self.quarantine.write(registry.registry_quarantine(batch, load).unionByName(orphans)
                              .unionByName(rejects_before_ships(batch)), epoch)
        added = self.positions.read(among=[epoch]).count()
        new = progress.asDict() | {"last_id": progress.last_id + added, "n_rows": progress.n_rows + added}
        if deleted := history.rows_to_delete(new["n_rows"], self.cap, self.chunk):
            new["cut_age"], new["cut_id"] = history.oldest_end(self.history_table(progress, before=epoch + 1), deleted)
            new["n_rows"] -= deleted
        return Row(**new)


def rejects_before_ships(batch: DataFrame) -> DataFrame:
    """Records that are not readable messages, and positions that lack a field."""
    unreadable = messages.rejected_records(batch).select(
        F.lit("bridge").alias("stage"), "seq", F.col("reject_reason").alias("reason"))
    incomplete = messages.raw_positions(batch).select(
        F.lit("position_wire").alias("stage"), "seq",
        registry.null_fields(["ShipMMSI", "Latitude", "Longitude"]).alias("reason")).filter(F.col("reason").isNotNull())
    return unreadable.unionByName(incomplete)


def fan_out(stream: DataFrame, tables: FeedTables, checkpoint: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """One source drives the ship branch and then the position branch of every micro-batch.

    Ships are inserted first, so a position is kept when its ship was
    accepted at a seq no later than its own, within a batch too.  Feed
    batches that were stored before are skipped, and empty ones write nothing.
    """
    def process(batch_df: DataFrame, epoch: int) -> None:
        progress = tables.progress(before=epoch)
        batch = batch_df if progress.last_batch is None else batch_df.filter(F.col("batch_id") > progress.last_batch)
        batch = messages.decode(batch).persist()
        try:
            last = batch.agg(F.max("batch_id")).first()[0]
            if last is not None:
                new = tables.insert(batch, epoch, progress)
                tables.finish(epoch, Row(**(new.asDict() | {"last_batch": last})))
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ live topic

RECORDS_SCHEMA = ("kafka_partition int, kafka_offset bigint, broker_time timestamp, arrival_no bigint, message_type string, "
                  "msg_key binary, msg_value binary")


def ingest_topic(stream: DataFrame, tables: FeedTables, root: str, checkpoint: str,
                 trigger_seconds: float | None = None) -> StreamingQuery:
    """Land each record of the raw topic once, numbered in arrival order, and feed both branches with it.

    ``stream`` has only what the topic gives: kafka_partition, kafka_offset,
    broker_time, msg_key and msg_value.  A partition is read in the order of
    its offsets, so a record at or below the last landed offset is one that is
    read again.  The numbering continues from the last finished step, whatever
    the division into micro-batches.
    """
    landed = EpochTable(stream.sparkSession, f"{root}/records", RECORDS_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        progress = tables.progress(before=epoch)
        new = batch_df
        if progress.offsets:
            seen = F.create_map(*(F.lit(x) for pair in progress.offsets.items() for x in pair))
            new = new.filter(F.col("kafka_offset") > F.coalesce(F.try_element_at(seen, "kafka_partition"), F.lit(-1)))
        new = new.dropDuplicates(["kafka_partition", "kafka_offset"])
        numbered = number_rows(new, ["broker_time", "kafka_partition", "kafka_offset"], F.date_trunc("second", F.col("broker_time")),
                               progress.last_seq, "arrival_no")
        kind = F.when(F.col("_readable"), J.message_type())
        arrived = kept_for_reuse(messages.decode(numbered))
        try:
            landed.write(arrived.withColumn("message_type", kind).select(*stored_columns(RECORDS_SCHEMA)), epoch)
            ends = arrived.groupBy("kafka_partition").agg(F.max("kafka_offset"), F.max("arrival_no")).collect()
            if not ends:
                return
            done = tables.insert(arrived.withColumnsRenamed({"arrival_no": "seq"}).withColumn("batch_id", F.lit(epoch).cast("long")),
                                 epoch, progress)
        finally:
            arrived.unpersist()
        tables.finish(epoch, Row(**(done.asDict() | {
            "last_seq": max(last for _, _, last in ends), "offsets": progress.offsets | {p: offset for p, offset, _ in ends}})))

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


def read_topic_records(spark, root: str) -> DataFrame:
    """All landed records with their arrival numbers and values."""
    return EpochTable(spark, f"{root}/records", RECORDS_SCHEMA).read()


# ------------------------------------------------------------------ live map

def live_positions(stream: DataFrame, root: str, checkpoint: str,
                   trigger_seconds: float | None = None) -> StreamingQuery:
    """Keep every ship's last plottable position current; ships never expire.

    Each trigger writes the ships that changed.  What is known of a ship is read from the
    map itself, so a trigger costs as much as its records and the map, however many
    partitions the session shuffles into.
    """
    table = live_table(stream.sparkSession, root)

    def upsert(batch_df: DataFrame, epoch: int) -> None:
        changed = live.continued_map(live.live_map(batch_df), table.read(before=epoch))
        table.write(changed.select(*stored_columns(LIVE_SCHEMA)), epoch)

    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, trigger_seconds)


def live_table(spark, root: str) -> KeyedTable:
    """The live map that :func:`live_positions` keeps under ``root``."""
    return KeyedTable(spark, f"{root}/live", LIVE_SCHEMA, ["ShipMMSI"])


# ------------------------------------------------------------------ windows

def density_window_fixes(stream: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    fx = messages.readable_messages(stream, {
        "ShipMMSI": J.mmsi("int").cast("bigint"),
        "Latitude": J.meta("latitude", "double"),
        "Longitude": J.meta("longitude", "double"),
        "event_time": parse_event_time(J.meta("time_utc", "string"))}, keep=keep, dedupe=False)
    return fx.filter(F.col("ShipMMSI").isNotNull() & F.col("event_time").isNotNull()
                     & valid_coordinates(F.col("Latitude"), F.col("Longitude")))


DENSITY_SCHEMA = "window_start timestamp, cell_lat int, cell_lon int, n_fixes bigint, n_ships bigint"
COUNTS_SCHEMA = "window_start timestamp, message_type string, n_messages bigint"
NEWEST_SCHEMA = "newest_us bigint"


class WindowTable:
    """Counts per event-time window: of closed windows, each written once, and of open ones as they stand.

    An open window keeps its count per key, and per ship where ships are told apart,
    so what is kept grows with the traffic of the open windows alone.
    """

    def __init__(self, spark, root: str, schema: str, window: str, delay: str, ships: str | None = None):
        self.columns = stored_columns(schema)
        self.keys = [c for c in self.columns if not c.startswith("n_")]
        self.window, self.delay, self.ships = window, F.expr(f"INTERVAL {delay}"), ships
        ship_column = [f"{ships} bigint"] if ships else []
        kept = [c for c in schema.split(", ") if c.split()[0] in self.keys]
        self.closed = EpochTable(spark, f"{root}/windows", schema)
        self.open = EpochTable(spark, f"{root}/open_windows", ", ".join([*kept, *ship_column, "n bigint"]))
        self.clock = EpochTable(spark, f"{root}/windows_clock", NEWEST_SCHEMA)

    def _totals(self, counts: DataFrame) -> DataFrame:
        ships = [F.count(self.ships)] if self.ships else []
        return counts.groupBy(*self.keys).agg(F.sum("n"), *ships).toDF(*self.columns)

    def add(self, events: DataFrame, epoch: int) -> None:
        """Count a micro-batch of events: their batch_id, event_time and keys.

        An event is late if its window had ended by the newest event of the feed batches before its own,
        less the delay; so the division into micro-batches changes no count.
        """
        events = events.withColumn("window_start", F.window("event_time", self.window)["start"]).persist()
        try:
            last = self.clock.latest(before=epoch)
            newest = last.first()[0] if last is not None else None
            ends = events.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("_end"))
            earlier = F.max("_end").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
            before = ends.select("batch_id", F.timestamp_micros(F.greatest(earlier, F.lit(newest).cast("long"))).alias("_newest"))
            end = F.col("window_start") + F.expr(f"INTERVAL {self.window}")
            timely = events.join(before, "batch_id").filter(F.col("_newest").isNull() | (end > F.col("_newest") - self.delay))
            kept = [*self.keys, *([self.ships] if self.ships else [])]
            counts = timely.groupBy(*kept).agg(F.count(F.lit(1)).alias("n"))
            still_open = self.open.latest(before=epoch)
            if still_open is not None:
                counts = counts.unionByName(still_open).groupBy(*kept).agg(F.sum("n").alias("n"))
            latest = ends.agg(F.max("_end")).first()[0]
            newest = max((t for t in (newest, latest) if t is not None), default=None)
            is_open = F.coalesce(end > F.timestamp_micros(F.lit(newest).cast("long")) - self.delay, F.lit(True))
            self.closed.write(self._totals(counts.filter(~is_open)), epoch)
            self.open.write_version(counts.filter(is_open), epoch)
            self.clock.write_version(events.sparkSession.range(0, 1, 1, 1).select(F.lit(newest).cast("long").alias("newest_us")), epoch)
        finally:
            events.unpersist()

    def read(self) -> DataFrame:
        """All windows with counted events."""
        still_open = self.open.latest()
        return self.closed.read() if still_open is None else self.closed.read().unionByName(self._totals(still_open))


def density_table(spark, root: str, window: str = "10 minutes", delay: str = "10 minutes") -> WindowTable:
    """The windows that :func:`density_windows` counts under ``root``."""
    return WindowTable(spark, root, DENSITY_SCHEMA, window, delay, ships="ShipMMSI")


def message_count_table(spark, root: str, window: str = "1 minute", delay: str = "5 minutes") -> WindowTable:
    """The windows that :func:`message_windows` counts under ``root``."""
    return WindowTable(spark, root, COUNTS_SCHEMA, window, delay)


def density_windows(stream: DataFrame, root: str, checkpoint: str, window: str = "10 minutes",
                    delay: str = "10 minutes", cell_deg: float = 1.0,
                    trigger_seconds: float | None = None) -> StreamingQuery:
    """Fixes and distinct ships per cell per event-time window; fixes of closed windows are dropped."""
    table = density_table(stream.sparkSession, root, window, delay)

    def count(batch_df: DataFrame, epoch: int) -> None:
        fixes = with_cells(density_window_fixes(batch_df, keep=("batch_id",)), cell_deg)
        table.add(fixes.select("batch_id", "event_time", "cell_lat", "cell_lon", "ShipMMSI"), epoch)

    return _start(stream.writeStream.foreachBatch(count), checkpoint, trigger_seconds)


def message_windows(stream: DataFrame, root: str, checkpoint: str, window: str = "1 minute",
                    delay: str = "5 minutes", trigger_seconds: float | None = None) -> StreamingQuery:
    """Messages per type per event-time window; late data past the watermark is dropped."""
    table = message_count_table(stream.sparkSession, root, window, delay)

    def count(batch_df: DataFrame, epoch: int) -> None:
        sent = messages.readable_messages(batch_df, {
            "message_type": J.message_type(),
            "event_time": parse_event_time(J.meta("time_utc", "string"))}, keep=("batch_id",), dedupe=False)
        table.add(sent.filter(F.col("event_time").isNotNull()), epoch)

    return _start(stream.writeStream.foreachBatch(count), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ first sightings

def first_sightings(stream: DataFrame, root: str, checkpoint: str,
                    trigger_seconds: float | None = None) -> StreamingQuery:
    """Announce each transmitter once: its first message, never again, also after a restart."""
    spark = stream.sparkSession
    table = EpochTable(spark, f"{root}/sightings", SIGHTINGS_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        firsts = audit.first_sightings(audit.transmitter_messages(batch_df))
        announced = table.read(before=epoch).select("MMSI")
        table.write(firsts.join(announced, "MMSI", "left_anti").select(
            "MMSI", "first_seq", "first_broker_time", "message_type", "ShipName"), epoch)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ quarantine

def quarantine_rows(batch: DataFrame) -> DataFrame:
    """Bridge rejects and wire-contract rejects of ship and position records."""
    bridge = messages.rejected_records(batch).select(
        F.lit("bridge").alias("stage"), "seq", F.col("reject_reason").alias("reason"))
    ships = registry.ship_rows(batch).select(
        F.lit("ship_wire").alias("stage"), F.col("first_seq").alias("seq"),
        registry.null_fields(registry.SIX).alias("reason"))
    positions = messages.raw_positions(batch).select(
        F.lit("position_wire").alias("stage"), "seq",
        registry.null_fields(["ShipMMSI", "Latitude", "Longitude"]).alias("reason"))
    return bridge.unionByName(ships.unionByName(positions).filter(F.col("reason").isNotNull()))


def quarantine(stream: DataFrame, root: str, checkpoint: str,
               trigger_seconds: float | None = None) -> StreamingQuery:
    spark = stream.sparkSession
    table = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        batch = messages.decode(batch_df).persist()
        try:
            table.write(quarantine_rows(batch), epoch)
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ recent positions

def recent_positions(stream: DataFrame, root: str, checkpoint: str, horizon_seconds: float = 60.0,
                     trigger_seconds: float | None = None) -> StreamingQuery:
    """A rolling view of the last ``horizon`` seconds of position records, evicting as time advances."""
    spark = stream.sparkSession
    view = EpochTable(spark, f"{root}/recent", RECENT_SCHEMA)
    clock = EpochTable(spark, f"{root}/recent_clock", RECENT_MAX_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        previous_clock = clock.latest(before=epoch)
        batch_max = batch_df.agg(F.max("broker_time")).first()[0]
        prev_max = previous_clock.first()[0] if previous_clock is not None else None
        candidates = [t for t in (batch_max, prev_max) if t is not None]
        if not candidates:
            return
        now = max(candidates)
        records = messages.position_records(batch_df, keep=("seq", "broker_time")).select(
            "seq", "broker_time", "ShipMMSI", "Latitude", "Longitude")
        previous = view.latest(before=epoch)
        current = records if previous is None else previous.unionByName(records)
        view.write_version(history.recent_positions(current, now, horizon_seconds), epoch)
        clock.write_version(spark.createDataFrame([(now,)], RECENT_MAX_SCHEMA), epoch)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ trajectory legs

LEG_SCHEMA = "ShipMMSI long, from_seq long, to_seq long, seconds double, distance_km double"
LAST_FIX_SCHEMA = "seq long, event_us long, lat double, lon double"


def _legs_in_arrival_order(key, frames, state: GroupState):
    """Link a ship's new fixes, in seq order, to its previous fix kept in state."""
    (mmsi,) = key
    pdf = pd.concat(list(frames), ignore_index=True)
    pdf = pdf.drop_duplicates("seq").sort_values("seq")
    chain = pdf[["seq", "event_us", "lat", "lon"]]
    if state.exists:
        last_seq, last_us, last_lat, last_lon = state.get
        chain = chain[chain["seq"] > last_seq]
        if chain.empty:
            return
        prev = pd.DataFrame({"seq": [last_seq], "event_us": [last_us], "lat": [last_lat], "lon": [last_lon]})
        chain = pd.concat([prev.astype(chain.dtypes.to_dict()), chain], ignore_index=True)
    if chain.empty:
        return
    chain = chain.astype({"seq": "int64", "event_us": "int64", "lat": "float64", "lon": "float64"})
    frm, to = chain.iloc[:-1].reset_index(drop=True), chain.iloc[1:].reset_index(drop=True)
    if len(to):
        phi1, phi2 = np.radians(frm["lat"].to_numpy()), np.radians(to["lat"].to_numpy())
        dphi = np.radians(to["lat"].to_numpy() - frm["lat"].to_numpy())
        dlam = np.radians(to["lon"].to_numpy() - frm["lon"].to_numpy())
        a = np.sin(dphi / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin(dlam / 2) ** 2
        dist = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a))
        yield pd.DataFrame({"ShipMMSI": mmsi, "from_seq": frm["seq"], "to_seq": to["seq"],
                            "seconds": (to["event_us"] - frm["event_us"]) / 1e6, "distance_km": dist})
    last = chain.iloc[-1]
    state.update((int(last["seq"]), int(last["event_us"]), float(last["lat"]), float(last["lon"])))


def trajectory_legs(stream: DataFrame, out_path: str, checkpoint: str,
                    trigger_seconds: float | None = None) -> StreamingQuery:
    """Emit legs as fixes arrive; each ship's last fix is kept in the state store across restarts."""
    fx = density_window_fixes(stream).select(
        "seq", "ShipMMSI", F.unix_micros("event_time").alias("event_us"),
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"))
    legs = fx.groupBy("ShipMMSI").applyInPandasWithState(
        _legs_in_arrival_order, outputStructType=LEG_SCHEMA, stateStructType=LAST_FIX_SCHEMA,
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    return _start(legs.writeStream.outputMode("append").format("parquet").option("path", out_path),
                  checkpoint, trigger_seconds)


# ------------------------------------------------------------------ box alerts

ALERTS_SCHEMA = "seq bigint, box_id bigint, ShipMMSI bigint, event_time timestamp, alert string"
LAST_SEEN_SCHEMA = "ShipMMSI bigint, seq bigint, event_time timestamp, Latitude double, Longitude double"


def box_alerts(stream: DataFrame, boxes: DataFrame, root: str, checkpoint: str,
               trigger_seconds: float | None = None) -> StreamingQuery:
    """Alert once whenever a ship enters or leaves a box, in the order in which its fixes arrive.

    Each ship's newest fix is kept for the next trigger.  Fixes older than an
    earlier one of their ship are late and left out.  A ship's fixes of one
    micro-batch, whose size the trigger bounds, are put in order together.
    """
    alerts = EpochTable(stream.sparkSession, f"{root}/alerts", ALERTS_SCHEMA)
    seen = EpochTable(stream.sparkSession, f"{root}/last_seen", LAST_SEEN_SCHEMA)
    columns = stored_columns(LAST_SEEN_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        fixes = live.plottable(density_window_fixes(batch_df)).select(*columns).dropDuplicates(["seq"])
        known = seen.latest(before=epoch)
        if known is not None:
            fixes = fixes.join(known.select("ShipMMSI", F.col("seq").alias("_after")), "ShipMMSI", "left") \
                .filter("_after IS NULL OR seq > _after").drop("_after").withColumn("new", F.lit(True)) \
                .unionByName(known.withColumn("new", F.lit(False)))
        else:
            fixes = fixes.withColumn("new", F.lit(True))
        order = Window.partitionBy("ShipMMSI").orderBy("seq")
        newest = F.max("event_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
        timely = fixes.withColumn("_newest", newest).filter("_newest IS NULL OR event_time >= _newest").drop("_newest")
        linked = timely.withColumn("last", F.lag(F.struct("Latitude", "Longitude")).over(order)).persist()
        try:
            alerts.write(live.box_crossings(linked.filter("new"), boxes), epoch)
            last = linked.groupBy("ShipMMSI").agg(F.max(F.struct(*columns[1:])).alias("fix"))
            seen.write_version(last.select("ShipMMSI", "fix.*"), epoch)
        finally:
            linked.unpersist()

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)


# ------------------------------------------------------------------ feed bridge

PUBLISHED_SCHEMA = "seq bigint, key binary, value binary"
_LOG = logging.getLogger("shipwake.bridge")


def bridge_batch(batch: DataFrame, boxes: DataFrame, types: list[str]) -> tuple[DataFrame, DataFrame]:
    """(published, rejected) for one batch of raw records.

    Published: well-formed messages of ``types`` whose MetaData position lies
    in at least one box, keyed by their type tag.  Rejected: every record
    that is not well-formed, with the first failing check.
    """
    msgs = messages.readable_messages(batch, {
        "message_type": J.message_type(),
        "latitude": J.meta("latitude", "double"),
        "longitude": J.meta("longitude", "double")}, keep=("seq", "msg_value"))
    chosen = messages.filter_message_types(msgs, types)
    published = live.inside_boxes(chosen, boxes, lat="latitude", lon="longitude").select(
        "seq", F.col("message_type").cast("binary").alias("key"), F.col("msg_value").alias("value"))
    rejected = messages.rejected_records(batch).select(
        F.lit("bridge").alias("stage"), "seq", F.col("reject_reason").alias("reason"))
    return published, rejected


def feed_bridge(stream: DataFrame, boxes: DataFrame, root: str, checkpoint: str,
                types: list[str] | None = None, trigger_seconds: float | None = None) -> StreamingQuery:
    """Keep subscribed, well-formed messages inside the watch boxes and publish them keyed by type.

    Malformed records never stop the job: each goes to the quarantine table
    with its reason, and every batch logs how many were skipped per reason.
    Offline the topic is an epoch table; with Kafka at hand, point
    :func:`shipwake.sources.kafka.write_topic` at the published records.
    """
    spark = stream.sparkSession
    chosen = types or ["PositionReport", "ShipStaticData"]
    topic = EpochTable(spark, f"{root}/topic", PUBLISHED_SCHEMA)
    rejects = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def process(batch_df: DataFrame, epoch: int) -> None:
        batch = messages.decode(batch_df).persist()
        try:
            published, rejected = bridge_batch(batch, boxes, chosen)
            topic.write(published, epoch)
            rejects.write(rejected, epoch)
        finally:
            batch.unpersist()
        summary = rejects.read(among=[epoch]).groupBy("reason").count().collect()
        for row in summary:
            _LOG.warning("epoch %s: skipped %d malformed records (%s)", epoch, row["count"], row["reason"])

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger_seconds)
