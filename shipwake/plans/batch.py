"""Batch jobs over the feed and the stores.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame with the job's documented columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions import json as J
from shipwake.functions.geo import valid_coordinates
from shipwake.operators import audit, density, history, hulls, identity, live, messages, parts, registry, tracks
from shipwake.session import materialize, scratch_dir
from shipwake.sources import tables as T
from shipwake.streaming import jobs
from shipwake.streaming.tables import EpochTable

CAP = history.DEFAULT_CAP
CHUNK = history.DEFAULT_CHUNK
SUBSCRIBED_TYPES = ["PositionReport", "ShipStaticData"]
LISTED_TYPES = ["PositionReport", "ShipStaticData", "ExtendedClassBPositionReport"]
CHOSEN_CATEGORIES = ["cargo", "tanker"]
SHIPS_TABLE = ("ImoNumber bigint, MMSI bigint, ShipName string, MaximumStaticDraught double, Length double, "
               "Width double, timestamp timestamp, source string")
ORPHANS_TABLE = "seq bigint, ShipMMSI bigint, Latitude double, Longitude double"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as received; each job parses the messages that it reads."""
    return T.read_feed(spark, data_dir)


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.SHIP_REGISTER)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.STORED_POSITIONS)


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.WATCH_BOXES)


def _extend(spark: SparkSession, data_dir: str, store: str | None, name: str, schema: str,
            find: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add what ``find`` makes of new feed batches to the table ``name`` in the folder ``store``; returns the table.

    Batches that the table has are skipped, so a second run over the same feed
    adds nothing.  Without ``store`` the table is a new one in the checkpoint folder.
    """
    table = EpochTable(spark, f"{store or scratch_dir(spark, name)}/{name}", schema)
    feed, newest = table.new_batches(_feed(spark, data_dir))
    if newest is not None:
        table.write(find(feed), newest, partition_by)
    return table.read()


# ---------------------------------------------------------------- decoding

def reject_malformed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Log every feed record that the bridge skips, with the first failing check; returns the log."""
    return _extend(spark, data_dir, store, "reject_log", "seq bigint, reject_reason string",
                   lambda feed: messages.rejected_records(feed).select("seq", "reject_reason"))


def parse_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MetaData block of every readable message."""
    return messages.metadata(_feed(spark, data_dir))


def extract_ship_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ShipStaticData message flattened, nothing dropped."""
    return messages.static_reports(_feed(spark, data_dir)).select(
        "seq", "batch_id", "MMSI", "ShipName", "ImoNumber", "MaximumStaticDraught", "A", "B", "C", "D",
        "Type", "Destination", "CallSign")


def flatten_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class A PositionReport as the 13-column report, coordinates from the body."""
    return messages.position_reports(_feed(spark, data_dir))


def extract_class_b_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """ExtendedClassBPositionReport messages through the registered handler."""
    return messages.extract_message_type(_feed(spark, data_dir), messages.CLASS_B_EXTENDED).select(
        "seq", "UserID", "Name", "Type", "Latitude", "Longitude", "Sog", "Cog", "TrueHeading", "A", "B", "C", "D")


def parse_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """time_utc of every readable message as an instant, with the broker delay."""
    return audit.event_times(_feed(spark, data_dir))


def filter_message_types(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    """Readable messages of the listed types (exact tags)."""
    msgs = messages.readable_messages(_feed(spark, data_dir), {"message_type": J.message_type()},
                                      keep=("seq", "batch_id"))
    chosen = LISTED_TYPES if types is None else types
    return messages.filter_message_types(msgs, chosen).select("seq", "message_type", "batch_id")


def record_contract_rejects(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Quarantine the ship and position records that lack a required field, naming their null fields."""
    return _extend(spark, data_dir, store, "record_quarantine", "kind string, seq bigint, null_fields string",
                   _incomplete_records)


def _incomplete_records(feed: DataFrame) -> DataFrame:
    ships = registry.ship_rows(feed).select(
        F.lit("ship").alias("kind"), F.col("first_seq").alias("seq"), registry.null_fields(registry.SIX).alias("null_fields"))
    positions = messages.raw_positions(feed).select(
        F.lit("position").alias("kind"), "seq",
        registry.null_fields(["ShipMMSI", "Latitude", "Longitude"]).alias("null_fields"))
    return ships.unionByName(positions).filter(F.col("null_fields").isNotNull())


# ---------------------------------------------------------------- live map

def live_ship_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last plottable position of every ship, in map pixels."""
    return live.live_map(_feed(spark, data_dir))


def _ships_load(spark: SparkSession, data_dir: str) -> registry.ShipsLoad:
    return registry.load_ships(_feed(spark, data_dir), _register(spark, data_dir))


def live_map_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live map left-joined to the ships table."""
    ships = _ships_load(spark, data_dir).table.select("MMSI", "ImoNumber", "ShipName", "Length", "Width")
    lm = live_ship_map(spark, data_dir)
    return (lm.join(ships, lm["ShipMMSI"] == ships["MMSI"], "left")
            .select("ShipMMSI", "Latitude", "Longitude", "x", "y", "ImoNumber", "ShipName", "Length", "Width"))


def live_known_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live map limited to ships in the ships table."""
    ships = _ships_load(spark, data_dir).table.select(F.col("MMSI").alias("ShipMMSI"))
    return live_ship_map(spark, data_dir).join(ships, "ShipMMSI", "left_semi")


def stale_ships(spark: SparkSession, data_dir: str, horizon_minutes: float = 30.0) -> DataFrame:
    """Live ships not heard for more than ``horizon`` before the end of the feed."""
    feed = _feed(spark, data_dir)
    as_of = history.latest_time(feed)
    positions = messages.raw_positions(feed, keep=("seq", "broker_time"), dedupe=False)
    latest = live.plottable(positions).groupBy("ShipMMSI").agg(
        F.max_by("Latitude", "seq").alias("Latitude"), F.max_by("Longitude", "seq").alias("Longitude"),
        F.max_by("broker_time", "seq").alias("last_seen"))
    silent = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_seen"))) / 60e6
    return (latest.withColumn("silent_minutes", silent.cast("double"))
            .filter(F.col("silent_minutes") > horizon_minutes)
            .select("ShipMMSI", "Latitude", "Longitude", "last_seen", "silent_minutes"))


def hit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen live ship within 5 pixels of each map click."""
    probes = T.read_table(spark, data_dir, T.MAP_PROBES)
    return live.hit_test(probes, live_ship_map(spark, data_dir)).select("probe_id", "ShipMMSI")


def live_ships_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ships inside each watch box."""
    return live.ships_in_boxes(live_ship_map(spark, data_dir), _boxes(spark, data_dir))


def split_map_tiles(spark: SparkSession, data_dir: str, store: str | None = None, n_tiles: int = 4) -> DataFrame:
    """Store valid positions in one folder per tile of the ``n_tiles`` split, so each map part is served alone.

    Every row also names its tile in the 4, 6 and 8 tile splits.
    """
    columns = ["seq", "ShipMMSI", "Latitude", "Longitude", "tile4", "tile6", "tile8"]
    stored = _extend(spark, data_dir, store, f"positions_by_tile{n_tiles}",
                     "seq bigint, ShipMMSI bigint, Latitude double, Longitude double, tile4 int, tile6 int, tile8 int",
                     lambda feed: live.with_tiles(messages.position_records(feed, keep=("seq",))).select(columns),
                     partition_by=[f"tile{n_tiles}"])
    return stored.select(columns)


def balanced_map_parts(spark: SparkSession, data_dir: str, store: str | None = None, n_parts: int = 4) -> DataFrame:
    """Cut the map into 4, 6 and 8 parts of about equal load; returns their bounds and numbers of positions.

    The positions are written to one folder per part of the ``n_parts`` cut, in the folder ``store``.
    """
    positions = materialize(messages.position_records(_feed(spark, data_dir), keep=("seq",)).filter(
        valid_coordinates(F.col("Latitude"), F.col("Longitude"))))
    cuts = {n: parts.balanced_parts(positions, n) for n in (4, 6, 8)}
    folder = f"{store or scratch_dir(spark, 'parts')}/positions_by_part{n_parts}"
    positions.withColumn("part", parts.part_of(cuts[n_parts])).write.partitionBy("part").parquet(folder)
    return parts.count_by_part(positions, cuts)


def live_ships_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ships per tile, all 18 tiles listed."""
    return live.ships_per_tile(live_ship_map(spark, data_dir))


# ---------------------------------------------------------------- history table

def history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_size(_stored(spark, data_dir), CAP)


def oldest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.oldest_positions(_stored(spark, data_dir), CHUNK).select(*history.HISTORY_COLUMNS)


def cap_history(spark: SparkSession, data_dir: str, cap: int = CAP, chunk: int = CHUNK) -> DataFrame:
    """Rewrite the history table without its oldest chunks above the cap; returns the new table."""
    path = scratch_dir(spark, "history")
    history.cap_history(_stored(spark, data_dir), cap, chunk).select(*history.HISTORY_COLUMNS).write.parquet(path)
    return spark.read.schema(jobs.HISTORY_SCHEMA).parquet(path)


def history_per_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_per_ship(_stored(spark, data_dir))


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_history_rows(_stored(spark, data_dir))


# ---------------------------------------------------------------- registry

def ship_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ship records, deduplicated per micro-batch, keyed by name."""
    return registry.ship_records(_feed(spark, data_dir)).select(
        "batch_id", "first_seq", "ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width",
        "record_key")


def position_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed position record per readable message, keyed by MMSI text."""
    records = messages.position_records(_feed(spark, data_dir), keep=("seq", "batch_id"))
    return messages.with_record_key(records).select("seq", "batch_id", "ShipMMSI", "Latitude", "Longitude",
                                                    "record_key")


def register_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-wins registration over the feed's ship records alone."""
    return registry.register_ships(registry.ship_records(_feed(spark, data_dir)))


def _insert_ships(spark: SparkSession, data_dir: str, store: str | None) -> tuple[DataFrame, DataFrame]:
    """Insert the ships of new feed batches into the table in ``store``; returns it and the quarantine.

    A new table starts from the register.  The quarantine is written first,
    and what it holds counts only once the ships of the same load are in.
    """
    root = store or scratch_dir(spark, "registry")
    ships = EpochTable(spark, f"{root}/ships", SHIPS_TABLE)
    quarantine = EpochTable(spark, f"{root}/ships_quarantine", jobs.QUARANTINE_SCHEMA)
    feed, newest = ships.new_batches(_feed(spark, data_dir))
    started = bool(ships.epochs())
    if newest is not None or not started:
        load = registry.load_ships(feed, ships.read() if started else _register(spark, data_dir))
        epoch = -1 if newest is None else newest
        quarantine.write(registry.registry_quarantine(feed, load), epoch)
        ships.write(load.inserted if started else load.table, epoch)
    return ships.read(), quarantine.read(among=ships.epochs())


def load_ships_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Insert the feed's ship records into the ships table and quarantine those it refuses; returns the table.

    Without ``store``, the folder of both tables, they are new ones in the checkpoint folder.
    """
    return _insert_ships(spark, data_dir, store)[0]


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ships_load(spark, data_dir).conflicts()


def registry_quarantine(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the ships table, and quarantine every static message dropped on the way; returns the quarantine."""
    return _insert_ships(spark, data_dir, store)[1]


def _position_records_with_time(feed: DataFrame) -> DataFrame:
    return messages.position_records(feed, keep=("seq", "batch_id", "broker_time"))


def positions_of_known_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records of registered ships, whenever they were registered."""
    feed = _feed(spark, data_dir)
    keys = registry.load_ships(feed, _register(spark, data_dir)).registry_keys()
    return history.positions_of_known_ships(_position_records_with_time(feed), keys, at_arrival=False) \
        .select("seq", "ShipMMSI", "Latitude", "Longitude")


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transmitter, the positions the history refuses because its ship was not registered yet."""
    feed = _feed(spark, data_dir)
    load = registry.load_ships(feed, _register(spark, data_dir))
    orphans = history.orphan_positions(_position_records_with_time(feed), load.registry_keys())
    later = load.accepted.select(F.col("MMSI").alias("ShipMMSI"), F.lit(True).alias("_later"))
    per_ship = orphans.groupBy("ShipMMSI").agg(F.count(F.lit(1)).alias("n_orphans"), F.min("seq").alias("first_seq"),
                                               F.max("seq").alias("last_seq"))
    return (per_ship.join(later, "ShipMMSI", "left")
            .select("ShipMMSI", "n_orphans", "first_seq", "last_seq",
                    F.coalesce("_later", F.lit(False)).alias("registered_later")))


def load_positions_table(spark: SparkSession, data_dir: str, store: str | None = None, cap: int = CAP,
                         chunk: int = CHUNK) -> DataFrame:
    """Append the positions of registered ships to the history table and trim it; returns the table.

    Positions of other ships go to the table ``orphan_positions`` beside it.
    Without ``store``, the folder of both, they are new ones in the checkpoint
    folder.  A new history starts from the stored positions, and feed batches
    that it has are skipped.
    """
    root = store or scratch_dir(spark, "positions")
    table = EpochTable(spark, f"{root}/history", jobs.HISTORY_SCHEMA)
    orphans = EpochTable(spark, f"{root}/orphan_positions", ORPHANS_TABLE)
    feed = _feed(spark, data_dir)
    fresh, newest = table.new_batches(feed)
    before = table.latest()
    if newest is not None or before is None:
        keys = registry.load_ships(feed, _register(spark, data_dir)).registry_keys()
        records = _position_records_with_time(fresh)
        appended = history.append_positions(_stored(spark, data_dir) if before is None else before,
                                            history.positions_of_known_ships(records, keys, at_arrival=True))
        epoch = -1 if newest is None else newest
        orphans.write(history.orphan_positions(records, keys).select("seq", "ShipMMSI", "Latitude", "Longitude"), epoch)
        table.write_version(history.cap_history(appended, cap, chunk).select(*history.HISTORY_COLUMNS), epoch)
    return table.latest()


def registered_ships_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of every transmitting MMSI, with its number of messages."""
    msgs = audit.transmitter_messages(_feed(spark, data_dir))
    counts = msgs.groupBy("MMSI").agg(F.count(F.lit(1)).alias("n_messages"))
    return _register(spark, data_dir).join(counts, "MMSI").select(
        "ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width", "timestamp", "n_messages")


def ships_never_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered ships with no readable message by MMSI and no static report by IMO number."""
    feed = _feed(spark, data_dir)
    heard = messages.readable_messages(feed, {"MMSI": J.mmsi()}, dedupe=False) \
        .filter(F.col("MMSI").isNotNull()).select("MMSI").distinct()
    hulls = messages.readable_messages(feed, {"message_type": J.message_type(),
                                              "ImoNumber": J.body(messages.SHIP_STATIC, "ImoNumber", "bigint")},
                                       dedupe=False)
    hulls = messages.route_message_type(hulls, messages.SHIP_STATIC).filter(F.col("ImoNumber").isNotNull()) \
        .select("ImoNumber").distinct()
    return (_register(spark, data_dir).join(heard, "MMSI", "left_anti").join(hulls, "ImoNumber", "left_anti")
            .select("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width", "timestamp"))


# ---------------------------------------------------------------- identities

def _static(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.static_reports(_feed(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    links = _static(spark, data_dir).filter((F.col("ImoNumber") > 0) & F.col("MMSI").isNotNull())
    return identity.identity_clusters(links.select("ImoNumber", "MMSI"))


def ship_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.ship_renames(_static(spark, data_dir))


def draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.draught_changes(_static(spark, data_dir))


def destination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.destination_history(_static(spark, data_dir))


# ---------------------------------------------------------------- feed health

def feed_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_quality_by_batch(_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrivals(_feed(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_messages(_feed(spark, data_dir))


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.replayed_batches(_feed(spark, data_dir))


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.message_type_counts(_feed(spark, data_dir))


def transmitter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.transmitter_activity(audit.transmitter_messages(_feed(spark, data_dir))).select(
        "MMSI", "n_messages", "n_types", "first_seen", "last_seen", "share")


def approx_top_transmitters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return audit.top_transmitters(audit.transmitter_messages(_feed(spark, data_dir)), k).select("MMSI", "est_count")


def approx_hourly_active_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.hourly_active_ships(audit.transmitter_messages(_feed(spark, data_dir))).select(
        "hour", "n_messages", "n_ships_est")


# ---------------------------------------------------------------- tracks

def trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs between consecutive fixes of each ship, by event time."""
    return tracks.legs(tracks.fixes(_feed(spark, data_dir)), by_event_time=True)


def separate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position report's fix with the track it belongs to, one track per hull behind a shared MMSI."""
    reports = tracks.fixes(_feed(spark, data_dir), messages.POSITION_REPORT)
    return hulls.separate_tracks(live.plottable(reports))


def map_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's path on the live map, pixel by pixel."""
    return tracks.map_tracks(tracks.fixes(_feed(spark, data_dir)))


def ship_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fx = materialize(tracks.fixes(_feed(spark, data_dir)))
    return tracks.track_summary(fx, tracks.legs(fx, by_event_time=True))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.speed_anomalies(trajectories(spark, data_dir))


def forecast_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.forecast_positions(tracks.usable_position_reports(_feed(spark, data_dir)))


def forecast_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = forecast_positions(spark, data_dir)
    return live.match_boxes(fc, _boxes(spark, data_dir)).select("box_id", "MMSI", "Latitude", "Longitude")


# ---------------------------------------------------------------- density and categories

def density_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.density(density.density_fixes(_feed(spark, data_dir)), [])


def density_heatmap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    fx = density.density_fixes(_feed(spark, data_dir), with_event_time=True)
    fx = fx.withColumn("window_start", F.date_trunc("hour", F.col("event_time")))
    return density.density(fx, ["window_start"])


def approx_distinct_ships_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.approx_density(density.density_fixes(_feed(spark, data_dir)))


def filter_ship_category(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    feed = _feed(spark, data_dir)
    records = messages.position_records(feed, keep=("seq",))
    labelled = density.with_category(records, density.ship_types(feed))
    chosen = CHOSEN_CATEGORIES if categories is None else categories
    return labelled.filter(F.col("category").isin(chosen)).select(
        "seq", "ShipMMSI", "Latitude", "Longitude", "type_code", "category")


def category_density(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    labelled = density.with_category(density.density_fixes(feed), density.ship_types(feed))
    return density.density(labelled, ["category"])


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    t = messages.POSITION_REPORT
    speeds = messages.readable_messages(feed, {"message_type": J.message_type(),
                                               "MMSI": J.mmsi(),
                                               "Sog": J.body(t, "Sog", "double")})
    speeds = messages.route_message_type(speeds, t).filter(
        F.col("MMSI").isNotNull() & F.col("Sog").between(0.0, 102.2))
    labelled = density.with_category(speeds, density.ship_types(feed), mmsi_col="MMSI")
    return density.speed_quantiles(labelled)


# ---------------------------------------------------------------- areas and replay

def positions_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    records = messages.position_records(_feed(spark, data_dir), keep=("seq",))
    return live.match_boxes(records, _boxes(spark, data_dir)).select(
        "seq", "box_id", "ShipMMSI", "Latitude", "Longitude")


def publish_feed_by_type(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish well-formed messages of the subscribed types inside any watch box, keyed by their type.

    The topic is a table in the folder ``store`` (by default a new one in the
    checkpoint folder), with the malformed records and their reasons beside it.
    """
    root = store or scratch_dir(spark, "bridge")
    topic = EpochTable(spark, f"{root}/topic", jobs.PUBLISHED_SCHEMA)
    feed, newest = topic.new_batches(_feed(spark, data_dir))
    if newest is not None:
        published, rejected = jobs.bridge_batch(feed, _boxes(spark, data_dir), SUBSCRIBED_TYPES)
        EpochTable(spark, f"{root}/quarantine", jobs.QUARANTINE_SCHEMA).write(rejected, newest)
        topic.write(published, newest)
    return topic.read().select("seq", F.col("key").cast("string").alias("message_type"), F.col("value").alias("msg_value"))


def replay_recent_positions(spark: SparkSession, data_dir: str, horizon_seconds: float = 60.0) -> DataFrame:
    """Position records still retained on a topic that keeps ``horizon`` seconds."""
    feed = _feed(spark, data_dir)
    as_of = history.latest_time(feed)
    records = messages.position_records(feed, keep=("seq", "broker_time"))
    return history.recent_positions(records, as_of, horizon_seconds).select(
        "seq", "broker_time", "ShipMMSI", "Latitude", "Longitude")


# ---------------------------------------------------------------- map clicks in time

def probe_ship_details(spark: SparkSession, data_dir: str, radius: int = 5) -> DataFrame:
    """Each click answered with the registry row of the first-seen ship within ``radius`` pixels then."""
    feed = _feed(spark, data_dir)
    probes = T.read_table(spark, data_dir, T.MAP_PROBES)
    positions = live.plottable(messages.raw_positions(feed, keep=("seq", "broker_time")))
    hits = live.hit_test_as_of(probes, positions, radius)
    load = registry.load_ships(feed, _register(spark, data_dir))
    ships = load.table.select("MMSI", "ImoNumber", "ShipName", "MaximumStaticDraught", "Length", "Width",
                              "timestamp", "source")
    joined = hits.join(ships, (hits["ShipMMSI"] == ships["MMSI"])
                       & ((ships["source"] == "existing") | (ships["timestamp"] <= hits["clicked_at"])))
    return joined.select("probe_id", "ShipMMSI", "ImoNumber", "ShipName", "MaximumStaticDraught", "Length", "Width")


# ---------------------------------------------------------------- files

def export_position_report_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` PositionReports flattened, written as JSON files and read back."""
    from shipwake.sources.export import export_reports, read_exported_reports

    sample = messages.first_n_reports(messages.position_reports(_feed(spark, data_dir)), n)
    path = scratch_dir(spark, "report-sample")
    export_reports(sample, path, "json")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sample.schema.fields)
    return read_exported_reports(spark, path, schema).select(*sample.columns)


def archive_messages_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readable messages as CSV per type, read it back and count records per type."""
    from shipwake.sources.archive import archive_cells, read_archive, write_archive

    path = scratch_dir(spark, "archive")
    feed = _feed(spark, data_dir)
    write_archive(archive_cells(feed), path)
    back = read_archive(spark, path)
    counts = materialize(back.groupBy(F.col("MessageType").alias("message_type")).agg(F.count(F.lit(1)).alias("n_messages")))
    # The tags alone are counted, so the texts are rendered and shuffled only for the archive.
    tags = messages.readable_messages(feed, {"message_type": J.message_type()})
    expected = tags.groupBy("message_type").agg(F.count(F.lit(1)).alias("_expected"))
    mismatched = counts.join(expected, "message_type", "full_outer").filter(
        ~F.coalesce(F.col("n_messages") == F.col("_expected"), F.lit(False))).limit(1).count()
    if mismatched:
        raise RuntimeError("archive read back with a different number of records")
    return counts


def load_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV capture lines with Python-literal cells loaded back into typed messages."""
    from shipwake.sources.archive import load_capture_lines

    lines = T.read_table(spark, data_dir, T.ARCHIVE_LINES)
    return load_capture_lines(lines).select(
        "file_name", "line_no", "message_type", "user_id", "mmsi", "ship_name", "latitude", "longitude",
        "time_utc", "body_name", "reject_reason")


# ---------------------------------------------------------------- voyages

def ais_gaps(spark: SparkSession, data_dir: str, min_minutes: float = 30.0) -> DataFrame:
    """Silences of more than ``min_minutes`` between consecutive fixes of a ship (transponder off or out of range)."""
    from shipwake.operators.voyages import reporting_gaps

    return reporting_gaps(trajectories(spark, data_dir), min_minutes)


def port_calls(spark: SparkSession, data_dir: str, min_minutes: float = 30.0) -> DataFrame:
    """Stays of each ship under 0.5 knots for at least ``min_minutes``, with arrival, departure and place."""
    from shipwake.learning.features import movement_reports
    from shipwake.operators.voyages import port_calls as stays

    return stays(movement_reports(_feed(spark, data_dir), with_course=False), min_minutes)


# ---------------------------------------------------------------- single operators over the feed
#
# Each of these runs one operator of the pipeline on its own over the whole
# feed, so it can be inspected and timed apart from the jobs that chain it.

def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its value as text (no validation) next to its seq.

    Only the numbers of records that came twice are compared, not their texts.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    records = T.read_feed(spark, data_dir).select("seq", "batch_id", J.message_text(F.col("msg_value")).alias("message"), place)
    twice = records.groupBy("seq").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return records.join(twice, "seq", "left").filter("_first IS NULL OR _place = _first").select("seq", "batch_id", "message")


def parse_ship_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """ShipStaticData envelopes: the tag, the static body and the metadata block, still nested."""
    msgs = messages.readable_messages(_feed(spark, data_dir), {
        "MessageType": J.message_type(),
        "ShipStaticData": F.struct(
            J.body(messages.SHIP_STATIC, "ImoNumber", "bigint").alias("ImoNumber"),
            J.body(messages.SHIP_STATIC, "MaximumStaticDraught", "double").alias("MaximumStaticDraught"),
            F.struct(*[J.body(messages.SHIP_STATIC, f"Dimension.{k}", "double").alias(k) for k in "ABCD"])
            .alias("Dimension")),
        "MetaData": F.struct(J.mmsi().alias("MMSI"), J.meta("ShipName", "string").alias("ShipName"),
                             J.meta("latitude", "double").alias("latitude"),
                             J.meta("longitude", "double").alias("longitude"))})
    return messages.route_message_type(msgs, messages.SHIP_STATIC, column="MessageType")


def extract_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position per readable message of any type, from its metadata, nulls kept."""
    return messages.raw_positions(_feed(spark, data_dir)).select("seq", "ShipMMSI", "Latitude", "Longitude")


def route_message_type(spark: SparkSession, data_dir: str, type_name: str = "ShipStaticData") -> DataFrame:
    """Readable messages of exactly one type tag."""
    msgs = messages.readable_messages(_feed(spark, data_dir), {"message_type": J.message_type()}, keep=("seq", "batch_id"))
    return messages.route_message_type(msgs, type_name)


def filter_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records inside at least one watch box, each once."""
    records = messages.position_records(_feed(spark, data_dir), keep=("seq",))
    return live.inside_boxes(records, _boxes(spark, data_dir)).select("seq", "ShipMMSI", "Latitude", "Longitude")


def filter_valid_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static messages with an IMO number above zero."""
    return registry.valid_imo(registry.static_messages(_feed(spark, data_dir)))


def filter_plottable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose MMSI, latitude and longitude are all non-null and non-zero."""
    return live.plottable(messages.raw_positions(_feed(spark, data_dir))).select("seq", "ShipMMSI", "Latitude",
                                                                               "Longitude")


def enforce_record_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship rows with the null fields that keep them off the wire (null when none)."""
    rows = registry.ship_rows(_feed(spark, data_dir))
    return rows.withColumn("reject_reason", registry.null_fields(registry.SIX))


def enforce_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship rows with the first rule of the ships table that each breaks (null when none)."""
    rows = registry.ship_rows(_feed(spark, data_dir))
    return rows.withColumn("reject_reason", registry.broken_table_rule())


def lookup_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships table rows for every MMSI on the live map."""
    ships = _ships_load(spark, data_dir).table
    keys = live_ship_map(spark, data_dir).select(F.col("ShipMMSI").alias("MMSI"))
    return registry.lookup_ships(ships, keys)


def distinct_ships_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static messages with a valid IMO collapsed per batch on the six ship values."""
    msgs = registry.valid_imo(registry.static_messages(_feed(spark, data_dir)))
    return registry.distinct_ships_per_batch(msgs)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last plottable position and first seq per ship (the live map before projection)."""
    return live.latest_positions(messages.raw_positions(_feed(spark, data_dir), dedupe=False))


def assign_position_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records of registered ships numbered after the history's largest id."""
    feed = _feed(spark, data_dir)
    load = registry.load_ships(feed, _register(spark, data_dir))
    kept = history.positions_of_known_ships(_position_records_with_time(feed), load.registry_keys())
    base = _stored(spark, data_dir).agg(F.max("id")).first()[0] or 0
    return history.assign_ids(kept.select("seq", "ShipMMSI", "Latitude", "Longitude", "broker_time"), base)


def first_n_reports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` PositionReports by arrival (a top-n by design)."""
    return messages.first_n_reports(messages.position_reports(_feed(spark, data_dir)), n)


def trim_ship_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata ship names with leading and trailing spaces stripped (tabs stay)."""
    from shipwake.functions.text import trim_spaces

    meta = messages.metadata(_feed(spark, data_dir))
    return meta.select("seq", "ShipName", trim_spaces(F.col("ShipName")).alias("trimmed"))


def hull_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and width of every static report from its four dimension parts."""
    return registry.hull_dimensions(messages.static_reports(_feed(spark, data_dir))).select(
        "seq", "MMSI", "A", "B", "C", "D", "Length", "Width")


def coerce_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship rows with the wire's long Length and Width next to the doubles they come from."""
    rows = registry.distinct_ships_per_batch(registry.valid_imo(registry.static_messages(_feed(spark, data_dir))))
    return rows.select("first_seq", F.col("Length").alias("length_double"), F.col("Width").alias("width_double"),
                       F.col("Length").try_cast("bigint").alias("Length"), F.col("Width").try_cast("bigint").alias("Width"))


def project_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plottable position with its pixel on the 1280 by 720 map."""
    return live.project_to_pixels(filter_plottable(spark, data_dir))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records stamped with their arrival time as the insert time."""
    records = messages.position_records(_feed(spark, data_dir), keep=("seq", "broker_time"))
    return records.withColumnRenamed("broker_time", "timestamp")


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys: MMSI text for positions, ship name for ship records."""
    feed = _feed(spark, data_dir)
    positions = messages.with_record_key(messages.position_records(feed, keep=("seq",))).select(
        F.lit("position").alias("kind"), "seq", "record_key")
    ships = registry.ship_records(feed).select(F.lit("ship").alias("kind"), F.col("first_seq").alias("seq"),
                                               "record_key")
    return positions.unionByName(ships)


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records of the last 60 seconds of the feed."""
    return replay_recent_positions(spark, data_dir)


def extract_message_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A message type turned into a table by its registered handler (ExtendedClassBPositionReport)."""
    return extract_class_b_reports(spark, data_dir)


def ship_record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship records published as Avro files, keyed by ship name, and read back."""
    from shipwake.sources.sinks import read_records, write_records

    path = scratch_dir(spark, "ship-records-avro")
    write_records(ship_records_job(spark, data_dir), path, fmt="avro")
    return read_records(spark, path, fmt="avro")


def record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records published as Avro files, keyed by MMSI text, and read back."""
    from shipwake.sources.sinks import read_records, write_records

    records = messages.with_record_key(messages.position_records(_feed(spark, data_dir), keep=("seq", "batch_id")))
    path = scratch_dir(spark, "position-records-avro")
    write_records(records.select("seq", "batch_id", "ShipMMSI", "Latitude", "Longitude", "record_key"), path, fmt="avro")
    return read_records(spark, path, fmt="avro")
