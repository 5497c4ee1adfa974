"""Jobs on ships that sail between ports: voyages, ports, traffic and close encounters.

Every function takes ``(spark, data_dir)`` and reads ``voyage_feed`` there, a raw
message topic like ``ais_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.functions.category import ship_category
from shipwake.learning import departures
from shipwake.operators import encounters, ports, routes, tracks
from shipwake.operators.density import ship_types
from shipwake.session import materialize
from shipwake.sources import tables as T


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.VOYAGE_FEED)


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship's voyages, split at port calls and at changes of the announced destination."""
    return ports.voyages(ports.sailing_fixes(_feed(spark, data_dir)))


def discover_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ports and anchorages that ships use, from where they stop."""
    return ports.describe_ports(ports.with_ports(ports.stays(ports.sailing_fixes(_feed(spark, data_dir)))))


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between ports: how many, and how long they take."""
    fixes = materialize(ports.sailing_fixes(_feed(spark, data_dir)))
    return ports.port_flows(materialize(ports.trips(fixes, ports.with_ports(ports.stays(fixes)))))


def sea_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest way by sea between any two ports, over waters that ships sail."""
    fixes = materialize(ports.sailing_fixes(_feed(spark, data_dir)))
    return routes.sea_routes(fixes, ports.with_ports(ports.stays(fixes)))


def port_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each port is, hour by hour."""
    return ports.congestion(ports.with_ports(ports.stays(ports.sailing_fixes(_feed(spark, data_dir)))))


def fleet_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each kind of ship sails and lies in port per day, with subtotals."""
    feed = _feed(spark, data_dir)
    categories = ship_types(feed).select(F.col("MMSI").alias("ShipMMSI"), ship_category(F.col("type_code")).alias("category"))
    return ports.fleet_activity(ports.sailing_fixes(feed), categories)


def encounter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When two ships were within 500 m of each other, and how close they came."""
    return encounters.encounters(tracks.fixes(_feed(spark, data_dir)))


def collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships that will pass within a nautical mile in half an hour if they keep speed and course."""
    return encounters.collision_risks(tracks.usable_position_reports(_feed(spark, data_dir)))


def predict_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ship that leaves port will sail until its next stop."""
    fixes = materialize(ports.sailing_fixes(_feed(spark, data_dir)))
    return departures.predict_arrival_time(ports.departures(fixes, ports.stays(fixes)))


def predict_next_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which port each ship that leaves port will stop next."""
    fixes = materialize(ports.sailing_fixes(_feed(spark, data_dir)))
    return departures.predict_next_port(ports.departures(fixes, ports.with_ports(ports.stays(fixes))))
