"""The vessel registry: ship records, first-wins registration and its rejects.

Ship records come from ShipStaticData messages (F2, trim, hull sums, IMO
check, per-batch dedupe, wire null check).  The ships table has two unique
keys, IMO number and MMSI, and never updates a row: a record is inserted
only if neither key is taken by an existing or earlier inserted row, and a
refused record blocks nothing.

Sequential insertion is rebuilt in rounds, each a handful of joins: accept
every remaining candidate that is the earliest holder of both its keys,
drop every remaining candidate that shares a key with an accepted one, and
repeat until none remain.  The earliest remaining candidate is always
accepted, so the loop ends; conflict chains decide how many rounds it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.functions.text import name_length
from shipwake.operators.messages import static_reports
from shipwake.session import materialize

SIX = ["ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width"]
MAX_NAME_LENGTH = 100


def hull_dimensions(reports: DataFrame) -> DataFrame:
    """Length = A + B and Width = C + D; null when a term is null."""
    return (reports.withColumn("Length", F.col("A") + F.col("B"))
            .withColumn("Width", F.col("C") + F.col("D")))


def static_messages(feed: DataFrame) -> DataFrame:
    """One row per ShipStaticData message with the six ship values (Length, Width as double)."""
    return hull_dimensions(static_reports(feed, keep=("seq", "batch_id", "broker_time"))) \
        .select("seq", "batch_id", "broker_time", *SIX)


def valid_imo(df: DataFrame) -> DataFrame:
    """Keep non-null IMO numbers above zero (no check-digit test)."""
    return df.filter(F.col("ImoNumber") > 0)


def distinct_ships_per_batch(ships: DataFrame) -> DataFrame:
    """Collapse messages equal on the six values within one batch (nulls equal); keep the first seq."""
    return ships.groupBy("batch_id", *SIX).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("broker_time", "seq").alias("broker_time"),
        F.count(F.lit(1)).alias("n_messages"))


def coerce_record_types(rows: DataFrame) -> DataFrame:
    """Wire types: Length and Width truncated toward zero to long; null where they do not fit."""
    return rows.withColumns({name: F.col(name).try_cast("bigint") for name in ("Length", "Width")})


def null_fields(columns: list[str]) -> F.Column:
    """Comma-joined names of the null columns, in the given order; null when none is null."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def broken_table_rule() -> F.Column:
    """The first rule that a row breaks: keys and name are required, names are short, and MMSIs fit in 32 bits.

    The history refers to ships by a 32-bit MMSI, so no position could ever belong to a larger one.
    """
    missing = null_fields(["ImoNumber", "MMSI", "ShipName"])
    return (F.when(missing.isNotNull(), F.concat(F.lit("missing "), missing))
            .when(name_length(F.col("ShipName")) > MAX_NAME_LENGTH, F.lit("name_too_long"))
            .when(~F.col("MMSI").between(-(1 << 31), (1 << 31) - 1), F.lit("mmsi_out_of_range")))


def ship_rows(feed: DataFrame) -> DataFrame:
    """Ship rows just before the wire null check: valid IMO, one row per batch and six values."""
    return coerce_record_types(distinct_ships_per_batch(valid_imo(static_messages(feed))))


def ship_records(feed: DataFrame) -> DataFrame:
    """Typed ship records: no null among the six values, keyed by ship name."""
    rows = ship_rows(feed)
    complete = rows.filter(null_fields(SIX).isNull())
    return complete.withColumn("record_key", F.col("ShipName"))


def first_wins(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Candidates (first_seq, ImoNumber, MMSI, ...) accepted by sequential two-key insertion.

    ``existing`` rows (ImoNumber, MMSI) hold their keys before any candidate.
    Returns the accepted candidate rows with all their columns.  Each round
    materializes the remaining candidates once, flagged with whether they
    win, so the loop's lineage never grows.
    """
    keys = candidates.select("first_seq", "ImoNumber", "MMSI")
    if existing is not None:
        keys = (keys.join(existing.select("ImoNumber").distinct(), "ImoNumber", "left_anti")
                .join(existing.select("MMSI").distinct(), "MMSI", "left_anti"))
    # A later candidate with the same key pair can never win: keep the earliest per pair.
    remaining = keys.groupBy("ImoNumber", "MMSI").agg(F.min("first_seq").alias("first_seq"))
    accepted_parts = []
    while True:
        by_imo = remaining.groupBy("ImoNumber").agg(F.min("first_seq").alias("_imo_first"))
        by_mmsi = remaining.groupBy("MMSI").agg(F.min("first_seq").alias("_mmsi_first"))
        flagged = materialize(
            remaining.join(by_imo, "ImoNumber").join(by_mmsi, "MMSI")
            .select("first_seq", "ImoNumber", "MMSI",
                    ((F.col("first_seq") == F.col("_imo_first")) & (F.col("first_seq") == F.col("_mmsi_first")))
                    .alias("_wins")))
        if flagged.isEmpty():
            break
        winners = flagged.filter(F.col("_wins")).select("first_seq", "ImoNumber", "MMSI")
        accepted_parts.append(winners)
        losers = flagged.filter(~F.col("_wins"))
        if losers.isEmpty():
            break
        remaining = (losers.select("first_seq", "ImoNumber", "MMSI")
                     .join(winners.select("ImoNumber"), "ImoNumber", "left_anti")
                     .join(winners.select("MMSI"), "MMSI", "left_anti"))
    spark = candidates.sparkSession
    accepted = spark.createDataFrame([], "first_seq long")
    for part in accepted_parts:
        accepted = accepted.unionByName(part.select("first_seq"))
    return candidates.join(accepted, "first_seq", "left_semi")


def register_ships(records: DataFrame) -> DataFrame:
    """First-wins registration of ship records over the feed alone."""
    accepted = first_wins(materialize(records))
    return accepted.select("first_seq", "ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width")


class ShipsLoad:
    """Insert ship records into a ships table that already holds ``existing`` rows.

    ``table`` is the resulting ships table, ``inserted`` its new rows,
    ``accepted`` their candidates (with first_seq), ``refused`` every other candidate with the
    first reason that applies and the row holding the taken key.
    """

    def __init__(self, records: DataFrame, existing: DataFrame):
        too_long = name_length(F.col("ShipName")) > MAX_NAME_LENGTH
        candidates = materialize(records.withColumn("_too_long", too_long))
        eligible = candidates.filter(~F.col("_too_long")).drop("_too_long")
        self.existing = existing
        self.accepted = materialize(first_wins(eligible, existing))
        self.inserted = self.inserted_with()
        old_rows = existing.select("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width",
                                   "timestamp", F.lit("existing").alias("source"))
        self.table = old_rows.unionByName(self.inserted)
        # Holders of keys, with the seq from which they hold them (existing rows: always).
        holders = (existing.select("ImoNumber", "MMSI", F.lit(None).cast("long").alias("since"))
                   .unionByName(self.accepted.select("ImoNumber", "MMSI", F.col("first_seq").alias("since"))))
        refused = candidates.join(self.accepted.select("first_seq"), "first_seq", "left_anti")
        imo_h = holders.select(F.col("ImoNumber").alias("_ki"), F.col("ImoNumber").alias("imo_holder_imo"),
                               F.col("MMSI").alias("imo_holder_mmsi"), F.col("since").alias("_isince"))
        mmsi_h = holders.select(F.col("MMSI").alias("_km"), F.col("ImoNumber").alias("mmsi_holder_imo"),
                                F.col("MMSI").alias("mmsi_holder_mmsi"), F.col("since").alias("_msince"))
        imo_cond = (F.col("ImoNumber") == F.col("_ki")) & (F.col("_isince").isNull() | (F.col("_isince") < F.col("first_seq")))
        mmsi_cond = (F.col("MMSI") == F.col("_km")) & (F.col("_msince").isNull() | (F.col("_msince") < F.col("first_seq")))
        explained = refused.join(imo_h, imo_cond, "left").join(mmsi_h, mmsi_cond, "left")
        reason = (F.when(F.col("_too_long"), F.lit("name_too_long"))
                  .when(F.col("imo_holder_imo").isNotNull(), F.lit("imo_taken"))
                  .otherwise(F.lit("mmsi_taken")))
        holder_imo = (F.when(F.col("_too_long"), F.lit(None).cast("long"))
                      .when(F.col("imo_holder_imo").isNotNull(), F.col("imo_holder_imo"))
                      .otherwise(F.col("mmsi_holder_imo")))
        holder_mmsi = (F.when(F.col("_too_long"), F.lit(None).cast("long"))
                       .when(F.col("imo_holder_imo").isNotNull(), F.col("imo_holder_mmsi"))
                       .otherwise(F.col("mmsi_holder_mmsi")))
        self.refused = explained.select(*records.columns, reason.alias("reason"),
                                        holder_imo.alias("holder_imo"), holder_mmsi.alias("holder_mmsi"))
        self._holders = holders

    def inserted_with(self, *columns: str) -> DataFrame:
        """The new rows of the ships table, with more columns of their records."""
        return self.accepted.select(
            "ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught",
            F.col("Length").cast("double").alias("Length"), F.col("Width").cast("double").alias("Width"),
            F.col("broker_time").alias("timestamp"), F.lit("feed").alias("source"), *columns)

    def conflicts(self) -> DataFrame:
        """Refused candidates except exact repeats of a held (ImoNumber, MMSI) pair."""
        pairs = self._holders.select("ImoNumber", "MMSI").distinct()
        return (self.refused.join(pairs, ["ImoNumber", "MMSI"], "left_anti")
                .select("first_seq", "ImoNumber", "MMSI", "ShipName", "reason", "holder_imo", "holder_mmsi"))

    def quarantine(self) -> DataFrame:
        """Refused candidates by their seq, with the reason."""
        return self.refused.select(F.lit("table").alias("stage"), F.col("first_seq").alias("seq"), "reason")

    def registry_keys(self) -> DataFrame:
        """(MMSI, since): existing ships hold their MMSI always (since null), feed ships from first_seq."""
        return self._holders.select("MMSI", "since")


def load_ships(feed: DataFrame, existing: DataFrame) -> ShipsLoad:
    return ShipsLoad(ship_records(feed), existing)


def registry_quarantine(feed: DataFrame, load: ShipsLoad) -> DataFrame:
    """Every static message dropped between feed and ships table, with stage and reason."""
    msgs = static_messages(feed)
    invalid = msgs.filter(~F.coalesce(F.col("ImoNumber") > 0, F.lit(False))) \
        .select(F.lit("imo").alias("stage"), "seq", F.lit("invalid_imo").alias("reason"))
    grouped = valid_imo(msgs)
    firsts = distinct_ships_per_batch(grouped).select("batch_id", *SIX, "first_seq")
    same_ship = [F.col("m.batch_id") == F.col("f.batch_id")] + [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in SIX]
    dups = (grouped.alias("m").join(firsts.alias("f"), same_ship)
            .filter(F.col("m.seq") != F.col("f.first_seq"))
            .select(F.lit("batch_duplicate").alias("stage"), F.col("m.seq").alias("seq"),
                    F.lit("duplicate").alias("reason")))
    rows = ship_rows(feed)
    wire = rows.filter(null_fields(SIX).isNotNull()) \
        .select(F.lit("wire").alias("stage"), F.col("first_seq").alias("seq"), F.lit("null_field").alias("reason"))
    return invalid.unionByName(dups).unionByName(wire).unionByName(load.quarantine())


def lookup_ships(ships: DataFrame, mmsis: DataFrame) -> DataFrame:
    """Registry rows for a set of MMSIs (a semi-join; keys with no row give nothing)."""
    return ships.join(mmsis.select("MMSI").distinct(), "MMSI", "left_semi")
