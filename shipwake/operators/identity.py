"""Identity analysis of static reports: shared identities, renames, draughts, destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.text import normalize_destination
from shipwake.session import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    ``edges`` link two node kinds (a bipartite graph).  Labels spread by
    alternating min-propagation over the edges until no label changes; each
    round is two aggregations and the lineage is cut every round.
    Returns (left, right, label) for every distinct edge.
    """
    e = materialize(edges.select(left, right).distinct())
    labels = e.select(left).distinct().withColumn("label", F.col(left))
    labels = materialize(labels)
    while True:
        right_labels = e.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        new_labels = e.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
        new_labels = materialize(new_labels)
        changed = (new_labels.alias("n").join(labels.alias("o"), left)
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return e.join(labels, left)


def identity_clusters(links: DataFrame) -> DataFrame:
    """Clusters of IMO numbers and MMSIs linked by static reports, when they hold two of a kind.

    ``links`` has one row per linking message (ImoNumber, MMSI).
    """
    edge_counts = links.groupBy("ImoNumber", "MMSI").agg(F.count(F.lit(1)).alias("_n"))
    labelled = connected_components(edge_counts.select("ImoNumber", "MMSI"), "ImoNumber", "MMSI")
    with_counts = labelled.join(edge_counts, ["ImoNumber", "MMSI"])
    clusters = with_counts.groupBy("label").agg(
        F.sort_array(F.collect_set("ImoNumber")).alias("imo_numbers"),
        F.sort_array(F.collect_set("MMSI")).alias("mmsis"),
        F.sum("_n").alias("n_messages"))
    return (clusters.filter((F.size("imo_numbers") >= 2) | (F.size("mmsis") >= 2))
            .select(F.col("label").alias("cluster_id"), "imo_numbers", "mmsis", "n_messages"))


def value_history(reports: DataFrame, key: str, value: str, min_values: int = 1,
                  extra_aggs: list | None = None) -> DataFrame:
    """Per (key, value): first and last seq and how many reports carry it.

    Only keys with at least ``min_values`` distinct values are kept.
    """
    per_value = reports.groupBy(key, value).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_messages"), *(extra_aggs or []))
    if min_values > 1:
        per_value = (per_value.withColumn("_nv", F.count(F.lit(1)).over(Window.partitionBy(key)))
                     .filter(F.col("_nv") >= min_values).drop("_nv"))
    return per_value


def ship_renames(static: DataFrame) -> DataFrame:
    """Ships whose static reports carry more than one (trimmed, non-empty) name."""
    named = static.filter(F.col("MMSI").isNotNull() & F.col("ShipName").isNotNull() & (F.col("ShipName") != ""))
    return value_history(named, "MMSI", "ShipName", min_values=2) \
        .select("MMSI", "ShipName", "first_seq", "last_seq", "n_messages")


def draught_changes(static: DataFrame) -> DataFrame:
    """Every distinct draught of each hull that reported at least two."""
    reports = static.filter((F.col("ImoNumber") > 0) & F.col("MaximumStaticDraught").isNotNull())
    return value_history(reports, "ImoNumber", "MaximumStaticDraught", min_values=2,
                         extra_aggs=[F.count_distinct("MMSI").alias("n_mmsis")]) \
        .select("ImoNumber", "MaximumStaticDraught", "first_seq", "last_seq", "n_messages", "n_mmsis")


def destination_history(static: DataFrame) -> DataFrame:
    """Announced destinations per ship, normalised for case, padding and '@' fill."""
    reports = (static.filter(F.col("MMSI").isNotNull() & F.col("Destination").isNotNull())
               .withColumn("destination", normalize_destination(F.col("Destination")))
               .filter(F.col("destination").isNotNull()))
    return value_history(reports, "MMSI", "destination") \
        .select("MMSI", "destination", "first_seq", "last_seq", "n_messages")
