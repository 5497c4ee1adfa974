"""Shortest ways by sea, over cells that ships have sailed between.

The sea is a graph of cells with too many steps from port to port to follow one
by one.  So it is cut into squares.  Each square works out on its own how far its
gates lie apart, a gate being a cell with a port or with a link to another square.
Ways between ports then go from square to square, which takes few rounds.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwake.functions.geo import haversine_km
from shipwake.functions.timeparse import seconds_between
from shipwake.session import materialize

CELLS_PER_DEGREE = 10
#: Longest silence, in seconds, over which a ship is taken to have sailed straight on.
LINK_SECONDS = 1800
#: Side of a square in cells; one task holds the links of one square.
SQUARE = 50

_AROUND = 360 * CELLS_PER_DEGREE


def sea_cell(lat: Column, lon: Column) -> Column:
    """Number of the cell that holds a place; longitude 180 is -180."""
    row = F.floor(lat * float(CELLS_PER_DEGREE)) + 90 * CELLS_PER_DEGREE
    column = F.floor(lon * float(CELLS_PER_DEGREE)) + 180 * CELLS_PER_DEGREE
    return row * _AROUND + F.pmod(column, F.lit(_AROUND))


def _centre(cell: Column) -> tuple[Column, Column]:
    row, column = F.floor(cell / _AROUND), F.pmod(cell, F.lit(_AROUND))
    return ((row + 0.5) / CELLS_PER_DEGREE - 90, (column + 0.5) / CELLS_PER_DEGREE - 180)


def _square(cell: Column) -> Column:
    return F.floor(cell / (_AROUND * SQUARE)) * _AROUND + F.floor(F.pmod(cell, F.lit(_AROUND)) / SQUARE)


def sea_links(fixes: DataFrame) -> DataFrame:
    """Pairs of cells, in both directions, between which a ship went within half an hour: a, b and km between their centres.

    ``fixes`` carry the fix before them as ``last``.
    """
    steps = fixes.filter(seconds_between(F.col("event_time"), F.col("last.event_time")) <= LINK_SECONDS).select(
        sea_cell(F.col("last.Latitude"), F.col("last.Longitude")).alias("x"), sea_cell(F.col("Latitude"), F.col("Longitude")).alias("y"))
    pairs = steps.filter("x != y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct() \
        .withColumn("km", haversine_km(*_centre(F.col("x")), *_centre(F.col("y"))))
    return pairs.select(F.explode(F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b"), "km"),
                                          F.struct(F.col("y").alias("a"), F.col("x").alias("b"), "km"))).alias("link")).select("link.*")


def _between_gates(links: pd.DataFrame, gates: pd.DataFrame) -> pd.DataFrame:
    """Shortest ways within one square from each gate to each gate it reaches, itself included."""
    beside = defaultdict(list)
    for a, b, km in zip(links["a"].tolist(), links["b"].tolist(), links["km"].tolist()):
        beside[a].append((b, km))
    targets, found = set(gates["gate"].tolist()), []
    for start in targets:
        done, queue = set(), [(0.0, start)]
        while queue:
            so_far, cell = heapq.heappop(queue)
            if cell in done:
                continue
            done.add(cell)
            if cell in targets:
                found.append((start, cell, so_far))
            for near, km in beside[cell]:
                if near not in done:
                    heapq.heappush(queue, (so_far + km, near))
    return pd.DataFrame(found, columns=["a", "b", "km"])


def distances_between(links: DataFrame, cells: DataFrame) -> DataFrame:
    """Length of the shortest chain of ``links`` between each two of the ``cells`` (column cell): source, cell, km.

    Both directions are returned, and each cell with itself; cells without a connection are left out.
    """
    sided = materialize(links.withColumns({"square": _square(F.col("a")), "_to": _square(F.col("b"))}))
    crossing = sided.filter("square != _to").select("a", "b", "km")
    gates = crossing.select(F.col("a").alias("gate")).union(cells.select("cell")).distinct().withColumn("square", _square(F.col("gate")))
    within = materialize(sided.filter("square = _to").groupBy("square").cogroup(gates.groupBy("square")).applyInPandas(
        _between_gates, "a long, b long, km double"))

    def onward(reached: DataFrame, over: DataFrame) -> DataFrame:
        return reached.join(over.withColumnRenamed("km", "_km"), reached["cell"] == over["a"]).groupBy("source", "b").agg(
            F.min(F.col("km") + F.col("_km")).alias("km")).withColumnRenamed("b", "cell")

    # Each round enters the next squares from the gates that came nearer in the round before.
    start = cells.select(F.col("cell").alias("source"), "cell", F.lit(0.0).alias("km"))
    known = materialize(onward(start, within).withColumn("nearer", F.lit(True)))
    while not (nearer := known.filter("nearer").drop("nearer")).isEmpty():
        found = onward(onward(nearer, crossing), within).withColumn("nearer", F.lit(True))
        # Of equal lengths the known one counts, as false comes before true.
        known = materialize(known.withColumn("nearer", F.lit(False)).unionByName(found).groupBy("source", "cell").agg(
            F.min(F.struct("km", "nearer")).alias("best")).select("source", "cell", "best.*"))
    return known.drop("nearer").join(cells.select("cell").distinct(), "cell", "left_semi")


def sea_routes(fixes: DataFrame, port_stays: DataFrame) -> DataFrame:
    """The shortest way by sea between any two ports that sailed waters connect: from_port < to_port and distance_km."""
    # A port is named by its first stay and lies where that stay does.
    places = materialize(port_stays.filter("stay = port_id").select("port_id", sea_cell(F.col("Latitude"), F.col("Longitude")).alias("cell")))
    ways = distances_between(sea_links(fixes), places.select("cell").distinct())
    start = places.select(F.col("port_id").alias("from_port"), F.col("cell").alias("source"))
    end = places.select(F.col("port_id").alias("to_port"), "cell")
    return ways.join(start, "source").join(end, "cell").filter("from_port < to_port").select(
        "from_port", "to_port", F.col("km").alias("distance_km"))
