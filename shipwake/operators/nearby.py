"""Which places lie close together: joins and groups by great-circle distance.

Places are compared within cubes of space, not cells of latitude and
longitude, so the poles and the date line need no care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwake.functions.geo import EARTH_RADIUS_KM, haversine_km
from shipwake.session import materialize

#: Sides of a cube that hold no two places further apart than the limit, as a share of it.
_LINKED_SIDE = 0.57
#: Each such cube is divided into this many along each side.
_FINE = 16


def in_space(lat: Column, lon: Column) -> list[Column]:
    """A place as three coordinates in km from the centre of the Earth."""
    phi, lam, r = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)]


def _cube(parts: list[Column]) -> Column:
    """One number for a cube with these whole coordinates, each within a million."""
    shifted = [(p + F.lit(1 << 20)).cast("long") for p in parts]
    return F.shiftleft(shifted[0], 42) + F.shiftleft(shifted[1], 21) + shifted[2]


def close_pairs(places: DataFrame, moment: str, ship: str, limit_km: float) -> DataFrame:
    """Pairs of ships within ``limit_km`` of each other at the same moment.

    ``places`` has one Latitude and Longitude per ship and moment.  Returns
    ``<ship>_a`` < ``<ship>_b``, the moment and km.  A ship is compared with those in its cube,
    and is also put in the cubes that its surroundings reach into.
    """
    side = 4 * limit_km
    spaced = places.select(moment, ship, "Latitude", "Longitude", *[x.alias(a) for x, a in zip(in_space(F.col("Latitude"), F.col("Longitude")), "xyz")])
    home = spaced.select(moment, F.col(ship).alias(f"{ship}_a"), F.col("Latitude").alias("_lat"), F.col("Longitude").alias("_lon"),
                         _cube([F.floor(F.col(a) / side) for a in "xyz"]).alias("_cube"))
    reached = spaced.withColumnRenamed(ship, f"{ship}_b")
    for a in "xyz":
        # A little more than the limit, so that rounding loses no pair.
        low, high = (F.floor((F.col(a) + d) / side) for d in (-1.001 * limit_km, 1.001 * limit_km))
        reached = reached.withColumn(a, F.explode(F.sequence(low, high)))
    reached = reached.withColumn("_cube", _cube([F.col(a) for a in "xyz"])).drop(*"xyz")
    # Either side can be far larger than the table it was made from, so neither is sent to every task.
    return (home.hint("merge").join(reached, [moment, "_cube"]).filter(F.col(f"{ship}_a") < F.col(f"{ship}_b"))
            .withColumn("km", haversine_km(F.col("_lat"), F.col("_lon"), F.col("Latitude"), F.col("Longitude")))
            .filter(F.col("km") <= limit_km).select(f"{ship}_a", f"{ship}_b", moment, "km"))


def connected(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: longs) with the smallest node they are connected to: node, label.

    Each round links every node's neighbours to the smallest of them, first upwards
    and then downwards, so even a long chain takes few rounds.
    """
    edges, state = materialize(edges.select("a", "b").distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = materialize(down.select("col.*").filter("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = now


def group_places(places: DataFrame, limit_km: float, group: str = "group") -> DataFrame:
    """Add a number shared by all places that a chain of steps of at most ``limit_km`` links.

    Places in one cube with sides of 0.57 times the limit are always linked, so
    only cubes are compared, each through the small cubes in it that hold places: most pairs of these lie
    surely within the limit or surely beyond it.  Places are compared one by one only where neither
    is sure.  So a crowded port costs no more than the spots it covers.
    """
    small = limit_km * _LINKED_SIDE / _FINE
    fine = [F.floor(x / small) for x in in_space(F.col("Latitude"), F.col("Longitude"))]
    cubed = places.select("*", *[x.alias(f"_{a}") for x, a in zip(fine, "xyz")]).withColumn("_fine", _cube([F.col(f"_{a}") for a in "xyz"])) \
        .withColumn("_coarse", _cube([F.floor(F.col(f"_{a}") / _FINE) for a in "xyz"]))
    cubed = materialize(cubed)
    spots = materialize(cubed.select("_x", "_y", "_z", "_fine", "_coarse").distinct())
    around = spots
    reach = range(-2, 3)
    for a in "xyz":
        around = around.withColumn(f"_c{a}", F.explode(F.array(*[F.floor(F.col(f"_{a}") / _FINE) + i for i in reach])))
    around = around.select(*[F.col(f"_{a}").alias(f"_o{a}") for a in "xyz"], F.col("_fine").alias("_other_fine"),
                           F.col("_coarse").alias("_other"), _cube([F.col(f"_c{a}") for a in "xyz"]).alias("_coarse"))
    steps = F.sqrt(sum(F.pow((F.col(f"_{a}") - F.col(f"_o{a}")).cast("double"), F.lit(2.0)) for a in "xyz"))
    slack = math.sqrt(3) * 1.001
    near = spots.join(around, "_coarse").filter(F.col("_coarse") < F.col("_other")).withColumn("_steps", steps) \
        .filter((F.col("_steps") - slack) * small <= limit_km)
    near = materialize(near.select("_coarse", "_other", "_fine", "_other_fine", ((F.col("_steps") + slack) * small <= limit_km * 0.999999).alias("_sure")))
    sure = near.filter("_sure").select("_coarse", "_other").distinct()
    open_ = near.filter("NOT _sure").join(sure, ["_coarse", "_other"], "left_anti")
    spot = cubed.select("_fine", "Latitude", "Longitude").distinct()
    other = spot.select(F.col("_fine").alias("_other_fine"), F.col("Latitude").alias("_lat"), F.col("Longitude").alias("_lon"))
    met = open_.join(spot, "_fine").join(other, "_other_fine").filter(
        haversine_km(F.col("Latitude"), F.col("Longitude"), F.col("_lat"), F.col("_lon")) <= limit_km).select("_coarse", "_other").distinct()
    labels = connected(sure.union(met).toDF("a", "b"))
    return (cubed.join(labels, F.col("_coarse") == F.col("node"), "left")
            .select(*places.columns, F.coalesce("label", "_coarse").alias(group)))
