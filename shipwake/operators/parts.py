"""Map parts that carry about equal load, so that each machine serves one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two cuts lie at least this far apart, in degrees.
_APART = 1e-6
_ACCURACY = 10_000


@dataclass(frozen=True)
class Part:
    """A rectangle of the map; upper bounds belong to it only at the map's edge."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def holds(self) -> Column:
        north = F.col("Latitude") <= 90 if self.lat_max == 90 else F.col("Latitude") < self.lat_max
        east = F.col("Longitude") <= 180 if self.lon_max == 180 else F.col("Longitude") < self.lon_max
        return (F.col("Latitude") >= self.lat_min) & north & (F.col("Longitude") >= self.lon_min) & east


def _cuts(found: list[float] | None, n: int, edge: float) -> list[float]:
    """Bounds of ``n`` stretches from -edge to edge: rising, and even if nothing was found."""
    bounds = [-edge]
    for i, cut in enumerate(found or [edge * (2 * i / n - 1) for i in range(1, n)], 1):
        bounds.append(min(max(cut, bounds[-1] + _APART), edge - (n - i) * _APART))
    return [*bounds, edge]


def balanced_parts(positions: DataFrame, n: int) -> list[Part]:
    """Cut the map into n / 2 strips of longitude, and each strip in two, where equal numbers of positions lie on both sides."""
    strips = n // 2
    across = positions.agg(F.percentile_approx("Longitude", [i / strips for i in range(1, strips)], _ACCURACY)).first()[0]
    west = _cuts(across, strips, 180.0)
    strip = sum((F.col("Longitude") >= cut).cast("int") for cut in west[1:-1])
    middle = dict(positions.groupBy(strip.alias("strip")).agg(F.percentile_approx("Latitude", 0.5, _ACCURACY)).collect())
    return [Part(south, north, west[i], west[i + 1]) for i in range(strips)
            for bounds in [_cuts([middle[i]] if i in middle else None, 2, 90.0)] for south, north in zip(bounds, bounds[1:])]


def part_of(parts: list[Part]) -> Column:
    """The number of the part that holds a position."""
    return F.coalesce(*[F.when(part.holds(), F.lit(i)) for i, part in enumerate(parts)])


def count_by_part(positions: DataFrame, cuts: dict[int, list[Part]]) -> DataFrame:
    """The bounds of all parts and how many positions each holds."""
    numbered = F.explode(F.array(*[F.struct(F.lit(n).alias("n_parts"), part_of(parts).alias("part")) for n, parts in cuts.items()]))
    counts = positions.select(numbered.alias("p")).groupBy("p.n_parts", "p.part").count()
    rows = [(n, i, p.lat_min, p.lat_max, p.lon_min, p.lon_max) for n, parts in cuts.items() for i, p in enumerate(parts)]
    bounds = positions.sparkSession.createDataFrame(rows, "n_parts int, part int, lat_min double, lat_max double, lon_min double, lon_max double")
    return bounds.join(counts, ["n_parts", "part"], "left").select(*bounds.columns, F.coalesce("count", F.lit(0)).alias("n_positions"))
