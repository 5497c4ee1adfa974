"""The live map: each ship's last plottable position, map lookups and area counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwake.functions.geo import in_box, map_tile, pixel_x, pixel_y, valid_coordinates
from shipwake.operators.messages import raw_positions
from shipwake.operators.sequences import number_runs, pieces


def plottable(positions: DataFrame) -> DataFrame:
    """Drop positions whose MMSI, latitude or longitude is null or zero (91 and 181 pass)."""
    return positions.filter((F.col("ShipMMSI") != 0) & (F.col("Latitude") != 0) & (F.col("Longitude") != 0))


def latest_positions(positions: DataFrame) -> DataFrame:
    """Last plottable position per ShipMMSI by arrival (seq), with its first and last seq.

    One ``max_by`` per coordinate keeps this a hash aggregate with a
    map-side partial step, so a ship sending a large share of all messages
    never lands whole in one task.
    """
    return (plottable(positions)
            .groupBy("ShipMMSI")
            .agg(F.max_by("Latitude", "seq").alias("Latitude"),
                 F.max_by("Longitude", "seq").alias("Longitude"),
                 F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def project_to_pixels(df: DataFrame, width: int = 1280, height: int = 720) -> DataFrame:
    return df.withColumn("x", pixel_x(F.col("Longitude"), width)).withColumn("y", pixel_y(F.col("Latitude"), height))


def live_map(feed: DataFrame) -> DataFrame:
    """Where every ship is now, projected onto the 1280 by 720 map.

    Replayed copies cannot change a max or a min, so no deduplication
    shuffle is needed before the aggregate.
    """
    latest = latest_positions(raw_positions(feed, dedupe=False))
    return (project_to_pixels(latest)
            .select("ShipMMSI", "Latitude", "Longitude", "x", "y", "first_seq", "last_seq"))


def continued_map(changed: DataFrame, known: DataFrame) -> DataFrame:
    """The live map's rows of the ships in ``changed``, continued from what was ``known`` of them.

    A ship moves only to a position that arrived later, and keeps the seq at which it was first seen.
    """
    values = ["Latitude", "Longitude", "x", "y", "last_seq"]
    both = changed.join(known.select("ShipMMSI", F.struct(*values, "first_seq").alias("_known")), "ShipMMSI", "left")
    newest = lambda c: F.when(F.col("_known.last_seq") > F.col("last_seq"), F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c)
    return both.select("ShipMMSI", *map(newest, values), F.least("first_seq", "_known.first_seq").alias("first_seq")) \
        .select(*changed.columns)


def boxes_usable(boxes: DataFrame) -> DataFrame:
    """Boxes that can hold anything: no null bound and min not above max."""
    return boxes.filter(F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
                        & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
                        & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max")))


def _clamp(value, lo: float, hi: float):
    return F.least(F.greatest(value, F.lit(lo)), F.lit(hi))


def _lat_cell(value, cell_deg: float):
    return F.floor(_clamp(value, -90.0, 91.0) / cell_deg)


def _lon_cell(value, cell_deg: float):
    return F.floor(_clamp(value, -180.0, 181.0) / cell_deg)


def box_cells(boxes: DataFrame, cell_deg: float) -> DataFrame:
    """Explode each usable box into the grid cells it overlaps (edges included).

    Bounds and points are clamped the same way before taking cells, so a
    point inside a box always shares at least one cell with it, and a box
    explodes into at most (181 / cell) * (361 / cell) cells.
    """
    usable = boxes_usable(boxes)
    return (usable
            .withColumn("_clat", F.explode(F.sequence(_lat_cell(F.col("lat_min"), cell_deg),
                                                      _lat_cell(F.col("lat_max"), cell_deg))))
            .withColumn("_clon", F.explode(F.sequence(_lon_cell(F.col("lon_min"), cell_deg),
                                                      _lon_cell(F.col("lon_max"), cell_deg)))))


def match_boxes(points: DataFrame, boxes: DataFrame, lat: str = "Latitude", lon: str = "Longitude",
                box_cols: tuple[str, ...] = ("box_id",), cell_deg: float = 10.0) -> DataFrame:
    """Pair each point with every box containing it, edges included.

    This is a range join.  Boxes are exploded into coarse grid cells and
    joined to points on the cell, an equi-join that Spark shuffles or
    broadcasts by measured size, then each pair is tested exactly.  Each
    point has one cell, so every (point, box) pair appears once.
    """
    cells = box_cells(boxes, cell_deg).select(*box_cols, "lat_min", "lon_min", "lat_max", "lon_max", "_clat", "_clon")
    pts = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .withColumn("_clat", _lat_cell(F.col(lat), cell_deg))
           .withColumn("_clon", _lon_cell(F.col(lon), cell_deg)))
    joined = pts.join(cells, ["_clat", "_clon"], "inner")
    hit = joined.filter(in_box(F.col(lat), F.col(lon), F.col("lat_min"), F.col("lon_min"),
                               F.col("lat_max"), F.col("lon_max")))
    return hit.drop("_clat", "_clon", "lat_min", "lon_min", "lat_max", "lon_max")


def inside_boxes(points: DataFrame, boxes: DataFrame, lat: str = "Latitude", lon: str = "Longitude",
                 cell_deg: float = 10.0) -> DataFrame:
    """Points inside at least one box, edges included, each once: a semi-join on the boxes' grid cells."""
    cells = box_cells(boxes, cell_deg)
    inside = ((_lat_cell(points[lat], cell_deg) == cells["_clat"]) & (_lon_cell(points[lon], cell_deg) == cells["_clon"])
              & in_box(points[lat], points[lon], cells["lat_min"], cells["lon_min"], cells["lat_max"], cells["lon_max"]))
    return points.join(cells, inside, "left_semi")


def ships_in_boxes(live: DataFrame, boxes: DataFrame) -> DataFrame:
    """Live ships per watch box, boxes without ships included."""
    pairs = match_boxes(live.select("ShipMMSI", "Latitude", "Longitude"), boxes)
    counts = pairs.groupBy("box_id").agg(F.count("*").alias("n_ships"))
    return (boxes.select("box_id", "box_name").join(counts, "box_id", "left")
            .select("box_id", "box_name", F.coalesce("n_ships", F.lit(0)).cast("bigint").alias("n_ships")))


def with_tiles(positions: DataFrame, tile_counts: tuple[int, ...] = (4, 6, 8)) -> DataFrame:
    """Tile numbers of valid positions for each split of the world map."""
    valid = positions.filter(valid_coordinates(F.col("Latitude"), F.col("Longitude")))
    for n in tile_counts:
        valid = valid.withColumn(f"tile{n}", map_tile(F.col("Latitude"), F.col("Longitude"), n))
    return valid


def ships_per_tile(live: DataFrame, tile_counts: tuple[int, ...] = (4, 6, 8)) -> DataFrame:
    """Live ships per tile for each split, empty tiles included."""
    tiled = with_tiles(live, tile_counts)
    spark = live.sparkSession
    all_tiles = spark.createDataFrame([(n, t) for n in tile_counts for t in range(n)], "n_tiles int, tile int")
    stacked = tiled.select(F.explode(F.array(*[F.struct(F.lit(n).alias("n_tiles"), F.col(f"tile{n}").alias("tile"))
                                                for n in tile_counts])).alias("t")).select("t.*")
    counts = stacked.groupBy("n_tiles", "tile").agg(F.count("*").alias("n_ships"))
    return (all_tiles.join(counts, ["n_tiles", "tile"], "left")
            .select("n_tiles", "tile", F.coalesce("n_ships", F.lit(0)).cast("bigint").alias("n_ships")))


def cells_touched(center, radius: int, cell: int):
    """Grid cells (floor) covered by [center - radius, center + radius]: at most two when cell > 2 * radius."""
    lo = F.floor((center - radius) / cell)
    hi = F.floor((center + radius) / cell)
    return F.sequence(lo, hi)


def hit_test(probes: DataFrame, live: DataFrame, radius: int = 5) -> DataFrame:
    """For each probe, the first-seen live ship within ``radius`` pixels on both axes.

    A range join done as an equi-join on square grid cells of side
    ``2 * radius + 1``: a probe's square touches at most four cells, each
    ship sits in exactly one, and the exact test follows the join.  The hit
    is the candidate with the smallest ``first_seq``, not the nearest, so only
    the first-seen ship of each pixel takes part.
    """
    cell = 2 * radius + 1
    ships = live.groupBy(F.col("x").alias("sx"), F.col("y").alias("sy")).agg(
        F.min_by("ShipMMSI", "first_seq").alias("ShipMMSI"), F.min("first_seq").alias("first_seq")) \
        .withColumn("_cx", F.floor(F.col("sx") / cell)).withColumn("_cy", F.floor(F.col("sy") / cell))
    pr = (probes.select("probe_id", "x", "y")
          .withColumn("_cx", F.explode(cells_touched(F.col("x"), radius, cell)))
          .withColumn("_cy", F.explode(cells_touched(F.col("y"), radius, cell))))
    pairs = (pr.join(ships, ["_cx", "_cy"])
             .filter((F.abs(F.col("sx") - F.col("x")) <= radius) & (F.abs(F.col("sy") - F.col("y")) <= radius)))
    return pairs.groupBy("probe_id").agg(F.min_by("ShipMMSI", "first_seq").alias("ShipMMSI"))


def position_intervals(positions: DataFrame, width: int = 1280, height: int = 720) -> DataFrame:
    """When each ship stood on which pixel of the map, by arrival time.

    A ship stays on a pixel until a fix on another one arrives; ``valid_to`` of the last pixel is null.
    """
    parts = pieces(project_to_pixels(positions, width, height), "ShipMMSI", ["seq"], F.floor(F.col("seq") / F.lit(1 << 20)), ["x", "y"],
                   [F.min("broker_time").alias("valid_from"), F.min("seq").alias("seq")])
    held = number_runs(parts, "ShipMMSI", ["x", "y"]).groupBy("ShipMMSI", "run", "x", "y").agg(
        F.min("valid_from").alias("valid_from"), F.min("seq").alias("seq"))
    ship = Window.partitionBy("ShipMMSI")
    return held.select("ShipMMSI", "x", "y", "valid_from", F.lead("valid_from").over(ship.orderBy("run")).alias("valid_to"),
                       F.min("seq").over(ship).alias("first_seq")).filter("valid_to IS NULL OR valid_to > valid_from")


def hit_test_as_of(probes: DataFrame, positions: DataFrame, radius: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """Hit test against the live map as it stood at each click's time.

    A ship holds a pixel until it is heard on another one.  Closed
    holds meet clicks on (pixel cell, time bucket): a hold is exploded into
    the time buckets it spans, a click into the up to four cells its square
    touches.  Each ship's last hold never closes; there is one per ship, so
    those meet clicks on the pixel cell alone.  The exact pixel and time tests
    follow the equi-joins; the hit is the candidate ship seen first.
    """
    cell = 2 * radius + 1
    bucket_us = bucket_seconds * 1_000_000
    iv = (position_intervals(positions)
          .withColumn("_cx", F.floor(F.col("x") / cell)).withColumn("_cy", F.floor(F.col("y") / cell))
          .select("ShipMMSI", "first_seq", F.col("x").alias("sx"), F.col("y").alias("sy"), "valid_from",
                  "valid_to", "_cx", "_cy"))
    pr = (probes.select("probe_id", "clicked_at", "x", "y")
          .withColumn("_cx", F.explode(cells_touched(F.col("x"), radius, cell)))
          .withColumn("_cy", F.explode(cells_touched(F.col("y"), radius, cell))))
    near = (F.abs(F.col("sx") - F.col("x")) <= radius) & (F.abs(F.col("sy") - F.col("y")) <= radius) \
        & (F.col("valid_from") <= F.col("clicked_at"))
    start_b = F.floor(F.unix_micros("valid_from") / bucket_us)
    end_b = F.floor(F.unix_micros("valid_to") / bucket_us)
    closed = (iv.filter(F.col("valid_to").isNotNull())
              .withColumn("_tb", F.explode(F.sequence(start_b, F.greatest(start_b, end_b)))))
    closed_pairs = (pr.withColumn("_tb", F.floor(F.unix_micros("clicked_at") / bucket_us))
                    .join(closed, ["_tb", "_cx", "_cy"])
                    .filter(near & (F.col("clicked_at") < F.col("valid_to"))))
    open_pairs = pr.join(iv.filter(F.col("valid_to").isNull()), ["_cx", "_cy"]).filter(near)
    cols = ["probe_id", "clicked_at", "ShipMMSI", "first_seq"]
    pairs = closed_pairs.select(*cols).unionByName(open_pairs.select(*cols))
    return pairs.groupBy("probe_id").agg(F.min_by("ShipMMSI", "first_seq").alias("ShipMMSI"),
                                         F.first("clicked_at").alias("clicked_at"))


def box_crossings(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Where ships enter and leave boxes, from one fix to the next.

    ``fixes`` has seq, ShipMMSI, event_time and a position, and the position before as
    ``last`` (null: none).  A ship that is first heard inside a box enters it.
    """
    points = {"now": fixes.select("seq", "Latitude", "Longitude"),
              "before": fixes.filter("last IS NOT NULL").select("seq", "last.Latitude", "last.Longitude")}
    now, before = (match_boxes(p, boxes).select("seq", "box_id", F.lit(True).alias(name)) for name, p in points.items())
    changed = now.join(before, ["seq", "box_id"], "full").filter("now IS NULL OR before IS NULL")
    return changed.join(fixes.select("seq", "ShipMMSI", "event_time"), "seq").select(
        "seq", "box_id", "ShipMMSI", "event_time", F.when(F.col("now"), "enter").otherwise("leave").alias("alert"))
