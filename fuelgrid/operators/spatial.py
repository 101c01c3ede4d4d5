"""Exact nearest neighbours on the sphere with a multi-level grid.

Points are placed in square cells of ``360 / 2**k`` degrees at every level. A query point
compares itself only with the points of the 3x3 cells around its own; the nearest of those
is final when it is closer than any point outside the block can be, a lower bound from the
distance to the block's parallels and meridian great circles. Otherwise the query moves to
the next, twice coarser level, and at the end to one cell covering the globe.

Work stays linear: a query only reaches a level after finding nothing close enough one
level finer, so queries still open at a level are spread apart and each cell holds few of
them. Each query starts one level below the finest level whose own cell holds another
point, found from per-cell counts. Points with identical coordinates are resolved first by
grouping (distance 0), so a crowded location never forms pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.geo import EARTH_RADIUS_KM, haversine_km
from fuelgrid.operators.relational import latest_per_key
from fuelgrid.sources.store import shared_work_dir

FINEST_EXPONENT = 18  # cells of 360 / 2**18 degrees, about 150 m
COARSEST_EXPONENT = 4  # cells of 22.5 degrees, the last level with a finite bound
GLOBE_EXPONENT = 0  # one cell of 360 degrees: the whole globe
LEVELS = (*range(FINEST_EXPONENT, COARSEST_EXPONENT - 1, -1), GLOBE_EXPONENT)


def _cell_size(exponent: Column) -> Column:
    return F.lit(360.0) / F.pow(F.lit(2.0), exponent)


def _cell(lat: Column, lon: Column, exponent: Column) -> tuple[Column, Column]:
    size = _cell_size(exponent)
    n_lon = F.pow(F.lit(2), exponent).cast("long")
    cx = F.pmod(F.floor((lon + 180.0) / size).cast("long"), n_lon)
    return cx, F.floor((lat + 90.0) / size).cast("long")


def _bound_km(lat: Column, lon: Column, exponent: Column, cy: Column, cx: Column) -> Column:
    """Smallest possible distance from the point to any point outside its 3x3 block.

    Outside in latitude means at least the meridian arc to the nearer parallel; outside
    in longitude means beyond the great circle of a bounding meridian, whose distance is
    asin(sin(dlon) cos(lat)). Blocks are at most 67.5 degrees wide, so dlon < 90.
    """
    size = _cell_size(exponent)
    south = (cy - 1) * size - 90.0
    north = (cy + 2) * size - 90.0
    west = (cx - 1) * size - 180.0
    east = (cx + 2) * size - 180.0
    r = F.lit(EARTH_RADIUS_KM)
    inf = F.lit(float("inf"))
    to_south = F.when(south <= -90.0, inf).otherwise(r * F.radians(lat - south))
    to_north = F.when(north >= 90.0, inf).otherwise(r * F.radians(north - lat))
    cos_lat = F.cos(F.radians(lat))
    to_west = r * F.asin(F.sin(F.radians(lon - west)) * cos_lat)
    to_east = r * F.asin(F.sin(F.radians(east - lon)) * cos_lat)
    bound = F.least(to_south, to_north, to_west, to_east)
    return F.when(exponent == GLOBE_EXPONENT, inf).otherwise(bound)


def _neighbour_cells(df: DataFrame) -> DataFrame:
    """Explodes each query into the distinct cells of its 3x3 block (longitude wraps)."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    n_lon = F.pow(F.lit(2), F.col("level")).cast("long")
    exploded = df.withColumn("o", F.explode(offsets))
    return exploded.withColumns(
        {"ncx": F.pmod(F.col("cx") + F.col("o.dx"), n_lon), "ncy": F.col("cy") + F.col("o.dy")}
    ).drop("o").dropDuplicates(["id", "ncx", "ncy"])


def _coarser(level: Column) -> Column:
    return F.when(level - 1 < COARSEST_EXPONENT, F.lit(GLOBE_EXPONENT)).otherwise(level - 1)


def nearest_neighbors(points: DataFrame, id_col: str, lat: str, lon: str) -> DataFrame:
    """For every point, the other point at the smallest great-circle distance.

    ``points`` holds unique ids with non-null coordinates in range. Ties go to the
    smallest id; a point alone in the input has no row. Returns (id, nearest id,
    distance_km) with the id columns named ``id_col`` and ``nearest_<id_col>``.
    """
    spark = points.sparkSession
    shared_work_dir(spark)
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))

    # Identical coordinates: the nearest is the smallest other id at the same location.
    loc = pts.groupBy("lat", "lon").agg(F.min("id").alias("m1"), F.count("*").alias("n"))
    crowded = pts.join(loc.where(F.col("n") > 1), ["lat", "lon"])
    second = crowded.where(F.col("id") != F.col("m1")).groupBy("lat", "lon").agg(F.min("id").alias("m2"))
    same_place = crowded.join(second, ["lat", "lon"]).select(
        "id",
        F.when(F.col("id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("nid"),
        F.lit(0.0).alias("distance_km"),
    )

    # Distinct locations, each standing for its smallest id (the winner of any tie).
    locations = loc.select(F.col("m1").alias("id"), "lat", "lon", "n")
    level = F.explode(F.array(*[F.lit(e) for e in LEVELS])).alias("level")
    cells = locations.select("id", "lat", "lon", level)
    cx, cy = _cell(F.col("lat"), F.col("lon"), F.col("level"))
    cells = cells.withColumns({"cx": cx, "cy": cy}).checkpoint()

    counts = cells.groupBy("level", "cx", "cy").agg(F.count("*").alias("in_cell"))
    busy = cells.join(counts, ["level", "cx", "cy"]).where(F.col("in_cell") > 1)
    start = busy.groupBy("id").agg(F.max("level").alias("busy_level"))
    open_q = (
        locations.where(F.col("n") == 1)
        .join(start, "id")
        .select(
            "id", "lat", "lon",
            F.when(F.col("busy_level") == GLOBE_EXPONENT, F.lit(GLOBE_EXPONENT))
            .otherwise(F.least(F.col("busy_level") + 1, F.lit(FINEST_EXPONENT)))
            .alias("level"),
        )
        .checkpoint()
    )
    candidates = cells.select(
        F.col("id").alias("cid"), F.col("lat").alias("clat"), F.col("lon").alias("clon"),
        F.col("level").alias("clevel"), F.col("cx").alias("ccx"), F.col("cy").alias("ccy"),
    )
    found: list[DataFrame] = []
    for _ in range(len(LEVELS) + 1):
        if open_q.isEmpty():
            break
        qx, qy = _cell(F.col("lat"), F.col("lon"), F.col("level"))
        q = _neighbour_cells(open_q.withColumns({"cx": qx, "cy": qy}))
        pairs = q.join(
            candidates,
            (F.col("level") == F.col("clevel")) & (F.col("ncx") == F.col("ccx")) & (F.col("ncy") == F.col("ccy")),
        ).where(F.col("id") != F.col("cid"))
        pairs = pairs.select(
            "id", "lat", "lon", "level", "cx", "cy", "cid",
            haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon")).alias("d"),
        )
        best = latest_per_key(pairs, ["id"], [F.col("d").asc(), F.col("cid").asc()])
        judged = best.withColumn(
            "bound", _bound_km(F.col("lat"), F.col("lon"), F.col("level"), F.col("cy"), F.col("cx"))
        ).where(F.col("d") < F.col("bound")).checkpoint()
        found.append(judged.select("id", F.col("cid").alias("nid"), F.col("d").alias("distance_km")))
        open_q = (
            open_q.join(judged.select("id"), "id", "left_anti")
            .withColumn("level", _coarser(F.col("level")))
            .checkpoint()
        )
    out = reduce(lambda a, b: a.unionByName(b), [same_place, *found])
    return out.select(F.col("id").alias(id_col), F.col("nid").alias(f"nearest_{id_col}"), "distance_km")
