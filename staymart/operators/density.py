"""Density-based clusters of points on the map, of any shape.

A point is core if enough others are near it; near core points share a cluster, and other
points near a core point join its cluster's border. Comparing all near points would be
quadratic in a city's density. Instead the map is cut into cells so small that all points of one
are near each other:

* A cell with enough points makes all of them core, and one cluster, without any comparison.
* Points of other cells, which hold very few each, are compared with the points around them.
* Two crowded cells are linked by one point per corner of theirs, if those lie near enough.
* Only crowded cells that are still in different clusters, though close, are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.geo import EARTH_RADIUS_M, haversine_m
from staymart.operators.components import smallest_reachable
from staymart.operators.proximity import near_points, pairs_within

# Side of a cell as a share of the radius: its diagonal is shorter than the radius.
CELL_SIDE = 0.7
# Corners per cell and direction that send one point each.
CORNERS = 8


def _width(band: Column, side: float) -> Column:
    """Degrees of longitude that span ``side`` degrees of distance where the band is widest."""
    nearest_equator = F.when(band >= 0, band * side).otherwise((band + 1) * side)
    return side / F.cos(F.radians(nearest_equator))


def _in_cells(points: DataFrame, radius_m: float, least_near: int) -> DataFrame:
    """Points with their ``cell``, its ``corner`` they lie in, and whether it is ``crowded``."""
    side = math.degrees(CELL_SIDE * radius_m / EARTH_RADIUS_M)
    across = F.col("lon") / _width(F.col("band"), side)
    placed = (points.withColumn("band", F.floor(F.col("lat") / side))
              .select("id", "lat", "lon",
                      F.struct("band", F.floor(across).alias("place")).alias("cell"),
                      F.struct(F.floor(F.col("lat") / side * CORNERS).alias("y"),
                               F.floor(across * CORNERS).alias("x")).alias("corner")))
    crowded = (placed.groupBy("cell").agg(F.count_distinct("id").alias("ids"))
               .where(F.col("ids") > least_near).select("cell", F.lit(True).alias("crowded")))
    return (placed.join(crowded, "cell", "left")
            .withColumn("crowded", F.coalesce("crowded", F.lit(False))))


def _still_apart(crowded: DataFrame, clusters: DataFrame, radius_m: float) -> DataFrame:
    """Links between near points of crowded cells that are in different clusters so far."""
    cells = (crowded.groupBy("cell").agg(F.min(F.struct("id", "lat", "lon")).alias("one"))
             .join(clusters, F.col("one.id") == F.col("node"))
             .select(F.col("cell").alias("id"), "one.lat", "one.lon", "component").checkpoint())
    cluster = cells.select("id", "component")
    apart = (pairs_within(cells, 3 * radius_m).select("id_a", "id_b")
             .join(cluster.toDF("id_a", "first"), "id_a").join(cluster.toDF("id_b", "second"), "id_b")
             .where(F.col("first") != F.col("second")).select("id_a", "id_b"))
    own = crowded.select("cell", "id", "lat", "lon")
    both = (apart.join(own.toDF("id_a", "a", "lat_a", "lon_a"), "id_a")
            .join(own.toDF("id_b", "b", "lat_b", "lon_b"), "id_b"))
    distance = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return both.where(distance <= radius_m).select("a", "b").distinct()


def density_clusters(points: DataFrame, radius_m: float, least_near: int) -> DataFrame:
    """Role and cluster of every id of ``points``: ``id, role, cluster``.

    ``points`` has distinct ``id, lat, lon``; an id with several positions is near whatever is
    near one of them. An id is ``core`` if at least ``least_near`` others are within
    ``radius_m``, ``border`` if it is not but a core id is, else ``noise``. A cluster is named by
    its smallest core id. A border id joins the smallest of the clusters it is near to.
    """
    placed = _in_cells(points, radius_m, least_near).checkpoint()
    crowded = placed.where("crowded")
    near = (near_points(placed.where("NOT crowded"), placed, radius_m)
            .select("id_a", "id_b").distinct().checkpoint())
    core = (crowded.select("id").union(
        near.groupBy(F.col("id_a").alias("id")).agg(F.count(F.lit(1)).alias("near"))
        .where(F.col("near") >= least_near).select("id")).distinct().checkpoint())

    lowest = crowded.groupBy("cell").agg(F.min("id").alias("lowest"))
    in_cells = crowded.join(lowest, "cell").select("id", "lowest")
    among_few = (near.join(core.toDF("id_a"), "id_a", "left_semi")
                 .join(core.toDF("id_b"), "id_b", "left_semi"))
    corners = (crowded.groupBy("cell", "corner").agg(F.min(F.struct("id", "lat", "lon")).alias("one"))
               .select("one.*"))
    across = pairs_within(corners, radius_m).select("id_a", "id_b")
    links = in_cells.union(among_few).union(across).toDF("a", "b").distinct().checkpoint()
    alone = core.select(F.col("id").alias("node"), F.col("id").alias("component"))

    def named(links: DataFrame) -> DataFrame:
        """Every core id with its cluster."""
        return (alone.union(smallest_reachable(links)).groupBy("node")
                .agg(F.min("component").alias("component")).checkpoint())

    clusters = named(links)
    missing = _still_apart(crowded, clusters, radius_m).checkpoint()
    if not missing.isEmpty():
        clusters = named(links.union(missing))

    border = (near.join(clusters, F.col("id_b") == F.col("node"))
              .groupBy(F.col("id_a").alias("id")).agg(F.min("component").alias("beside")))
    role = (F.when(F.col("component").isNotNull(), "core")
            .when(F.col("beside").isNotNull(), "border").otherwise("noise"))
    return (placed.select("id").distinct().join(clusters, F.col("id") == F.col("node"), "left")
            .join(border, "id", "left")
            .select("id", role.alias("role"), F.coalesce("component", "beside").alias("cluster")))
