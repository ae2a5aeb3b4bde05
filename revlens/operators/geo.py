"""Distance join: all pairs of points within a radius, without comparing every pair.

Points are hashed into latitude bands and longitude cells about one radius
wide. Each point is compared only with points of its own and neighbouring
cells, found with an equi-join on the cell key, and the exact haversine
distance decides. A cell's candidates are points within a few radii, so the
work grows with the number of close pairs, not with the square of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import haversine_km
from revlens.session import work_dir

EARTH_RADIUS_KM = 6371.0


def _grid(radius_km: float) -> tuple[float, int]:
    """Height of a band in degrees, and the number of cells in each."""
    h = math.degrees(radius_km / EARTH_RADIUS_KM)
    return h, max(1, int(math.floor(360.0 / h)))


def homes(pts: DataFrame, radius_km: float) -> DataFrame:
    """Points (lat, lon) with the band and cell that they lie in."""
    h, n_lon = _grid(radius_km)
    return pts.withColumn("band", F.floor((F.col("lat") + 90.0) / h).cast("long")).withColumn(
        "cell", F.pmod(F.floor((F.col("lon") + 180.0) / (360.0 / n_lon)).cast("long"), F.lit(n_lon)))


def probes(pts: DataFrame, radius_km: float) -> DataFrame:
    """Points (id, lat, lon), once for each band and cell that may hold something within the radius."""
    h, n_lon = _grid(radius_km)
    # Neighbouring bands, and the cells covering lon +- the radius at the
    # band's edge nearest a pole (where a degree of longitude is shortest).
    edge_lat = F.least(F.lit(89.999999), F.abs(F.col("lat")) + 2 * h)
    span = F.least(F.ceil(F.lit(h) / F.cos(F.radians(edge_lat)) / (360.0 / n_lon)).cast("long") + 1, F.lit(n_lon // 2 + 1))
    return (homes(pts, radius_km).withColumn("db", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
            .withColumn("dc", F.explode(F.sequence(-span, span)))
            .withColumn("band", F.col("band") + F.col("db"))
            .withColumn("cell", F.pmod(F.col("cell") + F.col("dc"), F.lit(n_lon)))
            .drop("db", "dc").dropDuplicates(["id", "band", "cell"]))


def nearest_site(points: DataFrame, sites: DataFrame, first_km: float = 20.0) -> DataFrame:
    """(id, site, distance_km) of the nearest site in each point's region, at any distance.

    ``points`` are (id, lat, lon, region), ``sites`` (site, lat, lon, region).
    Points look within a small radius first. Those that find nothing look again
    within four times as far, so most are done after comparing a few sites. Of
    equally near sites the smallest is taken; points in a region without sites are left out.
    """
    work_dir(points.sparkSession)
    known = sites.select("site", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), "region", "lat", "lon")
    waiting = points.join(sites.select("region").distinct(), "region", "left_semi").checkpoint()
    found, radius = None, first_km
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"), EARTH_RADIUS_KM)
    while found is None or not waiting.isEmpty():
        near = homes(known, radius).drop("lat", "lon")
        best = (probes(waiting, radius).join(near, ["region", "band", "cell"]).withColumn("distance_km", distance)
                .where((F.col("distance_km") <= radius) | F.lit(radius > math.pi * EARTH_RADIUS_KM))
                .groupBy("id").agg(F.min(F.struct("distance_km", "site")).alias("b")).select("id", "b.site", "b.distance_km")).checkpoint()
        found = best if found is None else found.unionByName(best)
        waiting, radius = waiting.join(best, "id", "left_anti").checkpoint(), radius * 4
    return found


def pairs_within(points: DataFrame, id_col: str, lat: str, lon: str, radius_km: float,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Unordered pairs (``id_a`` < ``id_b``) of points at most ``radius_km`` apart, with ``distance_km``.

    Cells are ``h`` degrees high and ``h`` degrees wide, where ``h`` is the
    radius in degrees of latitude. A point probes the three bands around it
    and, in each, every cell its radius can reach at that band's highest
    latitude (more cells towards the poles; longitude wraps at +-180).
    """
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), *carry)
    around = probes(pts, radius_km).select(F.col("id").alias("probe_id"), F.col("lat").alias("probe_lat"),
                                           F.col("lon").alias("probe_lon"), *[F.col(c).alias(f"probe_{c}") for c in carry],
                                           "band", "cell")
    cand = around.join(homes(pts, radius_km), ["band", "cell"]).where(F.col("probe_id") < F.col("id"))
    dist = haversine_km(F.col("probe_lat"), F.col("probe_lon"), F.col("lat"), F.col("lon"), EARTH_RADIUS_KM)
    return (cand.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)
            .select(F.col("probe_id").alias("id_a"), F.col("id").alias("id_b"),
                    *[F.col(f"probe_{c}").alias(f"{c}_a") for c in carry],
                    *[F.col(c).alias(f"{c}_b") for c in carry], "distance_km"))
