"""Station positions and distance joins between stations.

A station has a usable position when its register rows show exactly one
distinct (latitude, longitude) pair and that pair has no null; a relocated
station (two pairs) or one with a missing coordinate has none.

Pairing stations by distance never compares all pairs: points are bucketed
into cubic cells on the unit sphere whose side is the chord of the search
radius, and each point only meets points of its own and the 26 adjacent
cells (an equi-join on the cell), which is exact because two points within
the radius are never more than one cell apart on any axis.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjallstat.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from fjallstat.operators.ranking import top_k
from fjallstat.session import work_root

#: Probe points that one part of a cell pairs with the cell's stations.
DENSE = 250


def position_summary(stations: DataFrame) -> DataFrame:
    """Per station: distinct coordinate pairs, whether any has a null, and the position.

    Columns: station, n_positions, positioned, latitude, longitude (the
    position is null unless positioned).  A pair with a null counts as a pair.
    """
    pairs = stations.select("station", "latitude", "longitude").distinct()
    has_null = F.col("latitude").isNull() | F.col("longitude").isNull()
    summary = pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.max(F.when(has_null, 1).otherwise(0)).alias("_null_pair"),
        F.max("latitude").alias("_lat"),
        F.max("longitude").alias("_lon"),
    )
    positioned = (F.col("n_positions") == 1) & (F.col("_null_pair") == 0)
    return summary.select(
        "station",
        "n_positions",
        positioned.alias("positioned"),
        F.when(positioned, F.col("_lat")).alias("latitude"),
        F.when(positioned, F.col("_lon")).alias("longitude"),
    )


def positioned_stations(stations: DataFrame) -> DataFrame:
    """Stations with a usable position: station, latitude, longitude (one row each)."""
    return position_summary(stations).where("positioned").select("station", "latitude", "longitude")


def _cells(points: DataFrame, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return (
        points.withColumn("_cx", F.floor(x / side))
        .withColumn("_cy", F.floor(y / side))
        .withColumn("_cz", F.floor(z / side))
    )


def pairs_within(probe: DataFrame, build: DataFrame, radius_km: float, include_self: bool = False) -> DataFrame:
    """Every (probe station, build station) pair of distinct stations within ``radius_km``.

    With ``include_self`` a probe point also pairs with the build point of
    the same station id.

    Both inputs have station, latitude, longitude.  Columns: station,
    neighbor, km.  The probe side is expanded to its 27 neighbouring cells
    and equi-joined on the cell with the build side.  A cell that more than
    ``DENSE`` probe points look into is split: each probe row goes to one of
    its parts, and only this cell's build rows are repeated for each part.
    """
    if radius_km >= math.pi * EARTH_RADIUS_KM:
        chord = 2.0
    else:
        chord = 2.0 * math.sin(radius_km / (2.0 * EARTH_RADIUS_KM))
    side = chord * (1.0 + 1e-9) + 1e-12
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    p = (
        _cells(probe, side)
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            F.col("station"),
            F.col("latitude").alias("_plat"),
            F.col("longitude").alias("_plon"),
            (F.col("_cx") + F.col("_dx")).alias("_kx"),
            (F.col("_cy") + F.col("_dy")).alias("_ky"),
            (F.col("_cz") + F.col("_dz")).alias("_kz"),
        )
    )
    b = _cells(build, side).select(
        F.col("station").alias("neighbor"),
        F.col("latitude").alias("_blat"),
        F.col("longitude").alias("_blon"),
        F.col("_cx").alias("_kx"),
        F.col("_cy").alias("_ky"),
        F.col("_cz").alias("_kz"),
    )
    cell = ["_kx", "_ky", "_kz"]
    # A point looks into a cell once, so few points make no dense cell.
    if probe.count() > DENSE:
        counts = p.groupBy(*cell).agg(F.ceil(F.count("*") / F.lit(DENSE)).alias("_parts")).where("_parts > 1")
        parts = F.coalesce(F.col("_parts"), F.lit(1))
        p = p.join(counts, cell, "left").withColumn("_part", F.pmod(F.xxhash64("station"), parts)).drop("_parts")
        b = b.join(counts, cell, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
        cell = [*cell, "_part"]
        # Pairing takes long for so few bytes, so adaptive execution must not put the parts back into one task.
        p = p.repartition(int(probe.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cell)
    joined = p.join(b, on=cell, how="inner")
    if not include_self:
        joined = joined.where(F.col("station") != F.col("neighbor"))
    km = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_blat"), F.col("_blon"))
    return joined.select("station", "neighbor", km.alias("km")).where(F.col("km") <= F.lit(float(radius_km)))


def nearest_neighbors(points: DataFrame, k: int = 3, start_radius_km: float = 5.0, growth: float = 4.0) -> DataFrame:
    """The ``k`` nearest other points of every point, ties broken by station text.

    Searches within a radius that grows for the points still lacking ``k``
    neighbours, starting small so that cells in a dense cluster stay small.  A point with at least ``k`` neighbours inside the radius has
    its exact answer there, because every point closer than its k-th
    neighbour lies inside too.  Once the radius spans the globe every
    remaining point sees all others.  The shrinking set of unresolved points
    is checkpointed between rounds to keep the plan short.

    Columns: station, rank, neighbor, km.
    """
    work_root(points.sparkSession)
    order = [F.col("km").asc(), F.col("neighbor").asc()]
    remaining = points.select("station", "latitude", "longitude").checkpoint()
    build = remaining
    done_parts: list[DataFrame] = []
    radius = start_radius_km
    while True:
        last = radius >= math.pi * EARTH_RADIUS_KM
        cand = pairs_within(remaining, build, radius)
        ranked = top_k(cand, ["station"], order, k).withColumn("rank", F.col("rank").cast("int"))
        if last:
            done_parts.append(ranked.select("station", "rank", "neighbor", "km"))
            break
        counts = cand.groupBy("station").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
        resolved = ranked.join(counts.select("station"), "station", "left_semi")
        done_parts.append(resolved.select("station", "rank", "neighbor", "km").checkpoint())
        remaining = remaining.join(counts.select("station"), "station", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        radius *= growth
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out
