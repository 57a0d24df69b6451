"""Violation hotspots of any shape: density clusters of positions.

A violation is dense when enough others lie within a radius; dense violations within
the radius of each other share a cluster. Space is cut into cells so small that all
violations in one are neighbours. So a cell with enough violations is dense as a
whole, however many it holds, and only the positions of thin cells are compared with
those around them. Cells are then linked in steps: first by one position of each,
which joins nearly all that belong together; then, where cells of different clusters
come close, by their outermost and at last by all their positions.

Full cells are summed up once; single positions count only in thin cells, and where two
clusters come close. So the work after that depends on the area and not on the log's length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roadlens.functions import cell_of, cells_within, distance_km
from roadlens.functions.geo import EARTH_RADIUS_KM, cell_number, earth_point
from roadlens.operators.components import connected_components
from roadlens.sources.workspace import settled


def violation_clusters(clean: DataFrame, radius_metres: float = 50, min_neighbours: int = 10) -> DataFrame:
    """One row per cluster of dense violations: their count, mean position, extent and
    most frequent place name (the smallest on a tie, null if none has one)."""
    radius = radius_metres / 1000
    # The diagonal of a cell is just under the radius.
    cell_side = max(radius, 1e-6) * 0.999 / 3**0.5
    cell = cell_of(F.col("latitude"), F.col("longitude"), cell_side)
    rows = settled(clean.select("latitude", "longitude", "location_name", F.concat_ws(":", *[cell[c].cast("string") for c in "xyz"]).alias("cell")))
    summed = settled(_summed(rows.groupBy("cell", "location_name")))
    cells = settled(summed.groupBy("cell").agg(
        (F.sum("n") > min_neighbours).alias("full"), F.min_by("south_at", "south").alias("south_at"), F.min("south").alias("south"),
        F.max("north").alias("north"), F.min("west").alias("west"), F.max("east").alias("east")))
    full = cells.where("full").select("cell")
    thin = settled(_dense_in_thin_cells(rows, cells, radius, min_neighbours))
    dense = settled(summed.join(full, "cell", "left_semi").unionByName(_summed(thin.groupBy("cell", "location_name"))))

    centre = settled(dense.groupBy("cell").agg(F.min("south").alias("latitude"), F.min_by("south_at", "south").alias("longitude")))
    first = settled(_clusters_of_centres(centre, radius))
    # The outermost positions join most of what is left, so few cells need all of theirs.
    border = _border_cells(centre.join(first, "cell"), radius, cell_side)
    outermost = dense.join(border, "cell").select("cluster", F.inline(F.array(*[
        F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
        for lat, lon in (("south", "south_at"), ("north", "north_at"), ("west_at", "west"), ("east_at", "east"))])))
    first = settled(_merged(first, _touching_clusters(outermost.distinct(), radius)))
    border = settled(_border_cells(centre.join(first, "cell"), radius, cell_side))
    places = rows.join(border.join(full, "cell", "left_semi"), "cell").unionByName(thin.join(border, "cell"))
    clusters = _merged(first, _touching_clusters(places.select("cluster", "latitude", "longitude").distinct(), radius))

    placed = settled(dense.join(clusters, "cell"))
    count = F.sum("n")
    extent = placed.groupBy("cluster").agg(
        count.alias("violation_count"), (F.sum("latitudes") / count).alias("latitude"), (F.sum("longitudes") / count).alias("longitude"),
        F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"), F.max("east").alias("east"))
    areas = placed.where("location_name is not null").groupBy("cluster", "location_name").agg(F.sum("n").alias("m")).groupBy("cluster").agg(
        F.min_by("location_name", F.struct(-F.col("m"), F.col("location_name"))).alias("area"))
    return extent.join(areas, "cluster", "left").select("violation_count", "latitude", "longitude", "south", "north", "west", "east", "area")


def _summed(groups: GroupedData) -> DataFrame:
    """Count, sums and extent of the positions of each group, with the other coordinate of
    a position at each end."""
    return groups.agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("latitudes"), F.sum("longitude").alias("longitudes"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east"),
        F.min_by("longitude", "latitude").alias("south_at"), F.max_by("longitude", "latitude").alias("north_at"),
        F.min_by("latitude", "longitude").alias("west_at"), F.max_by("latitude", "longitude").alias("east_at"))


def _merged(clusters: DataFrame, joined: DataFrame) -> DataFrame:
    """``clusters`` (cell, cluster) after some became parts of a whole."""
    return clusters.join(joined, "cluster", "left").select("cell", F.coalesce("whole", "cluster").alias("cluster"))


HERE, THERE = ["x1", "y1", "z1"], ["x2", "y2", "z2"]


def _points(lat: str, lon: str, names: list[str]) -> list[Column]:
    return [c.alias(name) for c, name in zip(earth_point(F.col(lat), F.col(lon)), names)]


def _close(radius: float) -> Column:
    """Whether (latitude, longitude) and (lat, lon) are at most ``radius`` kilometres apart.

    The straight line between their points ``HERE`` and ``THERE`` settles all pairs but
    those at the very end of the radius."""
    line = sum((F.col(i) - F.col(j)) * (F.col(i) - F.col(j)) for i, j in zip(HERE, THERE))
    longest = 2 * EARTH_RADIUS_KM * math.sin(min(radius / (2 * EARTH_RADIUS_KM), math.pi / 2))
    exact = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius
    return F.when(line > (longest * (1 + 1e-6) + 1e-6) ** 2, False).when(line < max(longest * (1 - 1e-6) - 1e-6, 0) ** 2, True).otherwise(exact)


def _reaching(rows: DataFrame, reach: float, side: float) -> DataFrame:
    """``rows`` once for each cell up to ``reach`` kilometres away, numbered in ``near``.
    Far cells that share a number do no harm where distances are compared."""
    cells = cells_within(F.col("latitude"), F.col("longitude"), reach, side)
    return rows.select("*", F.explode(cells).alias("near")).withColumn("near", cell_number(F.col("near")))


def _near(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Pairs of a row of ``left`` (latitude, longitude, ...) and one of ``right`` (lat,
    lon, ...) at most ``radius`` kilometres apart, each pair once."""
    side = max(2 * radius, 1e-5)
    a = _reaching(left, radius, side).select("*", *_points("latitude", "longitude", HERE))
    b = right.select("*", cell_number(cell_of(F.col("lat"), F.col("lon"), side)).alias("near"), *_points("lat", "lon", THERE))
    return a.join(b, "near").where(_close(radius)).drop("near", *HERE, *THERE)


def _beside_full_cells(places: DataFrame, full: DataFrame, radius: float) -> DataFrame:
    """The ``places`` (latitude, longitude) that have all positions of a full cell within
    ``radius``. No position of a cell is further away than a corner of its extent."""
    corners = [distance_km(F.col("lat"), F.col("lon"), F.col(lat), F.col(lon)) for lat in ("south", "north") for lon in ("west", "east")]
    # Extents across the date line or around a pole say nothing; the margin covers wide ones.
    whole = (F.col("east") - F.col("west") < 1) & (F.greatest(*corners) <= radius * 0.999)
    one = full.select(F.col("south").alias("latitude"), F.col("south_at").alias("longitude"), "south", "north", "west", "east")
    other = places.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return _near(one, other, radius).where(whole).select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).distinct()


def _dense_in_thin_cells(rows: DataFrame, cells: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """The dense violations of the cells that aren't full, each of which has few.

    The longer the log, the more of them lie beside a full cell, which settles them
    without a look at single positions."""
    thin = settled(rows.join(cells.where("not full"), "cell", "left_semi"))
    places = thin.select("latitude", "longitude").distinct()
    beside = settled(_beside_full_cells(places, cells.where("full"), radius))
    unsettled = settled(places.join(beside, ["latitude", "longitude"], "left_anti"))
    # Violations at the same position are counted together before they are compared.
    side = max(2 * radius, 1e-5)
    reached = _reaching(unsettled, radius, side).select("near").distinct()
    others = rows.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), cell_number(cell_of(F.col("latitude"), F.col("longitude"), side)).alias("near")).join(
        reached, "near", "left_semi").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("others"))
    enough = _near(unsettled, others, radius).groupBy("latitude", "longitude").agg(F.sum("others").alias("others")).where(F.col("others") > min_neighbours)
    dense = beside.unionByName(enough.select("latitude", "longitude"))
    return thin.join(dense, ["latitude", "longitude"], "left_semi").select(*rows.columns)


def _clusters_of_centres(centre: DataFrame, radius: float) -> DataFrame:
    """(cell, cluster): cells are linked if the one position given for each is near another's."""
    other = centre.select(F.col("cell").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    links = settled(_near(centre, other, radius).where("cell < other").select(F.col("cell").alias("a"), F.col("other").alias("b")))
    # A cell without links is a cluster by itself.
    return centre.select("cell").join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce("component", "cell").alias("cluster"))


def _border_cells(cells: DataFrame, radius: float, cell_side: float) -> DataFrame:
    """(cell, cluster) of the cells that may hold positions near another cluster's."""
    reached = settled(_reaching(cells, radius + cell_side, max(2 * radius, 1e-5)).select("cell", "cluster", "near"))
    mixed = reached.groupBy("near").agg(F.min("cluster").alias("a"), F.max("cluster").alias("b")).where("a <> b")
    return reached.join(mixed, "near", "left_semi").select("cell", "cluster").distinct()


def _touching_clusters(places: DataFrame, radius: float) -> DataFrame:
    """(cluster, whole) for clusters with positions near another's. All positions but those
    of the largest cluster in each neighbourhood are compared with the rest of it."""
    reached = settled(_reaching(places, radius, max(2 * radius, 1e-5)))
    per_cluster = reached.groupBy("near", "cluster").agg(F.count(F.lit(1)).alias("m"))
    mixed = per_cluster.groupBy("near").agg(F.max_by("cluster", F.struct("m", "cluster")).alias("largest"), F.count(F.lit(1)).alias("clusters")).where(
        "clusters > 1").drop("clusters")
    near = settled(reached.join(mixed, "near"))
    small = near.where("cluster <> largest").select("near", F.col("cluster").alias("a"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    others = near.select("*", *_points("latitude", "longitude", HERE))
    touching = small.select("*", *_points("lat", "lon", THERE)).join(others, "near").where((F.col("a") != F.col("cluster")) & _close(radius)).select("a", F.col("cluster").alias("b")).distinct()
    return connected_components(touching).select(F.col("node").alias("cluster"), F.col("component").alias("whole"))
