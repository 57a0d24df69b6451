"""Violation clusters against a comparison of all pairs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.functions import cells_within
from roadlens.functions.geo import cell_number
from roadlens.operators.clusters import _beside_full_cells, _border_cells, violation_clusters


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p[:2]] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def by_all_pairs(rows, radius, least):
    near = [[j for j, b in enumerate(rows) if metres(a, b) <= radius] for a in rows]
    dense = [k for k, own in enumerate(near) if len(own) > least]
    cluster = {k: k for k in dense}
    for k in dense:
        todo = [k] if cluster[k] == k else []
        while todo:
            for j in near[todo.pop()]:
                if cluster.get(j, k) > k:
                    cluster[j] = k
                    todo.append(j)
    out = []
    for c in set(cluster.values()):
        own = [rows[k] for k in dense if cluster[k] == c]
        names = Counter(name for _, _, name in own if name is not None)
        area = min(names, key=lambda name: (-names[name], name)) if names else None
        lat, lon = [p[0] for p in own], [p[1] for p in own]
        out.append((len(own), round(sum(lat) / len(own), 9), round(sum(lon) / len(own), 9), min(lat), max(lat), min(lon), max(lon), area))
    return sorted(out, key=str)


def clustered(spark, rows, radius, least):
    found = violation_clusters(spark.createDataFrame(rows, "latitude double, longitude double, location_name string"), radius, least)
    return sorted(((r[0], round(r[1], 9), round(r[2], 9), *r[3:]) for r in found.collect()), key=str)


@pytest.mark.parametrize("seed, least", [(1, 10), (2, 3), (3, 25)])
def test_clusters_equal_all_pairs(spark, seed, least):
    rng = random.Random(seed)
    rows = [(52 + rng.gauss(0, 0.002), 5 + rng.gauss(0, 0.003), rng.choice(["a", "b", None])) for _ in range(500)]
    rows += [(52.01 + k * 4e-5, 5 + math.sin(k / 20) / 500, "road") for k in range(300)]  # a winding road
    rows += [(52.02, 5.0, None)] * 40 + [(52.02 + 4.4e-4, 5.0, "b")] * 12 + [(52.02 + 9.5e-4, 5.0, "a")] * 12 + [(10.0, 179.9999, "x")] * 6 + [(10.0, -179.9999, "y")] * 6
    assert clustered(spark, rows, 50, least) == by_all_pairs(rows, 50, least)


def test_clusters_at_the_date_line_and_a_pole_equal_all_pairs(spark):
    """Crowded enough for cells that are dense as a whole, with thin ones around them."""
    rng = random.Random(5)
    rows = [(10 + rng.gauss(0, 3e-4), (360 + rng.gauss(0, 3e-4)) % 360 - 180, "line") for _ in range(300)]
    rows += [(90 - abs(rng.gauss(0, 3e-4)), rng.uniform(-180, 180), "pole") for _ in range(300)]
    assert clustered(spark, rows, 50, 6) == by_all_pairs(rows, 50, 6)


def test_places_beside_a_full_cell_have_all_of_it_near(spark):
    """(south, north, west, east) of cells, with the longitude of the southern end."""
    full = [(52.0, 52.0001, 5.0, 5.0001, 5.0), (0.0, 0.0, -180.0, 180.0, 180.0), (-30.0, -29.9996, 7.0, 7.0, 7.0)]
    places = [(52.0003, 5.0), (52.0004, 5.0), (52.0, 5.1), (0.0, 180.0), (-29.9998, 7.0), (-30.0001, 7.0)]
    found = _beside_full_cells(spark.createDataFrame(places, "latitude double, longitude double"),
                               spark.createDataFrame(full, "south double, north double, west double, east double, south_at double"), 0.05)
    assert {tuple(r) for r in found.collect()} == {(52.0003, 5.0), (52.0004, 5.0), (-29.9998, 7.0)}


def test_clusters_of_a_few_metres_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(lat + rng.gauss(0, 3e-5), 5 + rng.gauss(0, 3e-5), "a") for lat in (52.0, 52.001, -33.0) for _ in range(40)]
    assert clustered(spark, rows, 4, 5) == by_all_pairs(rows, 4, 5)


def test_a_cell_and_those_around_it_have_different_numbers(spark):
    ends = spark.createDataFrame([(k * 90.0, j * 90.0) for k in (-1, 0, 1) for j in (-1, 0, 1, 2)], "lat double, lon double")
    for side in (0.1, 1e-5):
        cells = ends.select("lat", "lon", F.posexplode(cells_within(F.col("lat"), F.col("lon"), 2 * side, side)).alias("k", "cell"))
        assert cells.groupBy("lat", "lon").agg(F.count_distinct(cell_number(F.col("cell"))).alias("n"), F.count("k").alias("m")).where("n <> m or n < 27").isEmpty()


def test_no_rows_give_no_clusters(spark):
    assert clustered(spark, [(1.0, 2.0, "a")], 50, 1) == []
    assert violation_clusters(spark.createDataFrame([], "latitude double, longitude double, location_name string")).count() == 0


def test_only_cells_near_another_cluster_give_all_positions(spark):
    cells = [(f"{k}", "a", 52 + k * 3e-4, 5.0) for k in range(30)] + [("b", "b", 52 + 30 * 3e-4, 5.0)]
    border = _border_cells(spark.createDataFrame(cells, "cell string, cluster string, latitude double, longitude double"), 0.05, 0.028)
    found = {r.cell for r in border.collect()}
    assert {"29", "b"} <= found and len(found) < 12
