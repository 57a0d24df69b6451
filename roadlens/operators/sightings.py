"""Vehicles read by roadside plate cameras: routes, misread and cloned plates, and the
vehicles behind violations.

A few plates may make up much of a table, so nothing here gathers all sightings of a
plate in one task: work is dealt out by plate and day, by plate and time slot, or by
place and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import cell_of, cells_within, distance_km, normalize_plate, wall_clock_micros
from roadlens.functions.geo import EARTH_RADIUS_KM, earth_point
from roadlens.sources.workspace import settled


def read_plates_once(sightings: DataFrame) -> DataFrame:
    """Sightings with a normalised ``plate``, each row once; those without a plate go."""
    return sightings.dropDuplicates().withColumn("plate", normalize_plate("plate_text")).where("plate <> ''")


def placed_in_time(sightings: DataFrame) -> DataFrame:
    """Sightings whose time and position are known."""
    return sightings.where("seen_at is not null and not isnan(latitude) and not isnan(longitude) and latitude is not null and longitude is not null")


def plate_journeys(sightings: DataFrame) -> DataFrame:
    """Each plate's way from camera to camera, with the seconds between.

    Neighbours are found within each day of a plate. The first sighting of a day is
    then joined with the last one of the plate's day before, which is a table of one
    row per plate and day."""
    seen = (read_plates_once(sightings).where("seen_at is not null")
            .select("plate", F.to_date("seen_at").alias("day"), F.struct("seen_at", "camera_id").alias("here")))
    days = Window.partitionBy("plate", "day")
    ordered = settled(seen.withColumn("before", F.lag("here").over(days.orderBy("here"))))
    last = ordered.groupBy("plate", "day").agg(F.max("here").alias("last"))
    earlier = last.select("plate", "day", F.lag("last").over(Window.partitionBy("plate").orderBy("day")).alias("before"))
    firsts = ordered.where("before is null").drop("before").join(earlier, ["plate", "day"])
    return (
        ordered.where("before is not null").unionByName(firsts.where("before is not null"))
        .where("before.camera_id <> here.camera_id")
        .select("plate", F.col("before.camera_id").alias("from_camera"), F.col("before.seen_at").alias("left_at"),
                F.col("here.camera_id").alias("to_camera"), F.col("here.seen_at").alias("arrived_at"),
                ((wall_clock_micros("here.seen_at") - wall_clock_micros("before.seen_at")) / 1e6).alias("travel_seconds"))
    )


def plate_matches(sightings: DataFrame) -> DataFrame:
    """Pairs of plates that are one character apart and were read by different cameras.

    Every plate is indexed by what is left without one of its characters. Plates that
    differ in one character leave the same at the same place; a plate that lacks one
    is itself what the longer one leaves. As plates consist of 36 characters, no entry
    has more than 36 plates, however common they are."""
    plates = settled(read_plates_once(sightings).groupBy("plate").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
        F.min("camera_id").alias("one_camera"), F.max("camera_id").alias("other_camera")))
    without = F.transform(F.sequence(F.lit(1), F.length("plate")), lambda k: F.concat(F.substr("plate", F.lit(1), k - 1), F.substr("plate", k + 1)))
    index = plates.select("plate", F.posexplode(without).alias("place", "rest"))
    other = index.select(F.col("plate").alias("other"), "place", "rest")
    replaced = index.join(other, ["place", "rest"]).where("plate < other").select("plate", "other")
    shorter = index.select("plate", F.col("rest").alias("other")).distinct().join(plates.select(F.col("plate").alias("other")), "other")
    pairs = replaced.union(shorter.select("plate", "other")).select(F.least("plate", "other").alias("plate_a"), F.greatest("plate", "other").alias("plate_b"))
    a, b = (plates.select([F.col(c).alias(f"{c}_{side}") for c in plates.columns]) for side in "ab")
    return (
        pairs.join(a, "plate_a").join(b, "plate_b")
        .where(F.least("one_camera_a", "one_camera_b") < F.greatest("other_camera_a", "other_camera_b"))
        .select("plate_a", "plate_b", "sightings_a", "sightings_b", F.least("first_seen_a", "first_seen_b").alias("first_seen"),
                F.greatest("last_seen_a", "last_seen_b").alias("last_seen"))
    )


def _longest_distance_km(placed: DataFrame) -> float:
    """An upper bound of the distance between any two sightings."""
    point = placed.select(*[c.alias(name) for name, c in zip("xyz", earth_point(F.col("latitude"), F.col("longitude")))])
    low_high = point.agg(*[f(name) for name in "xyz" for f in (F.min, F.max)]).first()
    if low_high[0] is None:
        return 0.0
    chord = sum((high - low) ** 2 for low, high in zip(low_high[::2], low_high[1::2])) ** 0.5
    return min(chord * 3.1416 / 2, EARTH_RADIUS_KM * 3.1416)


def cloned_plates(sightings: DataFrame, max_kmh: float = 250, slack_km: float = 1) -> DataFrame:
    """Plates seen at two places too far apart to drive between in the time.

    No two sightings conflict that lie further apart in time than it takes to drive the
    longest distance in the table. So each is compared with those of its plate in its
    own time slot of that length and in the one before; common plates make many slots,
    and adaptive execution splits a slot that is still too large."""
    placed = settled(placed_in_time(read_plates_once(sightings)).select(
        "plate", "sighting_id", "seen_at", "latitude", "longitude", (wall_clock_micros("seen_at") / 1e6).alias("second")))
    horizon = max(60.0, 3600 * (_longest_distance_km(placed) - slack_km) / max_kmh) if max_kmh > 0 else 1e12
    slot = F.floor(F.col("second") / horizon)
    late = placed.select("plate", *[F.col(c).alias(f"{c}_b") for c in placed.columns[1:]], F.explode(F.array(slot, slot - 1)).alias("slot"), slot.alias("own"))
    hours = F.abs(F.col("second_b") - F.col("second")) / 3600
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("latitude_b"), F.col("longitude_b"))
    return (
        placed.withColumn("slot", slot).join(late, ["plate", "slot"])
        .where((F.col("own") > F.col("slot")) | (F.col("sighting_id") < F.col("sighting_id_b")))
        .where(apart > F.lit(float(slack_km)) + hours * float(max_kmh))
        .groupBy("plate")
        .agg(F.count(F.lit(1)).alias("conflicts"), F.min(F.least("seen_at", "seen_at_b")).alias("first_seen"),
             F.max(F.greatest("seen_at", "seen_at_b")).alias("last_seen"))
    )


def violation_vehicles(clean: DataFrame, sightings: DataFrame, max_seconds: float = 5, max_metres: float = 50) -> DataFrame:
    """Each clean violation with the vehicle seen nearest in time among those close by,
    and how many different plates were.

    A violation lies in one cell of place and time; sightings are copied to each cell
    that they may reach. Cells are much larger than the reach, so most reach one to
    three. There they meet only the times and positions of violations, each once; what
    is found is then joined with the violations themselves."""
    reach, side = max_metres / 1000, max(8 * max_metres, 1) / 1000
    slot = max(8 * max_seconds, 1.0)
    second = wall_clock_micros("seen_at") / 1e6
    seen = placed_in_time(read_plates_once(sightings)).select(
        "sighting_id", "camera_id", "plate", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), second.alias("second"))
    seen = seen.withColumn("slot", F.explode(F.sequence(F.floor((F.col("second") - max_seconds) / slot), F.floor((F.col("second") + max_seconds) / slot))))
    seen = seen.withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("lon"), reach, side)))
    # Cells that share a hash do no harm: time and distance decide.
    seen = seen.withColumn("near", F.xxhash64("slot", "cell")).drop("slot", "cell")
    spot = ["event_time", "latitude", "longitude"]
    at = wall_clock_micros("event_time") / 1e6
    spots = clean.select(*spot).distinct().withColumn("near", F.xxhash64(F.floor(at / slot), cell_of(F.col("latitude"), F.col("longitude"), side)))
    apart = F.abs(at - F.col("second"))
    fits = (apart <= max_seconds) & (distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= reach)
    found = spots.join(seen, "near").where(fits).groupBy(*spot).agg(
        F.min_by(F.struct("sighting_id", "camera_id", "plate"), F.struct(apart, F.col("sighting_id"))).alias("nearest"),
        F.size(F.collect_set("plate")).cast("bigint").alias("candidates"))
    return clean.select("violation_id", "violation_type", "fine_amount", *spot).join(found, spot, "left").select(
        "violation_id", "event_time", "violation_type", "fine_amount", "nearest.sighting_id", "nearest.camera_id", "nearest.plate",
        F.coalesce("candidates", F.lit(0)).alias("candidates"))
