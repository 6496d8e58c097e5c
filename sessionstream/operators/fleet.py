"""Fleet reports: rides under way in each minute, how far trips went, and what the tables said when.

One ride may carry a third of all rows, so no step sorts all rows of a ride in one task: each works within
short spans of time first, and then on one row per span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.operators.sessions import DEFAULT_GAP_SECONDS, MICROS, assign_session_windows
from sessionstream.operators.upsert import version_key
from sessionstream.schemas import SESSION_COLUMNS

EARTH_RADIUS_KM = 6371
MINUTE = 60 * MICROS


def open_rides_by_minute(summaries: DataFrame) -> DataFrame:
    """Rides under way in each UTC minute, and the most at one instant of it.

    A ride is open from its session's ``window_start`` up to, but not including, its ``window_end``.
    Minutes without an open ride have no row. Starts and ends at the same instant are added up before
    they are sorted, so one minute never sorts more rows than it has instants.
    """
    start, end = F.unix_micros("window_start"), F.unix_micros("window_end")
    first, last = F.floor(start / MINUTE), F.floor((end - 1) / MINUTE)
    spans = summaries.select("ride_id", start.alias("_start"), end.alias("_end"), F.explode(F.sequence(first, last)).alias("_minute"))
    opens = F.struct(F.greatest("_start", F.col("_minute") * MINUTE).alias("at"), F.lit(1).alias("change"))
    closes = F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change"))
    changes = spans.select("_minute", F.inline(F.array(opens, closes))).groupBy("_minute", "at").agg(F.sum("change").alias("_change"))
    running = F.sum("_change").over(Window.partitionBy("_minute").orderBy("at"))
    peaks = changes.withColumn("_open", running).groupBy("_minute").agg(F.max("_open").alias("peak_rides"))
    rides = spans.groupBy("_minute").agg(F.count_distinct("ride_id").alias("open_rides"))
    return rides.join(peaks, "_minute").select(F.timestamp_micros(F.col("_minute") * MINUTE).alias("minute"), "open_rides", "peak_rides")


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two positions with ``latitude`` and ``longitude`` in degrees, on a sphere."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across, along = F.sin((lat_b - lat_a) / 2), F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    square = across * across + F.cos(lat_a) * F.cos(lat_b) * along * along
    # Rounding can lift the square of opposite points above 1; a missing position gives no distance.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(square > 1, 1.0).otherwise(square)))


def trip_distances(points: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Length, duration and average speed of each session, from its points in order of payload time.

    Points of equal time are ordered by ``point_idx`` and position. Positions are taken as they are. A
    session that takes no time has no speed.
    """
    trip, point = ["ride_id", "window_start"], F.struct("timestamp", "point_idx", "latitude", "longitude")
    placed = assign_session_windows(points, gap_seconds=gap_seconds).select(
        *trip, F.floor(F.unix_micros("timestamp") / MINUTE).alias("_minute"), point.alias("_point")
    )
    before = F.lag("_point").over(Window.partitionBy(*trip, "_minute").orderBy("_point"))
    minutes = (
        placed.withColumn("_step", great_circle_km(before, F.col("_point")))
        .groupBy(*trip, "_minute")
        .agg(F.sum("_step").alias("_within"), F.min("_point").alias("_first"), F.max("_point").alias("_last"))
    )
    left = F.lag("_last").over(Window.partitionBy(*trip).orderBy("_minute"))
    trips = (
        minutes.withColumn("_between", great_circle_km(left, F.col("_first")))
        .groupBy(*trip)
        .agg(
            F.sum(F.coalesce("_within", F.lit(0.0)) + F.coalesce("_between", F.lit(0.0))).alias("distance_km"),
            ((F.unix_micros(F.max("_last.timestamp")) - F.unix_micros(F.min("_first.timestamp"))) / MICROS).alias("duration_seconds"),
        )
    )
    hours = F.when(F.col("duration_seconds") > 0, F.col("duration_seconds") / 3600)
    return trips.withColumn("average_kmh", F.col("distance_km") / hours)


def session_history(changes: DataFrame) -> DataFrame:
    """Each revision that was once a ride's current row, with the span of time in which it was.

    A revision counts from its ``arrival_time`` if it ranks above all that arrived earlier or at the same time.
    Stale and replayed revisions have no row. The last row of a ride has no ``valid_to``.
    """
    rank = version_key(F.col("change_seq").alias("v_seq"))
    best = F.max(F.struct(F.struct(*rank).alias("version"), F.struct(*SESSION_COLUMNS).alias("row")))
    arrivals = (
        changes.groupBy("session_id", "arrival_time")
        .agg(best.alias("_best"))
        .select("session_id", "arrival_time", F.date_trunc("hour", "arrival_time").alias("_hour"), "_best.version", "_best.row")
    )

    def highest_before(order: str, *group: str) -> Column:
        return F.max("version").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    hours = arrivals.groupBy("session_id", "_hour").agg(F.max("version").alias("version"))
    hours = hours.select("session_id", "_hour", highest_before("_hour", "session_id").alias("_earlier"))
    ranked = arrivals.withColumn("_within", highest_before("arrival_time", "session_id", "_hour")).join(hours, ["session_id", "_hour"])
    current = ranked.where(
        (F.col("_within").isNull() | (F.col("version") > F.col("_within")))
        & (F.col("_earlier").isNull() | (F.col("version") > F.col("_earlier")))
    )
    following = F.lead("arrival_time").over(Window.partitionBy("session_id").orderBy("arrival_time"))
    return current.select("row.*", F.col("arrival_time").alias("valid_from"), following.alias("valid_to"))
