"""Versioned upserts of session revisions.

``session_id`` is the whole key and ``count_events`` the version: a stale or
replayed revision can never replace a row with more events. Ties are broken by
values only (end time, timing rank EARLY < ON_TIME < LATE, window id in binary
order, ...), never by arrival order, so replaying or reordering revisions
changes nothing.

Every reduction is a ``max`` over an ordered struct, a built-in aggregate that
combines map-side: a hot session id is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.functions.routing import change_version, shard_of, shard_table_name, trigger_rank
from sessionstream.functions.time import utc_date
from sessionstream.schemas import SESSION_COLUMNS, SESSION_TABLE_COLUMNS

FROM_STORE = 0
FROM_CHANGES = 1


def version_key(*tail: Column) -> list[Column]:
    """Ordered fields that decide which revision of a session wins (larger wins)."""
    return [
        F.col("count_events").cast("int").alias("v_count"),
        F.col("end_timestamp").alias("v_end"),
        trigger_rank("trigger_info").alias("v_rank"),
        F.col("window_id").alias("v_window"),
        *tail,
    ]


def latest_by_version(changes: DataFrame, key: str = "session_id") -> DataFrame:
    """One row per session id: the revision highest in (count, end, rank, window id, change_seq)."""
    payload = [c for c in changes.columns if c != key]
    best = changes.groupBy(key).agg(
        F.max(
            F.struct(
                *version_key(F.col("change_seq").alias("v_seq")),
                F.struct(*[F.col(c) for c in payload]).alias("row"),
            )
        ).alias("_best")
    )
    return best.select(key, "_best.row.*")


def change_records(changes: DataFrame) -> DataFrame:
    """Tag each revision as an upsert whose version is its count in lower-case hex."""
    return changes.select(
        "change_seq",
        "session_id",
        F.lit("UPSERT").alias("mutation_type"),
        change_version("count_events").alias("version"),
    )


def route_by_key(changes: DataFrame, prefix: str = "sessions") -> DataFrame:
    """The shard and table each revision is routed to."""
    shard = shard_of("session_id")
    return changes.select(
        "change_seq", "session_id", shard.alias("shard"), shard_table_name(shard, prefix).alias("table_name")
    )


def _merged(store: DataFrame, changes: DataFrame) -> DataFrame:
    """One current row per session id, with what was stored before.

    ``previous`` is the stored row (of several, the highest version), null for a new id;
    ``_copies`` counts the stored rows and ``_places`` lists their shards and days.
    """
    tagged_store = store.select(
        *SESSION_COLUMNS,
        F.lit(FROM_STORE).alias("_source"),
        F.lit(None).cast("bigint").alias("change_seq"),
        F.col("ingest_date").alias("_stored_date"),
        F.struct("shard", "ingest_date").alias("_place"),
        F.lit(None).cast("date").alias("_arrival_date"),
    )
    tagged_changes = changes.select(
        *SESSION_COLUMNS,
        F.lit(FROM_CHANGES).alias("_source"),
        F.col("change_seq").cast("bigint"),
        F.lit(None).cast("date").alias("_stored_date"),
        F.lit(None).cast("struct<shard: string, ingest_date: date>").alias("_place"),
        utc_date("arrival_time").alias("_arrival_date"),
    )
    both = tagged_store.unionByName(tagged_changes)
    ranked = both.groupBy("session_id").agg(
        F.max(
            F.struct(
                *version_key(
                    F.col("_source").alias("v_source"),
                    F.col("change_seq").alias("v_seq"),
                    F.col("end_status").alias("v_status"),
                ),
                F.struct(*[F.col(c) for c in SESSION_COLUMNS if c != "session_id"]).alias("row"),
            )
        ).alias("_best"),
        F.max(
            F.when(
                F.col("_source") == FROM_STORE,
                F.struct(*version_key(F.col("end_status").alias("v_status")), F.struct(*SESSION_COLUMNS).alias("row")),
            )
        ).alias("_before"),
        F.count_if(F.col("_source") == FROM_STORE).alias("_copies"),
        F.collect_set("_place").alias("_places"),
        F.min("_stored_date").alias("_stored_date"),
        F.min("_arrival_date").alias("_arrival_date"),
    )
    return ranked.select(
        "session_id",
        "_best.row.*",
        shard_of("session_id").alias("shard"),
        F.coalesce("_stored_date", "_arrival_date").alias("ingest_date"),
        F.col("_before.row").alias("previous"),
        "_copies",
        "_places",
    )


def merge_versions(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert revisions onto stored rows and return one current row per session id.

    The winner is highest in count, end time, timing rank and window id, then
    revisions over stored rows, then change_seq, then end status. A stored id
    keeps its earliest stored ``ingest_date``; a new id gets the UTC date of
    its earliest ``arrival_time``. Stored ids never disappear.

    ``store`` has the session table columns; ``changes`` the revision columns
    with ``change_seq`` and ``arrival_time``.
    """
    return _merged(store, changes).select(*SESSION_TABLE_COLUMNS)


def revised_rows(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``merge_versions`` that are new or differ from what is stored.

    ``previous`` holds the eight session columns as stored before, null for a new id. ``_places``
    are the shards and days that hold rows of the id now. Stale and replayed revisions give no row; an
    id that is stored more than once, or in the wrong shard, always does, which puts that right.
    """
    same = (F.col("_copies") == 1) & F.array_contains("_places", F.struct("shard", "ingest_date"))
    for name in SESSION_COLUMNS:
        same &= F.col(name).eqNullSafe(F.col("previous")[name])
    return _merged(store, changes).where(~same).select(*SESSION_TABLE_COLUMNS, "previous", "_places")


def corrected_rides(revised: DataFrame) -> DataFrame:
    """What an upsert changed for each ride: events and end status before and after.

    ``revised`` has the columns of ``revised_rows``. Rides of which only the timing label
    changed are left out. ``recovered_events`` counts a new ride's events in full.
    """
    compared = [name for name in SESSION_COLUMNS if name not in ("session_id", "trigger_info")]
    same = F.col("previous").isNotNull()
    for name in compared:
        same &= F.col(name).eqNullSafe(F.col("previous")[name])
    return revised.where(~same).select(
        "session_id",
        F.col("previous.count_events").alias("streamed_events"),
        F.col("count_events").alias("corrected_events"),
        (F.col("count_events") - F.coalesce("previous.count_events", F.lit(0))).alias("recovered_events"),
        F.col("previous.end_status").alias("streamed_end_status"),
        F.col("end_status").alias("corrected_end_status"),
    )


def merge_stored(store: DataFrame) -> DataFrame:
    """One row per stored session id: where ids repeat, the winner by version, on the earliest stored day."""
    none = store.limit(0).withColumns({"change_seq": F.lit(0), "arrival_time": F.lit(None).cast("timestamp")})
    return merge_versions(store, none)


def repairs(store: DataFrame) -> DataFrame:
    """The rows of ids that are stored more than once, or in a shard that is not theirs, as revisions.

    Upserting them into all shards leaves the highest version of each such id, in its own shard on its
    earliest stored day. They rank below all other revisions of the same version.
    """
    misplaced = F.bool_or(~F.col("shard").eqNullSafe(shard_of("session_id")))
    wrong = store.groupBy("session_id").agg(F.count(F.lit(1)).alias("_copies"), misplaced.alias("_misplaced"))
    return store.join(wrong.where((F.col("_copies") > 1) | F.col("_misplaced")), "session_id", "left_semi").select(
        F.lit(-1).cast("bigint").alias("change_seq"), *SESSION_COLUMNS, F.col("ingest_date").cast("timestamp").alias("arrival_time")
    )


def ingest_partitions(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Shard and ingestion day of each revised id: its earliest stored day, else its first arrival day."""
    ids = changes.groupBy("session_id").agg(F.min("arrival_time").alias("_first_arrival"))
    stored = store.groupBy("session_id").agg(F.min("ingest_date").alias("_stored_date"))
    return ids.join(stored, "session_id", "left").select(
        "session_id",
        shard_of("session_id").alias("shard"),
        F.coalesce("_stored_date", utc_date("_first_arrival")).alias("ingest_date"),
    )


def stale_changes(
    store: DataFrame, changes: DataFrame, seq_bucket_width: int = 1 << 16
) -> DataFrame:
    """Revisions that arrive after a higher version of their session is already known.

    ``best_before`` is the largest count among stored rows of the id and earlier
    revisions (smaller ``change_seq``) of the id. The running maximum is a
    two-level prefix scan: within ``(id, change_seq bucket)`` and then across
    buckets, so a hot id is split into buckets of bounded size.
    """
    deliveries = changes.select("change_seq", "session_id", F.col("count_events").cast("int")).dropDuplicates(
        ["change_seq"]
    )
    bucketed = deliveries.withColumn("_bucket", F.floor(F.col("change_seq") / F.lit(seq_bucket_width)))
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("change_seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn("_local_best", F.max("count_events").over(in_bucket))
    per_bucket = bucketed.groupBy("session_id", "_bucket").agg(F.max("count_events").alias("_bucket_best"))
    earlier_buckets = Window.partitionBy("session_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_prior_best", F.max("_bucket_best").over(earlier_buckets)).drop("_bucket_best")
    stored_best = store.groupBy("session_id").agg(F.max(F.col("count_events").cast("int")).alias("_stored_best"))
    joined = local.join(prefix, ["session_id", "_bucket"], "left").join(stored_best, "session_id", "left")
    best_before = F.greatest("_local_best", "_prior_best", "_stored_best")
    return joined.select(
        "change_seq",
        "session_id",
        "count_events",
        best_before.alias("best_before"),
        F.coalesce(F.col("count_events") < best_before, F.lit(False)).alias("stale"),
    )


def current_rows(store: DataFrame) -> DataFrame:
    """The current row of each stored session id when the key is repeated.

    Highest in count, end time, timing rank, window id, then end status.
    """
    best = store.groupBy("session_id").agg(
        F.max(
            F.struct(
                *version_key(F.col("end_status").alias("v_status")),
                F.struct(*[F.col(c) for c in store.columns if c != "session_id"]).alias("row"),
            )
        ).alias("_best")
    )
    return best.select("session_id", "_best.row.*")
