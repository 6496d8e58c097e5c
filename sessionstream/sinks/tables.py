"""The job's output tables: routed session tables, the error table and the revision log.

Session tables are read through one view, ``<prefix>``, and a view ``<prefix>_<shard>`` per
shard. The rows lie in the Parquet table ``<prefix>_files``: one folder per version, shard and
ingestion day. Rows are range-partitioned and sorted by ``session_id`` inside each folder, so each
file covers a narrow id range and Parquet statistics skip row groups on key lookups.

Folders are written once and never changed. A write puts the shard and day partitions that it
alters into folders of a new version, beside the old ones, and lists all folders that are now
current in ``<prefix>_commits``. Replacing the small view ``<prefix>_live``, which names the list in
force, then switches readers from all old folders to all new ones in one step. A write that breaks
off before that leaves the tables as they were. The next write drops what it left, and the folders
that were replaced before the last write; those of the last one stay for readers that still use them.

A row keeps the day partition of its first insert. Every batch of revisions is first written to a
revision log under its batch id, from which the tables can be rebuilt.

The error table is append-only: each load (a batch run, or one micro-batch of
a stream) owns a partition named by its load id and replaces only that
partition, so a retried load cannot duplicate rows and old rows are never
rewritten.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sessionstream.config import checkpointed, names_in, place
from sessionstream.functions.routing import DEFAULT_TABLE_PREFIX, shard_of
from sessionstream.functions.time import utc_date
from sessionstream.operators.upsert import latest_by_version, revised_rows
from sessionstream.schemas import (
    PARSE_ERROR_COLUMNS,
    SESSION_CHANGE_SCHEMA,
    SESSION_COLUMNS,
    SESSION_TABLE_COLUMNS,
)

SESSION_TABLE_COMMENT = "Ride sessions: one current row per session_id, versioned by count_events"
ERROR_TABLE_COMMENT = "Messages rejected by the ride schema check, with a stable error code"
RETENTION_DAYS = 365

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def insert_into(rows: DataFrame, table: str, replace: str) -> None:
    """Insert ``rows`` into a partitioned catalog table.

    ``replace="partitions"`` overwrites only the partitions present in
    ``rows`` (dynamic partition overwrite); ``replace="all"`` overwrites the
    whole table. ``insertInto`` takes the overwrite mode from the session, so it
    is set on the writing frame's session for the duration of the write.
    """
    session = rows.sparkSession
    previous = session.conf.get(OVERWRITE_MODE)
    session.conf.set(OVERWRITE_MODE, "dynamic" if replace == "partitions" else "static")
    try:
        rows.write.mode("overwrite").insertInto(table)
    finally:
        session.conf.set(OVERWRITE_MODE, previous)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database (dataset) the tables live in, if missing."""
    where = f" LOCATION {_sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}{where}")


class Folder(NamedTuple):
    """One folder of session rows: the write that made it, its shard and its ingestion day."""

    version: str
    shard: str
    ingest_date: dt.date

    def spec(self) -> str:
        return (
            f"PARTITION (version = {_sql_string(self.version)}, shard = {_sql_string(self.shard)}, "
            f"ingest_date = DATE'{self.ingest_date.isoformat()}')"
        )


class SessionTables:
    """Routed, day-partitioned, key-clustered session tables in one database. They take one writer at a time."""

    def __init__(self, spark: SparkSession, database: str, prefix: str = DEFAULT_TABLE_PREFIX):
        self.spark = spark
        self.database = _check_name(database)
        self.prefix = _check_name(prefix)
        self.name = f"{self.database}.{self.prefix}"
        self.files, self.commits, self.live = (f"{self.name}_{part}" for part in ("files", "commits", "live"))

    def create_if_needed(self, comment: str = SESSION_TABLE_COMMENT) -> SessionTables:
        """Create the tables from the record schema, with a description, if they are missing."""
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.files} (
                session_id STRING, begin_timestamp TIMESTAMP, end_timestamp TIMESTAMP,
                count_events INT, begin_status STRING, end_status STRING, window_id STRING,
                trigger_info STRING, version STRING, shard STRING, ingest_date DATE)
            USING parquet PARTITIONED BY (version, shard, ingest_date) COMMENT {_sql_string(comment)}"""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.commits} (
                version STRING, shard STRING, ingest_date DATE, commit_id STRING)
            USING parquet PARTITIONED BY (commit_id)"""
        )
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.live} AS SELECT * FROM {self.commits} WHERE commit_id = ''")
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.name} COMMENT {_sql_string(comment)} AS
            SELECT {", ".join(SESSION_TABLE_COLUMNS)} FROM {self.files}
            LEFT SEMI JOIN {self.live} USING (version, shard, ingest_date)"""
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def shard_view(self, shard: str) -> str:
        """Create (or refresh) the per-shard table view and return its name."""
        view = f"{self.database}.{_check_name(f'{self.prefix}_{shard}')}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.name} WHERE shard = {_sql_string(shard)}"
        )
        return view

    def refresh_shard_views(self) -> list[str]:
        """One view per shard present, named ``<prefix>_<shard>``."""
        return [self.shard_view(s) for s in sorted({f.shard for f in self.live_folders()})]

    def live_folders(self) -> set[Folder]:
        """The folders that make up the tables now (one small row per shard and day)."""
        return {Folder(*row) for row in self.spark.table(self.live).select(*Folder._fields).collect()}

    def _folders(self, version: str | None = None) -> set[Folder]:
        """All folders there are, current or not, or those of one version."""
        of = f" PARTITION (version = {_sql_string(version)})" if version else ""
        found = set()
        for row in self.spark.sql(f"SHOW PARTITIONS {self.files}{of}").collect():
            spec = dict(part.split("=", 1) for part in row[0].split("/"))
            found.add(Folder(spec["version"], _unescape(spec["shard"]), dt.date.fromisoformat(spec["ingest_date"])))
        return found

    def _write(self, rows: DataFrame) -> set[Folder]:
        """Write ``rows`` into folders of a new version, which nobody reads yet."""
        # An explicit range count keeps every core writing: many small (shard,
        # day) folders cost per file, and adaptive coalescing would otherwise
        # hand a small frame's thousands of folders to a single task.
        sc = self.spark.sparkContext
        ranges = max(sc.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        version = uuid.uuid4().hex
        clustered = (
            rows.select(*SESSION_COLUMNS, F.lit(version).alias("version"), "shard", "ingest_date")
            .repartitionByRange(ranges, "shard", "ingest_date", "session_id")
            .sortWithinPartitions("shard", "ingest_date", "session_id")
        )
        clustered.write.insertInto(self.files)
        return self._folders(version)

    def _switch(self, folders: set[Folder]) -> None:
        """Make ``folders`` the contents of the tables, for all readers at once."""
        commit_id = uuid.uuid4().hex
        listed = self.spark.createDataFrame(sorted(folders), "version string, shard string, ingest_date date")
        listed.coalesce(1).withColumn("commit_id", F.lit(commit_id)).write.insertInto(self.commits)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.live} AS SELECT * FROM {self.commits} WHERE commit_id = {_sql_string(commit_id)}"
        )

    def _drop(self, folders: set[Folder]) -> None:
        if folders:
            self.spark.sql(f"ALTER TABLE {self.files} DROP IF EXISTS {', '.join(f.spec() for f in sorted(folders))}")

    def _replace(self, rows: DataFrame, replaced: set[tuple[str, dt.date]] | None) -> None:
        """Put ``rows`` in place of the given shard and day partitions, or of all (None)."""
        before = self.live_folders()
        written = self._write(rows)
        gone = {f[1:] for f in written} | (replaced if replaced is not None else {f[1:] for f in before})
        after = written | {f for f in before if f[1:] not in gone}
        self._switch(after)
        self._drop(self._folders() - before - after)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite exactly the shard and day partitions present in ``rows``."""
        self._replace(rows, set())

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``; no row of the old contents survives."""
        self._replace(rows, None)

    def expire(self, as_of: dt.date, retention_days: int = RETENTION_DAYS) -> list[Folder]:
        """Drop whole day partitions older than the retention in every shard.

        A partition stays when its day is later than ``as_of - retention_days``.
        Only partition values are listed on the driver; Spark deletes the files
        of the dropped partitions of this managed table.
        """
        cutoff = as_of - dt.timedelta(days=retention_days)
        live = self.live_folders()
        expired = {f for f in live if f.ingest_date <= cutoff}
        if expired:
            self._switch(live - expired)
        self._drop({f for f in self._folders() if f.ingest_date <= cutoff})
        return sorted(expired)

    def upsert(self, changes: DataFrame, all_shards: bool = False) -> DataFrame:
        """Apply a batch of revisions: insert new ids, replace rows only by a higher version.

        ``changes`` has the revision columns (``change_seq``, the eight session
        columns, ``arrival_time``). Returns the rows that changed, with the row stored before as
        ``previous`` (see ``revised_rows``). Only partitions with such rows are written anew; a
        batch of stale or replayed revisions writes nothing. Partition values (at most
        shards x days) are the only thing listed on the driver; they become partition filters,
        so the rewrite reads only those folders. ``all_shards`` also finds stored rows that lie in
        a shard that is not theirs (see ``repairs``).
        """
        current = self.read()
        ids = changes.select("session_id", shard_of("session_id").alias("shard")).distinct()
        shards = [r.shard for r in ids.select("shard").distinct().collect()]
        searched = current if all_shards else current.where(F.col("shard").isin(shards))
        stored = searched.join(ids, "session_id", "left_semi")
        revised = revised_rows(stored, changes)
        if not shards:
            return revised.drop("_places")
        revised = checkpointed(revised)
        places = F.array_union("_places", F.array(F.struct("shard", "ingest_date")))
        touched = {tuple(r) for r in revised.select(F.inline(places)).distinct().collect()}
        if touched:
            partitions = self.spark.createDataFrame(sorted(touched), "shard string, ingest_date date")
            in_touched = F.col("shard").isin(sorted({s for s, _ in touched})) & F.col("ingest_date").isin(
                sorted({d for _, d in touched})
            )
            kept = (
                current.where(in_touched)
                .join(F.broadcast(partitions), ["shard", "ingest_date"], "left_semi")
                .join(revised, "session_id", "left_anti")
            )
            columns = SESSION_TABLE_COLUMNS
            self._replace(kept.select(*columns).unionByName(revised.select(*columns)), touched)
        return revised.drop("_places")


def _unescape(text: str) -> str:
    """Undo the path escaping of partition values (``%XX``)."""
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), text)


MERGED = "merged-"


class ErrorTable:
    """The append-only parse error table; each load owns one partition until ``compact`` merges it with others.

    ``<name>_merged`` records which loads each merged partition holds. ``read`` goes by that record, so
    a compaction that breaks off neither repeats nor hides rows.
    """

    def __init__(self, spark: SparkSession, database: str, name: str = "parse_errors"):
        self.spark = spark
        self.name = f"{_check_name(database)}.{_check_name(name)}"
        self.merged = f"{self.name}_merged"

    def create_if_needed(self, comment: str = ERROR_TABLE_COMMENT) -> ErrorTable:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.merged} (load_id STRING, merged_into STRING) USING parquet")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} (
                input_data STRING, error_message STRING, timestamp TIMESTAMP, load_id STRING)
            USING parquet PARTITIONED BY (load_id) COMMENT {_sql_string(comment)}"""
        )
        return self

    def append(self, errors: DataFrame, load_id: str | None = None) -> str:
        """Append error records as the load ``load_id``; re-running the same load replaces only itself.

        A load that is merged already stays as it is.
        """
        if load_id and not self.spark.table(self.merged).where(F.col("load_id") == load_id).isEmpty():
            return load_id
        load_id = load_id or f"load-{uuid.uuid4().hex}"
        rows = errors.select(*PARSE_ERROR_COLUMNS).withColumn("load_id", F.lit(load_id))
        insert_into(rows, self.name, "partitions")
        return load_id

    def _loads(self) -> DataFrame:
        """Rows of loads that are not merged."""
        loads = self.spark.table(self.name).where(~F.col("load_id").startswith(MERGED))
        return loads.join(self.spark.table(self.merged), "load_id", "left_anti")

    def read(self) -> DataFrame:
        recorded = self.spark.table(self.merged).select(F.col("merged_into").alias("load_id"))
        merged = self.spark.table(self.name).where(F.col("load_id").startswith(MERGED))
        return self._loads().unionByName(merged.join(recorded, "load_id", "left_semi")).select(*PARSE_ERROR_COLUMNS)

    def compact(self) -> int:
        """Merge all loads that came since the last call into few files; returns how many there were.

        Every row stays, repeated ones too. The merged rows count, and the single loads no longer do,
        once the record is written, in one step. Then Spark drops the loads' partitions.
        """
        loads = [r.load_id for r in self._loads().select("load_id").distinct().collect()]
        if loads:
            merged_into = f"{MERGED}{uuid.uuid4().hex}"
            rows = self._loads().select(*PARSE_ERROR_COLUMNS).hint("rebalance")
            insert_into(rows.withColumn("load_id", F.lit(merged_into)), self.name, "partitions")
            record = self.spark.createDataFrame([(load, merged_into) for load in loads], "load_id string, merged_into string")
            record.coalesce(1).write.insertInto(self.merged)
            dropped = ", ".join(f"PARTITION (load_id = {_sql_string(load)})" for load in loads)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {dropped}")
        return len(loads)


class RevisionLog:
    """Every batch of session revisions, kept under its batch id. Batches come in ascending order.

    ``compact`` merges the batches since the last call into ``_merged/through-<last batch>``, which says by its
    name what it holds. Streams that follow the log don't see merged files, so they read no row twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, revisions: DataFrame, batch_id: int) -> None:
        """Write one batch. A retry leaves the finished batch as it is, since readers may have planned its files."""
        if batch_id <= self._through():
            return
        cols = [f.name for f in SESSION_CHANGE_SCHEMA.fields]
        place(revisions.select(*cols), self.path, f"batch_id={int(batch_id)}")

    def _through(self) -> int:
        """The last batch that is merged, -1 if none is."""
        merged = (name.removeprefix("through-") for name in names_in(self.spark, f"{self.path}/_merged"))
        return max((int(last) for last in merged if last.isdigit()), default=-1)

    def _batches(self) -> DataFrame:
        """Rows of batches that are not merged, with their ``batch_id``."""
        columns = StructType([*SESSION_CHANGE_SCHEMA.fields, StructField("batch_id", LongType())])
        return self.spark.read.schema(columns).parquet(self.path).where(F.col("batch_id") > self._through())

    def read(self) -> DataFrame:
        rows = self._batches().drop("batch_id")
        if self._through() < 0:
            return rows
        merged = self.spark.read.schema(SESSION_CHANGE_SCHEMA).option("recursiveFileLookup", "true")
        return merged.parquet(f"{self.path}/_merged").unionByName(rows)

    def compact(self) -> int:
        """Merge all batches since the last call into few files, sorted by ride; returns the last merged batch.

        Every row stays, replays too. ``read`` no longer opens the merged batches' own folders
        (``batch_id=<n>`` up to the returned one); remove them when no stream has them still to read.
        """
        last = self._batches().agg(F.max("batch_id")).first()[0]
        if last is None:
            return self._through()
        rows = self._batches().where(F.col("batch_id") <= last).drop("batch_id")
        place(rows.hint("rebalance", "session_id").sortWithinPartitions("session_id"), f"{self.path}/_merged", f"through-{last}")
        return last

    def rebuild(self, tables: SessionTables) -> None:
        """Overwrite every shard and day partition from the log alone.

        The kept row of each id is its highest version; its day is the UTC date
        of the id's earliest arrival. Running it again gives the same tables.
        """
        log = self.read()
        best = latest_by_version(log)
        first_arrival = log.groupBy("session_id").agg(F.min("arrival_time").alias("_first_arrival"))
        rows = best.join(first_arrival, "session_id").select(
            *[c for c in SESSION_TABLE_COLUMNS if c not in ("shard", "ingest_date")],
            shard_of("session_id").alias("shard"),
            utc_date("_first_arrival").alias("ingest_date"),
        )
        tables.replace_all(rows)
