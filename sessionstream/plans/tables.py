"""Jobs over the session tables, the revision stream and the error table.

Jobs that write tables create a fresh database in a new folder under the
shared folder (``spark.checkpoint.dir``), write there, and return what they
wrote read back from the tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.config import work_folder
from sessionstream.functions.routing import destination_name as destination_name_col
from sessionstream.functions.routing import shard_of
from sessionstream.functions.time import utc_date
from sessionstream.operators import fleet, monitoring, upsert, validate
from sessionstream.schemas import SESSION_COLUMNS, SESSION_TABLE_COLUMNS
from sessionstream.sinks.tables import ErrorTable, RevisionLog, SessionTables, create_database
from sessionstream.sources import read_table, spread

DATASET = "rides"
# Retention check date used by the bounded retention job.
RETENTION_AS_OF = dt.date(2026, 3, 9)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_store")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_changes")


def new_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new database in a new folder under the shared folder: (database name, folder)."""
    folder = work_folder(spark, name)
    database = f"{name}_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, f"{folder}/warehouse")
    return database, folder


def load_session_tables(spark: SparkSession, store: DataFrame, database: str) -> SessionTables:
    """Create routed session tables holding ``store`` as it is (repeated ids included)."""
    tables = SessionTables(spark, database).create_if_needed()
    tables.replace_all(store.select(*SESSION_TABLE_COLUMNS))
    return tables


def change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.change_records(_changes(spark, tables_dir))


def route_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revision with the shard and table it is routed to; each shard is written to its own folder."""
    routed = upsert.route_by_key(_changes(spark, tables_dir))
    folder = work_folder(spark, "routed_revisions")
    routed.write.partitionBy("shard").parquet(folder)
    return (
        spark.read.schema("change_seq bigint, session_id string, table_name string, shard string")
        .parquet(folder)
        .select("change_seq", "session_id", "shard", "table_name")
    )


def destination_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = _changes(spark, tables_dir).select("session_id").distinct()
    return ids.select("session_id", destination_name_col("session_id", DATASET).alias("destination"))


def latest_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _changes(spark, tables_dir).select("change_seq", *SESSION_COLUMNS)
    return upsert.latest_by_version(c).select(*SESSION_COLUMNS, "change_seq")


def upsert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the revisions onto tables holding the current row of each stored id; log them first."""
    database, folder = new_database(spark, "upsert")
    tables = load_session_tables(spark, upsert.merge_stored(_store(spark, tables_dir)), database)
    changes = _changes(spark, tables_dir)
    RevisionLog(spark, f"{folder}/revision_log").write(changes, batch_id=0)
    tables.upsert(changes)
    tables.refresh_shard_views()
    return tables.read().select(*SESSION_TABLE_COLUMNS)


def rebuild_from_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the tables from the revision log alone, over a table left by a failed commit."""
    database, folder = new_database(spark, "rebuild")
    log = RevisionLog(spark, f"{folder}/revision_log")
    log.write(_changes(spark, tables_dir), batch_id=0)
    tables = SessionTables(spark, database).create_if_needed()
    # What a failed commit left behind: stored rows that are not in the log.
    tables.replace_all(_store(spark, tables_dir))
    log.rebuild(tables)
    return tables.read().select(*SESSION_TABLE_COLUMNS)


def partition_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and ingestion day of each revised id, as the upserted tables hold them."""
    ids = _changes(spark, tables_dir).select("session_id").distinct()
    return upsert_sessions(spark, tables_dir).join(ids, "session_id").select("session_id", "shard", "ingest_date")


def cluster_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored rows clustered by session id within each shard and day, and read them back."""
    database, _ = new_database(spark, "clustered")
    tables = load_session_tables(spark, _store(spark, tables_dir), database)
    return tables.read().select(*SESSION_TABLE_COLUMNS)


def expire_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop day partitions older than 365 days before the retention date in every shard."""
    database, _ = new_database(spark, "retention")
    tables = load_session_tables(spark, _store(spark, tables_dir), database)
    tables.expire(RETENTION_AS_OF)
    return tables.read().select(*SESSION_TABLE_COLUMNS)


def create_if_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the session and error tables from the record schemas, with descriptions, on first write.

    Returns one row per created table: its name, description, format and rows.
    """
    database, _ = new_database(spark, "created")
    tables = SessionTables(spark, database).create_if_needed()
    errors = ErrorTable(spark, database).create_if_needed()
    changes = _changes(spark, tables_dir)
    first_arrival = changes.groupBy("session_id").agg(F.min("arrival_time").alias("_first"))
    first = upsert.latest_by_version(changes).join(first_arrival, "session_id").select(
        *SESSION_COLUMNS, shard_of("session_id").alias("shard"), utc_date("_first").alias("ingest_date")
    )
    tables.replace_partitions(first)
    # A second creation request finds the tables and leaves them alone.
    tables.create_if_needed()
    errors.create_if_needed()
    described = []
    for name, stored in ((tables.name, tables.files), (errors.name, errors.name)):
        detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {stored}").collect()}
        described.append((name, detail.get("Comment"), detail.get("Provider")))
    info = spark.createDataFrame(described, "table_name string, description string, provider string")
    counts = (
        tables.read().agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(tables.name))
    ).unionByName(
        errors.read().agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(errors.name))
    )
    return info.join(counts, "table_name")


def session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the session tables said about each ride, and from when to when."""
    return fleet.session_history(_changes(spark, tables_dir))


def stale_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.stale_changes(_store(spark, tables_dir), _changes(spark, tables_dir))


def sessions_per_shard_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.sessions_per_shard_day(_store(spark, tables_dir))


def unfinished_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unfinished_rides(_store(spark, tables_dir))


def error_log_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.error_log_daily(read_table(spark, tables_dir, "parse_error_log"))


def append_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the error records of all messages to a table holding the existing error log."""
    database, _ = new_database(spark, "errors")
    table = ErrorTable(spark, database).create_if_needed()
    table.append(read_table(spark, tables_dir, "parse_error_log"), load_id="existing")
    table.append(validate.error_records(spread(read_table(spark, tables_dir, "ride_messages"))))
    return table.read()
