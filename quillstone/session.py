"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Calendar values in every table are UTC; day and month buckets must be UTC days.
SESSION_TIME_ZONE = "UTC"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make the session compute dates, hours and months in UTC.

    Time-zone aware expressions pick up the session zone when a plan is
    analysed, so every job calls this before it builds its DataFrames.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or store tables write below it, so that lost
    executors can be replaced without losing written state.  When the
    session names no such folder, a ``_checkpoints`` folder inside the
    catalog's warehouse folder (``spark.sql.warehouse.dir``) is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace (``raw``, ``dim``, ``fact`` ...) if it is missing.

    A new namespace gets its own folder below the shared folder unless a
    location is given, so table folders never collide with leftovers.
    """
    exists = spark.catalog.databaseExists(name)
    if exists:
        return
    where = location or fresh_dir(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")


def checkpointed(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Cuts the lineage, so later stages and retries after a lost executor start
    from the written files instead of recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
