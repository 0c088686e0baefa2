"""Writing catalog tables: full refresh, append, keyed (bucketed) layout, month partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quillstone.session import ensure_database, fresh_dir


def _ensure_namespace(spark: SparkSession, table: str) -> None:
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Full refresh: the table afterwards holds exactly ``df``'s rows and columns.

    They go to a fresh folder, as the table's first one may still be there after
    the table was pointed elsewhere.
    """
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    path = fresh_dir(spark, "table-" + table.replace(".", "-"))
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return spark.table(table)


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Add ``df``'s rows to the table (created empty on first use), never removing any."""
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    if not spark.catalog.tableExists(table):
        df.limit(0).write.format("parquet").saveAsTable(table)
    df.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed tables: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed_table(df: DataFrame, table: str, key: str, sort_by: list[str] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Store ``df`` hash-bucketed on ``key`` and sorted inside each bucket.

    Joins and aggregations on ``key`` between tables with the same bucket
    count then need no shuffle: the reader reports the bucketing as the
    table's partitioning.  This takes the place of a B-tree index on the key.

    Rows are first rebalanced on the key into as many partitions as buckets,
    so each writing task normally holds one bucket and writes one file for
    it; adaptive execution splits an oversized partition (a key holding a
    third of the rows) over several tasks, each writing its own file of that
    bucket, instead of funnelling it through one task.
    """
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    n = buckets or default_buckets(spark)
    (df.hint("rebalance", n, key).write.mode("overwrite").format("parquet")
     .bucketBy(n, key).sortBy(*(sort_by or [key])).saveAsTable(table))
    return spark.table(table)


def month_partitioned_table(df: DataFrame, table: str, month_col: str = "month") -> DataFrame:
    """Store ``df`` partitioned by a month column so month filters prune whole folders.

    Rows are rebalanced on the month first, so each month is written as few
    files; adaptive execution splits a busy month over several tasks instead
    of funnelling it through one.
    """
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    (df.hint("rebalance", month_col).write.mode("overwrite").format("parquet")
     .partitionBy(month_col).saveAsTable(table))
    return spark.table(table)


def create_empty_table(spark: SparkSession, schema, table: str,
                       partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table with ``schema`` (and partition columns)."""
    _ensure_namespace(spark, table)
    writer = spark.createDataFrame([], schema).write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def replace_partitions(df: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
    """Overwrite only the partitions of ``table`` that ``df`` has rows for.

    The table is created partitioned by ``partition_by`` on first use.  Other
    partitions are untouched, so rerunning a batch (a day, a micro-batch)
    replaces its own rows and nothing else.
    """
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    if not spark.catalog.tableExists(table):
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
        return spark.table(table)
    columns = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    return spark.table(table)


def publish_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and then point the table at it.

    The rows go to a fresh folder first; only after that write has committed
    is the table's location switched, a single catalog change.  A failure
    while writing leaves the table on its previous, complete version, and
    ``df`` may read the table it replaces (the old version is never
    overwritten).
    """
    spark = df.sparkSession
    _ensure_namespace(spark, table)
    path = fresh_dir(spark, "table-" + table.replace(".", "-"))
    df.write.format("parquet").save(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a table's rows are read from."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return details.first().data_type


def publish_together(tables: dict[str, DataFrame]) -> None:
    """Replace the rows of several tables as one version.

    All rows are first written to fresh folders, in each table's own layout.
    Only then are the tables pointed there, which writes no data.  So a load that
    breaks off while it writes leaves every table as it was, and rows may be
    derived from the tables they replace.  If a table can't be switched, those
    before it are switched back.
    """
    written = {}
    for table, rows in tables.items():
        spark = rows.sparkSession
        _ensure_namespace(spark, table)
        if not spark.catalog.tableExists(table):
            create_empty_table(spark, rows.schema, table)
        path = fresh_dir(spark, "table-" + table.replace(".", "-"))
        staged = f"{table}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {staged} LIKE {table} LOCATION '{path}'")
        try:
            rows.write.insertInto(staged, overwrite=True)
        finally:
            # The table is external, so its folder stays.
            spark.sql(f"DROP TABLE {staged}")
        written[table] = path
    switched = {}
    try:
        for table, path in written.items():
            previous = table_location(spark, table)
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            switched[table] = previous
    except Exception:
        for table, previous in switched.items():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{previous}'")
        raise
    finally:
        for table in tables:
            spark.catalog.refreshTable(table)
