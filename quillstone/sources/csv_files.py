"""Lossless CSV folders: write a DataFrame as header CSV part files and read it back.

Spark's CSV defaults lose information: timestamps drop microseconds, the
writer trims surrounding spaces, and quotes inside a field are escaped with a
backslash.  These options keep every value exact: microsecond timestamps with
their UTC offset, no trimming, doubled quotes, NULL as an unquoted empty
field and empty text as a quoted one.  Reading uses ``multiLine`` because
messages may hold line breaks inside quotes.  Spark can't split such files among
tasks, so they are written in files of a moderate size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: How plain log files write their stamps, in UTC.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: About how many bytes a written file holds.
FILE_BYTES = 32 << 20

#: Over how many neighbouring rows lengths are averaged to find where long ones stand together.
STRETCH_ROWS = 10_000

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On reading, an unquoted empty field becomes the null marker and is read as NULL, while
# a quoted empty field stays empty text.  The marker is a NUL character, which no text
# field written by ``write_csv_folder`` equals.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def records_per_file(df: DataFrame) -> int:
    """How many rows of average length make up ``FILE_BYTES``, but at most four times that where rows are longest.

    Long messages often come together, as the traces of one outage do.
    """
    lengths = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) if kind == "string" else F.lit(32)
               for name, kind in df.dtypes]
    sizes = df.select(sum(lengths, F.lit(len(lengths))).cast("long").alias("size"),
                      F.floor(F.monotonically_increasing_id() / STRETCH_ROWS).alias("stretch"))
    stretches = sizes.groupBy("stretch").agg(F.sum("size").alias("size"), F.count("size").alias("records"))
    average, longest = stretches.agg(F.sum("size") / F.sum("records"),
                                     F.max(F.col("size") / F.col("records"))).first()
    return max(1, int(FILE_BYTES / max(average or 1, (longest or 1) / 4)))


def write_csv_folder(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as a folder of header CSV part files; ``options`` replace those of ``WRITE_OPTIONS``.

    However large a partition is, and even if its long rows stand together, its files
    stay small enough for a task to read one whole.
    """
    (df.write.mode("overwrite").options(**WRITE_OPTIONS | options)
     .option("maxRecordsPerFile", records_per_file(df)).csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv_folder`` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_log_csv(spark: SparkSession, path: str, schema: StructType,
                 timestamp_format: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read header CSV log files with a declared schema, binding columns by position.

    Malformed values do not stop the read: a timestamp that does not parse
    becomes NULL and the row is kept (permissive mode).  Quoted fields may hold
    commas, doubled quotes and line breaks.  Without line breaks in messages,
    ``multi_line=False`` lets many tasks share one large file.
    """
    reader = (spark.read.schema(schema)
              .options(header="true", escape='"', quote='"', multiLine=str(multi_line).lower(),
                       mode="PERMISSIVE", encoding="UTF-8"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)
