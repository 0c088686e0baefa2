"""Checks over the export drop folder's files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose body equals at least one other file's body, byte for byte.

    Digest and size tell which bodies can have a copy, and only those are
    compared in full.  The per-body count and earliest file are partial
    aggregates, so even a body shared by a third of all files is reduced before
    the shuffle; the file list is then recovered by joining back instead of
    collecting names.
    """
    keyed = (files.where(F.col("body").isNotNull())
             .select("file_name", "modified_at", "body", F.md5("body").alias("body_md5"),
                     F.octet_length("body").alias("size")))
    repeated = (keyed.groupBy("body_md5", "size").agg(F.count(F.lit(1)).alias("files"))
                .where(F.col("files") > 1))
    suspects = keyed.join(repeated, ["body_md5", "size"], "left_semi")
    groups = (suspects.groupBy("body_md5", "body")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min_by("file_name", F.struct("modified_at", "file_name")).alias("first_file"))
              .where(F.col("copies") > 1))
    return (suspects.join(groups, ["body_md5", "body"], "inner")
            .select("file_name", "body_md5", "copies", "first_file"))


EXPORT_DUPLICATE_FILES_SQL = """
WITH f AS (SELECT file_name, modified_at, body FROM export_files WHERE body IS NOT NULL),
     g AS (SELECT body, count(*) AS copies, arg_min(file_name, (modified_at, file_name)) AS first_file
           FROM f GROUP BY body HAVING count(*) > 1)
SELECT f.file_name, md5(f.body) AS body_md5, g.copies, g.first_file FROM f JOIN g ON f.body = g.body
"""
