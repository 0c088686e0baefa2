"""Runnable entry points.  Each takes ``(spark, data_root)`` and returns a DataFrame;
``data_root`` is a folder holding one Parquet dataset per raw table."""
