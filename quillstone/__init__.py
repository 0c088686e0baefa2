"""quillstone: time-tracking warehouse and application-log analytics on Spark.

The library turns raw time-entry and staffing exports into a validated star
schema, reports tracked against planned hours, and summarises large
application-log tables.  Everything is expressed with the DataFrame API so
that Catalyst plans the scans, joins and aggregations.

Layout:
    functions/  column expressions shared by many jobs (hashing, cleaning, calendar)
    sources/    readers and writers: tables, CSV exports, JDBC, log generation
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      complete multi-step jobs (warehouse refresh, log report, merges)
    streaming/  Structured Streaming jobs
    jobs/       runnable entry points taking (spark, data_root)
"""

__all__ = ["session"]
