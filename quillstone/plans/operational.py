"""The operational store: each client, project, person, role and task once, referred to by key.

Texts are kept exactly as they are; NULL is no text and has no key.  A project
belongs to its client, so entries and allocations refer to the project alone.
Keys never change: a later load only adds keys for what is new.  Entries and
allocations are replaced together, once every key in them has been found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.plans.storage import publish_together, publish_version
from quillstone.session import checkpointed

#: Tables of single texts: their key and the input column that they replace.
TEXT_TABLES = {"clients": ("client_id", "client"), "people": ("person_id", "name"),
               "tasks": ("task_id", "task"), "roles": ("role_id", "role")}
PROJECT = ["client_id", "project"]


def with_keys(values: DataFrame, table: str, key: str) -> DataFrame:
    """Give each distinct row of ``values`` a key in ``table``, and return the whole table."""
    spark, new, first = values.sparkSession, values.distinct(), 0
    stored = spark.table(table) if spark.catalog.tableExists(table) else None
    if stored is not None:
        same = reduce(lambda a, b: a & b, [new[c].eqNullSafe(stored[c]) for c in values.columns])
        new = new.join(stored, same, "left_anti")
        if new.isEmpty():
            return stored
        first = (stored.agg(F.max(key)).first()[0] or 0) + 1
    rows = new.select((F.monotonically_increasing_id() + first).alias(key), *values.columns)
    return publish_version(rows if stored is None else stored.unionByName(rows), table)


def refer_to_projects(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Put the key of its project in place of a row's client and project."""
    known = projects.select("project_id", *(F.col(c).alias(f"of_{c}") for c in PROJECT))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PROJECT])
    return rows.join(known, same, "left").drop(*PROJECT, *(f"of_{c}" for c in PROJECT))


def missing_references(rows: DataFrame, tables: dict[str, DataFrame], keys: dict[str, str]) -> int:
    """How many rows refer to a key that its table lacks."""
    return sum(rows.where(F.col(key).isNotNull()).join(tables[name], key, "left_anti").count()
               for name, key in keys.items() if key in rows.columns)


def load_operational_store(time_entries: DataFrame, allocations: DataFrame, names: dict[str, str]) -> DataFrame:
    """Load both inputs into seven tables, and return table_name and row_count of each.

    ``names`` gives the catalog name of each table: clients, people, tasks, roles,
    projects, allocations and time_entries.
    """
    inputs, tables = {"allocations": allocations, "time_entries": time_entries}, {}
    for name, (key, column) in TEXT_TABLES.items():
        texts = reduce(DataFrame.union, [rows.select(column) for rows in inputs.values() if column in rows.columns])
        tables[name] = with_keys(texts.dropna(), names[name], key)
        inputs = {n: rows.join(tables[name], column, "left").drop(column) if column in rows.columns else rows
                  for n, rows in inputs.items()}
    pairs = reduce(DataFrame.union, [rows.select(*PROJECT) for rows in inputs.values()])
    tables["projects"] = with_keys(pairs.dropna("all"), names["projects"], "project_id")

    inputs = {name: checkpointed(refer_to_projects(rows, tables["projects"])) for name, rows in inputs.items()}
    keys = {name: key for name, (key, _) in TEXT_TABLES.items()} | {"projects": "project_id"}
    for name, rows in [*inputs.items(), ("projects", tables["projects"])]:
        others = {n: key for n, key in keys.items() if n != name}
        if missing := missing_references(rows, tables, others):
            raise ValueError(f"{missing} references of {name} have no row")
    publish_together({names[name]: rows for name, rows in inputs.items()})
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, rows in (tables | inputs).items()]
    return reduce(DataFrame.union, counts)


OPERATIONAL_STORE_SQL = """
WITH both_inputs AS (SELECT client, project, name, task FROM time_entries
                     UNION ALL SELECT client, project, name, task FROM allocations)
SELECT 'clients' AS table_name, count(DISTINCT client) AS row_count FROM both_inputs
UNION ALL SELECT 'people', count(DISTINCT name) FROM both_inputs
UNION ALL SELECT 'tasks', count(DISTINCT task) FROM both_inputs
UNION ALL SELECT 'roles', count(DISTINCT role) FROM allocations
UNION ALL SELECT 'projects', count(*) FROM (SELECT DISTINCT client, project FROM both_inputs
                                            WHERE client IS NOT NULL OR project IS NOT NULL)
UNION ALL SELECT 'allocations', count(*) FROM allocations
UNION ALL SELECT 'time_entries', count(*) FROM time_entries
"""
