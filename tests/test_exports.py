"""Drop-folder parsing against Python's csv module, and the warehouse refresh."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest
from quillstone.operators.files import duplicate_files
from quillstone.sources.tables import EXPORT_FILE_SCHEMA

TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>"}
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _date(text):
    if text is None:
        return None, True
    try:
        return (dt.date.fromisoformat(text), True) if DATE.match(text) else (None, False)
    except ValueError:
        return None, False


def _number(text):
    if text is None:
        return None, True
    return (float(text.strip()), True) if NUMBER.match(text) else (None, False)


def _file(name, body, minute=0):
    return (name, dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc), body)


def test_duplicate_files_exact(spark):
    # Made-up bodies: two copies, one near copy without the line break.
    files = spark.createDataFrame([
        _file("a.csv", "x\n", 5), _file("b.csv", "x\n", 1), _file("c.csv", "x"),
        _file("d.xlsx", None),
    ], EXPORT_FILE_SCHEMA)
    rows = sorted((r.file_name, r.copies, r.first_file) for r in duplicate_files(files).collect())
    assert rows == [("a.csv", 2, "b.csv"), ("b.csv", 2, "b.csv")]
