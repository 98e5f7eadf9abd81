"""Snapshot folders for tests, and comparing results with expected rows."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from syncframe.sources.snapshots import SCHEMAS

NOW = datetime(2024, 1, 25, tzinfo=UTC)


class Dataset:
    """A snapshot folder and the session to run plans on it with."""

    def __init__(self, session, folder):
        self.session, self.folder = session, folder

    @cached_property
    def tables(self):
        return {
            t: pq.read_table(f"{self.folder}/{t}.parquet").to_pylist() for t in SCHEMAS
        }


def at(**offset):
    """A time relative to the snapshot, such as ``at(hours=-1)``."""
    return NOW + timedelta(**offset)


def add_file(folder, table, rows, like=None):
    """Add one file of rows to a table. Columns that a row leaves out are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[like or table]))
    target = Path(folder, f"{table}.parquet")
    target.mkdir(parents=True, exist_ok=True)
    number = len(list(target.iterdir()))
    file = target / f"part-{number:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file)
    os.utime(
        file, (NOW.timestamp() + number,) * 2
    )  # Streams take files in order of this time.


def write_snapshot(folder, **tables):
    """Write the given tables, and all others empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def collect_rows(frame):
    """Rows as dicts, with times in UTC."""
    return frame.toArrow().cast(to_arrow_schema(frame.schema)).to_pylist()


def collect_tuples(frame, *columns):
    return sorted(
        (tuple(row.values()) for row in collect_rows(frame.select(*columns))), key=repr
    )


def assert_same_rows(actual, expected):
    """Compare rows, column names and column order; the order of rows does not count."""
    found, wanted = (
        Counter(tuple(row.items()) for row in rows) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(map(repr, rows)) for rows in (found - wanted, wanted - found)
    )
    assert not (extra or missing), "\n".join(
        [
            f"{len(extra)} unexpected:",
            *extra[:3],
            f"{len(missing)} missing:",
            *missing[:3],
        ]
    )
