"""Versioned table storage built on Parquet folders and atomic commits.

Plain Parquet cannot be updated in place, and a sync job must make several changes atomically,
such as delivering a batch *and* claiming its rows. Jobs therefore only write new folders, then
commit a small manifest that lists the current ones::

    commits/<number>/manifest.json    the folders that make up each table, and the outputs
    labels/<label>/<number>           index from a label to its candidate commit numbers
    tables/<name>/<unique>/           table data, partitioned by ``key_bucket=<number>`` if keyed
    outputs/<label>/<name>-<unique>/  outputs of one commit, such as a delivered batch

A table is just the rows in its folders, so any Parquet reader can read any version. Keyed tables
are hash-partitioned by key, and an update rewrites each affected bucket in full (copy-on-write).

Nothing is overwritten or deleted. A failure before the commit leaves the previous state intact,
each label commits only once, and a writer that hits a conflict retries from the latest version.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from syncframe.functions.documents import JSON_OPTIONS
from syncframe.operators.frames import save_scratch, union_all
from syncframe.operators.joins import rows_missing
from syncframe.operators.transitions import TOUCHED_COLUMN
from syncframe.session import temporary_scratch, tune_session
from syncframe.sources.files import HadoopDirectory
from syncframe.sources.snapshots import read_snapshot

# Maps partition column names to the expressions that compute them.
Layout = Mapping[str, Column] | None

# Overrides the bucket count saved in the store. Aim for at most 1 GB per bucket.
BUCKETS_SETTING = "spark.syncframe.store.buckets"
DEFAULT_BUCKETS = 4

_BUCKET = "key_bucket"
_NAME = re.compile(r"[A-Za-z0-9][\w.-]{0,199}", re.ASCII)


@dataclass(frozen=True)
class BucketSelection:
    """Selected `buckets` of a table bucketed by `key`. None selects all buckets."""

    key: Sequence[str]
    buckets: Collection[int] | None = None


@dataclass(frozen=True)
class Table:
    """Metadata for a stored table. `marks` are flags set by jobs that apply to the whole table."""

    folders: list[str]
    schema: dict
    format: str = "parquet"
    bucketing: str = ""
    marks: list[str] = field(default_factory=list)


@dataclass
class Version:
    """The state of a store at one commit. Version 0 is the seed snapshot."""

    store: Store
    number: int = 0
    label: str = ""
    tables: dict[str, Table] = field(default_factory=dict)
    outputs: dict[str, Table] = field(default_factory=dict)

    def has(self, table: str, mark: str | None = None) -> bool:
        """Return whether the table has been written and has `mark`, if one is given."""
        metadata = self._stored(table)
        return metadata is not None and mark in (None, *metadata.marks)

    def read(self, table: str, region: BucketSelection | None = None) -> DataFrame:
        """Read a table, pruned to `region` where possible. Unwritten tables fall back to the seed."""
        if not self.has(table):
            return self.store.read_seed(table)
        return self._load(
            replace(self.tables[table], folders=self._folders(table, region))
        )

    def region(
        self, table: str, rows: DataFrame, key: Sequence[str]
    ) -> BucketSelection:
        """Select the table's buckets that cover the keys in `rows`."""
        if not self._is_bucketed(table, key):
            return BucketSelection(key)
        return BucketSelection(
            key, rows.agg(collect_set(self.store.bucket_of(key))).first()[0]
        )

    def paths(self, table: str) -> list[str]:
        """Return the table's data folder paths, or an empty list if it has not been written."""
        return [self.store.root / folder for folder in self._folders(table)]

    def output(self, name: str) -> DataFrame:
        """Read an output attached to this commit."""
        return self._load(self.outputs[name])

    def output_path(self, name: str) -> str:
        return self.store.root / self.outputs[name].folders[0]

    def _stored(self, table: str) -> Table | None:
        return self.tables.get(table)

    def _is_bucketed(self, table: str, key: Sequence[str]) -> bool:
        return self.has(table) and self.tables[table].bucketing == self.store.bucketing(
            key
        )

    def _folders(self, table: str, region: BucketSelection | None = None) -> list[str]:
        folders = self.tables[table].folders if self.has(table) else []
        if (
            region is None
            or region.buckets is None
            or not self._is_bucketed(table, region.key)
        ):
            return folders
        partition_names = {f"{_BUCKET}={bucket}" for bucket in region.buckets}
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def _load(self, table: Table) -> DataFrame:
        reader = self.store.spark.read.schema(StructType.fromJson(table.schema))
        options = JSON_OPTIONS | {"mode": "FAILFAST"} if table.format == "json" else {}
        paths = [self.store.root / folder for folder in table.folders]
        return reader.load(paths, table.format, recursiveFileLookup=True, **options)


@dataclass
class Transaction(Version):
    """An uncommitted version. Its writes are visible only to itself until it commits.

    When `json_of` is given, `rows` holds JSON text lines that are read back with that schema.
    """

    used: set[str] = field(default_factory=set)

    def write(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = None,
        region: BucketSelection | None = None,
    ) -> None:
        """Replace the data that `read` returns for `table` and `region` with `rows`."""
        metadata = self._save(
            self._table_folder(table), rows, layout, region.key if region else ()
        )
        if region and self.has(table):
            replaced = set(self._folders(table, region))
            retained = [
                folder for folder in self._folders(table) if folder not in replaced
            ]
            metadata = _merge_tables(
                replace(self.tables[table], folders=retained), metadata
            )
        self._set(table, metadata)

    def write_each(self, rows: DataFrame, table: Column) -> None:
        """Overwrite multiple tables in one pass. `table` evaluates to each row's target table name."""
        metadata = self._save(self._table_folder("several"), rows, {"table": table})
        for folder in self._subfolders(metadata.folders[0], "table"):
            self._set(folder.rpartition("=")[2], replace(metadata, folders=[folder]))

    def add(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = None,
        key: Sequence[str] = (),
        json_of: StructType | None = None,
    ) -> DataFrame:
        """Append rows to a log table, bucketed by `key` if given, and return them as stored."""
        appended = self._save(self._table_folder(table), rows, layout, key, json_of)
        if key and self.has(table) and not self._is_bucketed(table, key):
            self.write(table, self.read(table), layout, BucketSelection(key))
        self._set(
            table,
            (
                _merge_tables(self.tables[table], appended)
                if self.has(table)
                else appended
            ),
        )
        return self._load(appended)

    def list_subfolders(self, table: str, names: Sequence[str]) -> None:
        """Register the named subfolders in place of the last added folder, creating missing ones."""
        *earlier_folders, last_folder = self._stored(table).folders
        subfolders = [f"{last_folder}/{name}" for name in names]
        for subfolder in subfolders:
            self.store.root.make(subfolder)
        self._set(
            table, replace(self.tables[table], folders=earlier_folders + subfolders)
        )

    def update(
        self,
        table: str,
        transition: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        layout: Layout = None,
    ) -> None:
        """Update a table by applying `transition`, which flags affected rows in `TOUCHED_COLUMN`.

        A column-pruned scan finds the affected buckets, and only those are read in full.
        """
        rows = self.read(table)
        region = BucketSelection(key)
        if self._is_bucketed(table, key):
            region = self.region(table, transition(rows).filter(TOUCHED_COLUMN), key)
            rows = self.read(table, region)
        self.write(table, transition(rows).drop(TOUCHED_COLUMN), layout, region)

    def put(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows into a job-managed table, replacing existing rows with the same `key`."""
        region = BucketSelection(key)
        if self.has(table):
            rows = save_scratch(rows)
            region = self.region(table, rows, key)
            rows = union_all([rows_missing(self.read(table, region), rows, key), rows])
        self.write(table, rows, region=region)

    def mark(self, table: str, mark: str) -> None:
        """Set a flag on a table. It is cleared when the table is written without a `region`."""
        metadata = self._stored(table)
        self._set(table, replace(metadata, marks=sorted({*metadata.marks, mark})))

    def attach(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = None,
        json_of: StructType | None = None,
    ) -> DataFrame:
        """Write an output scoped to this commit and return it as stored."""
        folder = f"outputs/{self.label}/{_validate_name(name)}-{uuid.uuid4().hex}"
        self.outputs[name] = self._save(folder, rows, layout, json_of=json_of)
        return self.output(name)

    def _stored(self, table: str) -> Table | None:
        self.used.add(table)
        return super()._stored(table)

    def _set(self, table: str, metadata: Table) -> None:
        self.used.add(_validate_name(table))
        self.tables[table] = metadata

    def _table_folder(self, table: str) -> str:
        return f"tables/{_validate_name(table)}/{uuid.uuid4().hex}"

    def _subfolders(self, folder: str, column: str) -> list[str]:
        names = self.store.root.names_in(folder)
        return [f"{folder}/{name}" for name in names if name.startswith(f"{column}=")]

    def _save(
        self,
        folder: str,
        rows: DataFrame,
        layout: Layout,
        key: Sequence[str] = (),
        json_of: StructType | None = None,
    ) -> Table:
        layout = ({_BUCKET: self.store.bucket_of(key)} if key else {}) | dict(
            layout or {}
        )
        output_rows = rows.withColumns(layout) if layout else rows
        writer = (output_rows.hint("rebalance", *layout) if key else output_rows).write
        writer.partitionBy(*layout).save(
            self.store.root / folder, "text" if json_of else "parquet"
        )
        if key:
            folders = self._subfolders(folder, _BUCKET)
            bucketing = self.store.bucketing(key)
            return Table(folders, rows.schema.jsonValue(), bucketing=bucketing)
        if json_of:
            return Table([folder], json_of.jsonValue(), "json")
        return Table([folder], rows.schema.jsonValue())


class Store:
    """A set of versioned tables, initialized from a `seed` snapshot and updated through commits.

    `root` must be on a file system with atomic directory renames. The seed path is persisted.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        self.spark = tune_session(spark)
        self.root = HadoopDirectory(spark, root)
        number = self._latest_number()
        manifest = (
            self._manifest(number)
            if number
            else {"seed": None, "buckets": DEFAULT_BUCKETS}
        )
        self.buckets = int(spark.conf.get(BUCKETS_SETTING, None) or manifest["buckets"])
        stored_seed = manifest["seed"]
        self.seed = HadoopDirectory(spark, seed).location if seed else stored_seed
        if stored_seed not in (None, self.seed):
            raise ValueError(
                f"the store at {root} was started from {stored_seed}, not from {seed}"
            )
        self._seed_tables: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.latest().read(table)

    def read_seed(self, table: str) -> DataFrame:
        """Read a table from the seed snapshot."""
        if self.seed is None:
            raise LookupError(
                f"the store at {self.root.location} has no table {table!r}"
            )
        if table not in self._seed_tables:
            self._seed_tables[table] = read_snapshot(
                self.spark, self.seed, _validate_name(table)
            )
        return self._seed_tables[table]

    def bucket_of(self, key: Sequence[str]) -> Column:
        return pmod(xxhash64(*key), self.buckets)

    def bucketing(self, key: Sequence[str]) -> str:
        """Return the bucket spec. Tables with the same spec assign each key to the same bucket."""
        return f"{self.buckets} by {', '.join(key)}"

    def latest(self) -> Version:
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self)
        manifest = self._manifest(number)
        tables, outputs = (
            {name: Table(**fields) for name, fields in manifest[section].items()}
            for section in ("tables", "outputs")
        )
        return Version(self, number, manifest["label"], tables, outputs)

    def find(self, label: str) -> Version | None:
        """Return the version committed under `label`, or None."""
        candidates = map(int, self.root.names_in(f"labels/{_validate_name(label)}"))
        versions = (
            self.version(number) for number in candidates if self._is_committed(number)
        )
        return next((version for version in versions if version.label == label), None)

    def superseded_folders(self, keep_from: int) -> list[str]:
        """List the table folders referenced only by versions before `keep_from`, for cleanup."""

        def get_folders(number: int) -> set[str]:
            tables = self.version(number).tables.values()
            return {self.root / folder for table in tables for folder in table.folders}

        return sorted(
            set().union(*map(get_folders, range(keep_from))) - get_folders(keep_from)
        )

    def commit(
        self, operation: Callable[[Transaction], object], label: str | None = None
    ) -> Version:
        """Run `operation` against the latest version and commit its writes atomically.

        If `label` is already committed, return that version without running the operation. If a
        concurrent writer changes a table that the operation read or wrote, it is retried.
        Scratch tables created by the operation exist only while it runs.
        """
        label = label or f"run-{uuid.uuid4().hex}"
        while True:
            base = self.latest()
            if committed := self.find(label):
                return committed
            txn = Transaction(self, base.number, label, dict(base.tables))
            with temporary_scratch(self.spark):
                operation(txn)
            if committed := self._publish(txn, base):
                return committed

    def _publish(self, txn: Transaction, base: Version) -> Version | None:
        """Commit the transaction on top of the latest version, or return None on conflict."""
        written = {name: txn.tables[name] for name in txn.used if name in txn.tables}
        while True:
            head = self.latest()
            has_conflict = any(
                head.tables.get(name) != base.tables.get(name) for name in txn.used
            )
            if has_conflict or self.find(txn.label):
                return None
            tables = head.tables | written
            version = Version(self, head.number + 1, txn.label, tables, txn.outputs)
            if self._take_number(version):
                return version

    def _take_number(self, version: Version) -> bool:
        """Claim a version number by renaming its manifest into place. Only one writer can succeed."""
        attempt_id = uuid.uuid4().hex
        manifest = {
            "attempt": attempt_id,
            "label": version.label,
            "seed": self.seed,
            "buckets": self.buckets,
            "tables": version.tables,
            "outputs": version.outputs,
        }
        self.root.make(f"labels/{version.label}/{version.number}")
        staging_dir = f"commits/_draft-{attempt_id}"
        self.root.write_text(
            f"{staging_dir}/manifest.json", json.dumps(manifest, default=asdict)
        )
        self.root.rename(staging_dir, _commit_dir(version.number))
        return self._manifest(version.number)["attempt"] == attempt_id

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""
        number, stride = 0, 1
        while stride:
            if self._is_committed(number + stride):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _is_committed(self, number: int) -> bool:
        return self.root.exists(_commit_dir(number))

    def _manifest(self, number: int) -> dict:
        return json.loads(self.root.read_text(f"{_commit_dir(number)}/manifest.json"))


def _merge_tables(old: Table, new: Table) -> Table:
    """Merge two tables' folders and schemas. A column missing from one is null in its rows."""
    fields = [*(old.schema["fields"] if old.folders else []), *new.schema["fields"]]
    schema = new.schema | {
        "fields": list({field["name"]: field for field in fields}.values())
    }
    return replace(
        new, folders=old.folders + new.folders, schema=schema, marks=old.marks
    )


def _commit_dir(number: int) -> str:
    return f"commits/{number:012d}"


def _validate_name(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot be used as the name of a table, output or commit"
        )
    return name
