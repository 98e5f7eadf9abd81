"""Commits are atomic, idempotent per label and lose no updates under concurrent writes."""

import threading
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from syncframe.operators.frames import save_scratch
from syncframe.operators.transitions import TOUCHED_COLUMN
from syncframe.session import run_in_parallel
from syncframe.sources.files import HadoopDirectory
from syncframe.sources.store import BUCKETS_SETTING, BucketSelection, Store
from tests.snapshots import assert_same_rows, collect_tuples, write_snapshot


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def make_numbers_df(store, *values):
    return store.spark.sql("SELECT explode(:values) AS n", {"values": list(values)})


def test_failure_before_commit_leaves_all_tables_unchanged(store):
    def write_both(change, value, interrupt=False):
        change.write("a", make_numbers_df(store, value))
        if interrupt:
            raise InterruptedError
        change.write("b", make_numbers_df(store, value))

    store.commit(partial(write_both, value=1))
    with pytest.raises(InterruptedError):
        store.commit(partial(write_both, value=2, interrupt=True), "second")
    assert (
        collect_tuples(store.read("a"), "n")
        == collect_tuples(store.read("b"), "n")
        == [(1,)]
    )
    assert store.find("second") is None

    store.commit(partial(write_both, value=2), "second")
    assert collect_tuples(store.read("a"), "n") == [(2,)]
    assert collect_tuples(store.version(1).read("a"), "n") == [(1,)]


def test_commit_is_idempotent_per_label(store):
    first = store.commit(
        lambda change: change.add("a", make_numbers_df(store, 1)), "once"
    )
    second = store.commit(
        lambda change: change.add("a", make_numbers_df(store, 1)), "once"
    )
    assert first.number == second.number == store.latest().number == 1
    assert collect_tuples(store.read("a"), "n") == [(1,)]


def run_concurrent_writers(store, tables, label=None):
    """Increment each listed table in its own writer, all starting from the same version."""
    barrier = threading.Barrier(len(tables), timeout=120)
    attempts = []

    def increment(change, table):
        attempts.append(table)
        is_first_attempt = change.number == base_version
        change.write(table, change.read(table).select((col("n") + 1).alias("n")))
        if is_first_attempt:
            barrier.wait()

    def run_writer(table):
        Store(store.spark, store.root.location).commit(
            partial(increment, table=table), label
        )

    base_version = store.commit(
        lambda change: [change.write(t, make_numbers_df(store, 0)) for t in tables]
    ).number
    run_in_parallel(store.spark, [partial(run_writer, table) for table in tables])
    return attempts


def test_concurrent_writes_to_same_table_lose_no_updates(store):
    assert len(run_concurrent_writers(store, ["a"] * 4)) > 4
    assert collect_tuples(store.read("a"), "n") == [(4,)]


def test_concurrent_writes_to_different_tables_do_not_retry(store):
    assert sorted(run_concurrent_writers(store, ["a", "b", "c"])) == ["a", "b", "c"]
    assert all(collect_tuples(store.read(table), "n") == [(1,)] for table in "abc")


def test_concurrent_writers_cannot_commit_same_version_number(store, monkeypatch):
    barrier = threading.Barrier(2, timeout=120)
    original_rename = HadoopDirectory.rename

    def rename_after_barrier(directory, source, target):
        if target.endswith("2"):
            barrier.wait()
        original_rename(directory, source, target)

    monkeypatch.setattr(HadoopDirectory, "rename", rename_after_barrier)
    run_concurrent_writers(store, ["a", "a"])
    assert store.latest().number == 3
    assert collect_tuples(store.read("a"), "n") == [(2,)]


def test_concurrent_writers_with_same_label_commit_once(store):
    run_concurrent_writers(store, ["a"] * 3, label="same")
    assert collect_tuples(store.read("a"), "n") == [(1,)]


def bump(change, number):
    is_target = col("id") == number
    updates = {"n": col("n") + is_target.cast("int"), TOUCHED_COLUMN: is_target}
    change.update("t", lambda df: df.withColumns(updates), ["id"])


def test_update_rewrites_only_affected_buckets_as_plain_parquet(store):
    df = store.spark.range(1000).withColumn("n", lit(0))
    paths_before = store.commit(
        lambda change: change.write("t", df, region=BucketSelection(["id"]))
    ).paths("t")
    paths_after = store.commit(partial(bump, number=7)).paths("t")
    assert (
        len(paths_after) == store.buckets
        and len(set(paths_after) - set(paths_before)) == 1
    )
    stored_rows = [
        row
        for path in paths_after
        for row in pq.read_table(path, columns=["id", "n"]).to_pylist()
    ]
    assert_same_rows(stored_rows, [{"id": i, "n": int(i == 7)} for i in range(1000)])
    assert store.commit(partial(bump, number=-1)).paths("t") == paths_after


def test_bucket_count_change_takes_effect_without_data_loss(store):
    df = store.spark.range(100).withColumn("n", lit(0))

    def upsert_and_append(change, df):
        change.put("t", df, ["id"])
        change.add("log", df, key=["id"])

    store.commit(partial(upsert_and_append, df=df))
    session = store.spark.newSession()
    session.conf.set(BUCKETS_SETTING, "7")
    update_df = session.range(1).withColumn("n", lit(1))
    rebucketed_store = Store(session, store.root.location)
    rebucketed_store.commit(partial(upsert_and_append, df=update_df))

    version = Store(store.spark, store.root.location).latest()
    assert version.store.buckets == len(version.paths("t")) == 7
    assert version.read("t").agg(count("n"), F.sum("n")).first() == (100, 1)
    pruned_df = version.read("log", version.region("log", update_df, ["id"]))
    assert pruned_df.count() < 50 and collect_tuples(
        pruned_df.filter("id = 0"), "n"
    ) == [(0,), (1,)]


def test_commit_removes_only_its_own_scratch_tables(store):
    existing_df = save_scratch(make_numbers_df(store, 1))
    scratch_files = []

    def write_via_scratch(change):
        [scratch_df] = run_in_parallel(
            store.spark, [partial(save_scratch, existing_df)]
        )
        scratch_files.extend(scratch_df.inputFiles())
        change.write("a", scratch_df)

    assert (
        collect_tuples(store.commit(write_via_scratch).read("a"), "n")
        == collect_tuples(existing_df, "n")
        == [(1,)]
    )
    assert scratch_files and not any(
        Path.from_uri(file).exists() for file in scratch_files
    )


def test_store_persists_seed_location_and_never_modifies_seed(spark, tmp_path):
    seed = write_snapshot(
        tmp_path / "seed", buffer_orders=[{"heroku_id": 1}, {"heroku_id": 2}]
    )
    seed_files = sorted(Path(seed).rglob("*"))

    def rename_shop(change):
        is_target = col("heroku_id") == 2
        updates = {"shop": when(is_target, "new"), TOUCHED_COLUMN: is_target}
        change.update(
            "buffer_orders", lambda df: df.withColumns(updates), ["heroku_id"]
        )

    Store(spark, tmp_path / "store", seed).commit(rename_shop)
    orders_df = Store(spark, tmp_path / "store").read("buffer_orders")
    assert collect_tuples(orders_df, "heroku_id", "shop") == [(1, None), (2, "new")]
    assert sorted(Path(seed).rglob("*")) == seed_files
    with pytest.raises(ValueError, match="was started from"):
        Store(spark, tmp_path / "store", tmp_path / "another seed")


def test_only_folders_unreferenced_by_retained_versions_are_superseded(store):
    first = store.commit(
        lambda change: [change.write(t, make_numbers_df(store, 1)) for t in "ab"]
    )
    store.commit(lambda change: change.add("b", make_numbers_df(store, 2)))
    store.commit(lambda change: change.write("a", make_numbers_df(store, 2)))
    assert store.superseded_folders(keep_from=2) == []
    assert store.superseded_folders(keep_from=3) == first.paths("a")


@pytest.mark.parametrize("name", ["../up", "a/b", "", ".hidden"])
def test_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError):
        store.commit(lambda change: change.write(name, make_numbers_df(store, 1)))
