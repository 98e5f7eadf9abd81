"""Streams match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from syncframe.plans import service, streams
from syncframe.plans.catalog import discover_plans
from syncframe.plans.streams import Feed
from syncframe.sources.landing import (
    LOG_SCHEMAS,
    UNREADABLE_TABLE,
    read_payloads,
    write_payloads,
)
from syncframe.sources.snapshots import SCHEMAS
from syncframe.sources.store import Store
from syncframe.streaming.sync import follow_failure_reports
from tests.expected import expected_rows
from tests.side_by_side import run_cases_concurrently
from tests.snapshots import (
    NOW,
    add_file,
    assert_same_rows,
    at,
    collect_rows,
    collect_tuples,
    write_snapshot,
)

STREAMING_PLANS = [
    name
    for name, plan in discover_plans().items()
    if "feed" in signature(plan).parameters
]
LOG_TABLES = [
    "mirror_requests",
    "webhook_requests",
    "failure_reports",
    "delivery_acks",
    "poll_requests",
]


def split_into_files(log, rows):
    """Split rows into three files in arrival order, plus a late file with ~20% of non-poll rows."""
    rows = sorted(rows, key=lambda row: row.get("seq", row.get("acked_at")))
    files = [[], [], [], []]
    rand = random.Random(2).random
    for index, row in enumerate(rows):
        is_late = log != "poll_requests" and rand() < 0.2
        files[3 if is_late else index * 3 // len(rows)].append(row)
    return files


def remove_last_checkpoint_commit(store_dir):
    """Simulate a crash between the store commit and Spark's checkpoint commit."""
    [commits_dir] = Path(store_dir).glob("streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_pieces(odd, folder, name):
    data_dir = str(folder / name / "data")
    store_dir = str(folder / name / "store")
    run = partial(
        discover_plans()[name],
        odd.session,
        data_dir,
        store_dir,
        feed=Feed(files_per_batch=1),
    )
    files = {log: split_into_files(log, odd.tables[log]) for log in LOG_TABLES}
    for table in SCHEMAS.keys() - files.keys():
        add_file(data_dir, table, odd.tables[table])

    def write_input_files(*file_indices):
        for file_index in file_indices:
            for log in LOG_TABLES:
                add_file(data_dir, log, files[log][file_index])

    write_input_files(0, 1)
    run()
    remove_last_checkpoint_commit(store_dir)
    write_input_files(2, 3)
    return collect_rows(run())


@pytest.fixture(scope="module")
def result_of(request, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    yield from run_cases_concurrently(
        request, lambda name: partial(run_in_pieces, odd, folder, name)
    )


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_result_is_unaffected_by_late_files_restart_and_batch_replay(
    odd, result_of, name
):
    assert_same_rows(result_of(name=name), expected_rows(name, odd))


def test_corrupt_record_does_not_stop_stream(spark, tmp_path):
    seed = write_snapshot(tmp_path / "seed", buffer_orders=[{"heroku_id": 1}])
    store = Store(spark, tmp_path / "store", seed)
    report = 1, NOW, "orders", '[{"HerokuId__c":1}]'
    landing_dir = tmp_path / "landing"
    write_payloads(
        spark.createDataFrame([report], SCHEMAS["failure_reports"]), str(landing_dir)
    )
    (landing_dir / "cut-off.txt").write_text(
        '{"seq":2,"recei\n'
    )  # Intentionally truncated JSON.

    reports_df = read_payloads(
        spark, str(landing_dir), "failure_reports", streaming=True
    )
    follow_failure_reports(store, reports_df).awaitTermination()
    assert collect_tuples(store.read("buffer_orders"), "sync_status") == [("retry",)]
    assert collect_tuples(store.read(UNREADABLE_TABLE), "line") == [
        ('{"seq":2,"recei',)
    ]


def test_sandbox_stream_reads_landing_dir_without_modifying_production(spark, tmp_path):
    order = {"heroku_id": 1, "shop": "a", "id": 1, "shopify_id": 1}
    seed = write_snapshot(tmp_path / "seed", buffer_orders=[order])
    add_file(
        seed, "buffer_sandbox_orders", [order | {"heroku_id": 2}], like="buffer_orders"
    )
    add_file(seed, "buffer_sandbox_lineitems", [], like="buffer_lineitems")
    polls_df = spark.createDataFrame(
        [(5, NOW, "orders", None, None)], SCHEMAS["poll_requests"]
    )
    folders = (seed, f"{tmp_path}/store")
    feed = Feed(f"{tmp_path}/landing")
    for _ in range(2):
        write_payloads(polls_df, f"{feed.landing_dir}/poll_requests", "as_of")
        extracted_df = streams.stream_extract_orders(
            spark, *folders, sandbox=True, feed=feed
        )
        assert collect_tuples(extracted_df, "seq", "heroku_id") == [(5, 2)]
    assert not Store(spark, folders[1]).latest().has("buffer_orders")


def test_failure_reports_between_polls_are_isolated_by_environment(spark, tmp_path):
    rows = {"products": [{"heroku_id": 1, "shop": "a", "sku": "x"}]}
    seed = write_snapshot(tmp_path / "seed", buffer_products=rows["products"])
    for name in ("customers", "products", "orders", "lineitems"):
        add_file(
            seed, f"buffer_sandbox_{name}", rows.get(name, []), like=f"buffer_{name}"
        )
    events = [
        (1, False, "poll"),
        (1, True, "poll"),
        (2, True, "poll"),
        (2, True, "report"),
    ]
    events += [(3, True, "report"), (3, True, "report"), (4, True, "poll")]
    body = '[{"HerokuId__c":1}]'
    requests = [
        (seq, at(hours=seq), *fields, "products", None, None, body)
        for seq, *fields in events
    ]
    requests_df = spark.createDataFrame(requests, LOG_SCHEMAS["crm_requests"])
    write_payloads(requests_df, f"{tmp_path}/landing/crm_requests")
    result = service.serve_both_environments(spark, seed, f"{tmp_path}/landing")
    outcomes = collect_tuples(result, "sandbox", "sync_status", "deliveries", "reports")
    assert outcomes == [(False, "syncing", 1, 0), (True, "failed", 2, 2)]
