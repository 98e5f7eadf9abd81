"""Job side effects in the store: quarantined records, output tables and directory layout."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from syncframe.entities import MIRROR_TABLE
from syncframe.jobs import mirror as mirror_jobs
from syncframe.jobs import recovery
from syncframe.jobs.feedback import failure_journal
from syncframe.jobs.journal import read_quarantined
from syncframe.jobs.webhooks import webhook_journal
from syncframe.plans import (
    feedback,
    mirror_links,
    mirror_updates,
    queues,
    service,
    traffic,
    webhooks,
)
from syncframe.sources.snapshots import SCHEMAS
from syncframe.sources.store import Store
from tests.expected import expected_rows
from tests.model import bodies, buffers, mirror
from tests.model.bodies import select_columns
from tests.snapshots import (
    assert_same_rows,
    at,
    collect_rows,
    collect_tuples,
    write_snapshot,
)

MIRROR_COLUMNS = f"{mirror.KEY_COLUMNS} {mirror.VALUE_COLUMNS}"


@pytest.fixture
def run(odd, tmp_path):
    """Run a plan on the edge-case dataset and return its result and the latest store version."""

    def run_plan(plan):
        result = plan(odd.session, odd.folder, str(tmp_path))
        return result, Store(odd.session, tmp_path).latest()

    return run_plan


def get_rejected_requests(requests, parser):
    return [
        request | {"reason": reason}
        for request, _, reason in bodies.validate_requests(requests, parser)
        if reason
    ]


def test_failure_report_quarantine_and_counts_are_idempotent(odd, run):
    run(feedback.report_failures)
    result, version = run(feedback.report_failures)
    outcomes = expected_rows("report_failures", odd)
    assert_same_rows(collect_rows(result), outcomes)
    rejected = get_rejected_requests(
        odd.tables["failure_reports"], bodies.failure_report
    )
    assert_same_rows(
        collect_rows(read_quarantined(version, failure_journal())), rejected
    )
    status_by_id = {
        r["heroku_id"]: select_columns(r, "sync_status")
        for r in outcomes
        if r["entity"] == "orders"
    }
    expected_orders = [
        row | status_by_id[row["heroku_id"]] for row in odd.tables["buffer_orders"]
    ]
    assert_same_rows(collect_rows(version.read("buffer_orders")), expected_orders)


def test_webhook_quarantine_and_upserts_are_idempotent(odd, run):
    run(webhooks.upsert_products)
    run(webhooks.upsert_customers)
    result, version = run(webhooks.upsert_products)
    assert_same_rows(collect_rows(result), expected_rows("upsert_products", odd))
    requests = [
        r
        for r in odd.tables["webhook_requests"]
        if r["entity"] in ("products", "customer")
    ]
    rejected = get_rejected_requests(requests, bodies.webhook)
    assert_same_rows(
        collect_rows(read_quarantined(version, webhook_journal())), rejected
    )


def test_upserts_and_deletes_apply_in_order_across_runs(odd, run):
    run(mirror_updates.mirror_upsert)
    result, version = run(mirror_updates.mirror_replay_with_deletes)
    assert_same_rows(
        collect_rows(result), expected_rows("mirror_replay_with_deletes", odd)
    )
    rejected = get_rejected_requests(
        odd.tables["mirror_requests"], bodies.mirror_request
    )
    assert_same_rows(
        collect_rows(read_quarantined(version, mirror_jobs.MIRROR_JOURNAL)), rejected
    )


def test_each_request_is_routed_to_one_partition_with_body_unchanged(
    odd, run, tmp_path
):
    run(traffic.route_requests)
    result, _ = run(traffic.route_requests)
    assert_same_rows(collect_rows(result), expected_rows("route_requests", odd))
    expected_bodies = {
        (s, r["seq"]): r["body"]
        for s, log in traffic.LOG_TABLES.items()
        for r in odd.tables[log]
    }
    for file in tmp_path.glob(
        "tables/routed_requests/*/verdict=*/log=*/table=*/*.parquet"
    ):
        rows = pq.ParquetFile(file).read().to_pylist()
        assert len({(row["source"], row["target"]) for row in rows}) == 1
        assert all(
            bool(row["reason"]) == ("verdict=refused" in file.parts) for row in rows
        )
        assert all(
            expected_bodies.pop((row["source"], row["seq"])) == row["body"]
            for row in rows
        )
    assert not expected_bodies


def test_published_tables_are_stored_and_replaced_independently(odd, run):
    _, first = run(mirror_updates.mirror_namespace_tables)
    invalid_entities = {
        name
        for (name,) in collect_tuples(
            first.read(mirror_jobs.INVALID_ENTITY_TABLE), "entity"
        )
    }
    assert invalid_entities == {"", "Bad/../Name"}
    files = mirror_jobs.read_published_table(first, "mirror", "case").inputFiles()
    assert {Path(file).parent.name for file in files} == {"table=mirror.case"}
    with pytest.raises(LookupError):
        mirror_jobs.read_published_table(first, "mirror", "../case")

    account_df = first.read(MIRROR_TABLE).filter("id = 'self'")
    second = first.store.commit(
        lambda change: mirror_jobs.publish_tables(change, account_df)
    )
    assert collect_tuples(
        mirror_jobs.read_published_table(second, "mirror", "account"), "id"
    ) == [("self",)]
    assert second.tables["mirror.case"] == first.tables["mirror.case"]


def test_sandbox_refresh_preserves_production_and_is_idempotent(odd, run):
    _, first = run(mirror_updates.mirror_refresh_sandbox)
    _, second = run(mirror_updates.mirror_refresh_sandbox)
    production = [row for row in odd.tables[MIRROR_TABLE] if not row["sandbox"]]
    sandbox = [
        row | {"sandbox": True} for row in mirror.mirror_refresh_sandbox(odd.tables)
    ]
    expected = [select_columns(row, MIRROR_COLUMNS) for row in production + sandbox]
    for version in (first, second):
        assert_same_rows(collect_rows(version.read(MIRROR_TABLE)), expected)


def test_cascade_delete_only_updates_deletion_flag(odd, run):
    _, version = run(mirror_links.mirror_cascade_delete)
    deleted_keys = set(map(mirror.key_of, mirror.mirror_cascade_delete(odd.tables)))
    expected = [
        row | {"is_deleted": True} if mirror.key_of(row) in deleted_keys else row
        for row in odd.tables[MIRROR_TABLE]
    ]
    assert_same_rows(collect_rows(version.read(MIRROR_TABLE)), expected)


def test_late_request_does_not_revert_repair(spark, tmp_path):
    record = {"sandbox": False, "entity": "case", "id": "A", "last_modified_date": at()}
    seed = write_snapshot(
        tmp_path / "seed", mirror_records=[record | {"properties": '{"a":0}'}]
    )
    mirror_updates.mirror_refresh_sandbox(spark, seed, str(tmp_path))
    for seq in (2, 1):
        body = f'[{{"Id":"A","LastModifiedDate":"2024-02-01T00:00:00Z","b{seq}":0}}]'
        request = seq, at(), True, "case", "POST", body
        requests = spark.createDataFrame([request], SCHEMAS["mirror_requests"])
        Store(spark, tmp_path).commit(
            partial(mirror_jobs.apply_mirror_requests, requests=requests)
        )
    sandbox_row = Store(spark, tmp_path).read(MIRROR_TABLE).filter("sandbox").first()
    assert json.loads(sandbox_row.properties).keys() >= {"a", "b1", "b2"}


def test_interrupted_recovery_resumes_from_last_commit(odd, run, monkeypatch):
    answer_between = recovery.answer_between
    monkeypatch.setattr("syncframe.jobs.extract.POLLS_PER_COMMIT", 1)

    def interrupt_on_later_polls(change, whole, **kwargs):
        if whole.start:
            raise InterruptedError
        answer_between(change, whole=whole, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recovery, "answer_between", interrupt_on_later_polls)
        run(service.service_replay)
    result, _ = run(service.service_replay)
    assert_same_rows(collect_rows(result), expected_rows("service_replay", odd))


def test_dead_letter_rows_retain_all_columns(odd, run):
    _, version = run(feedback.dead_letter_rows)
    columns = (
        " ".join(bodies.COLUMNS["products"])
        + " reports failed_seq failed_at error_text"
    )
    failed_rows = (
        row
        for row in buffers.apply_failure_reports(odd.tables)
        if row["sync_status"] == "failed"
    )
    expected = [
        select_columns(row, columns)
        for row in failed_rows
        if row["entity"] == "products"
    ]
    assert_same_rows(collect_rows(version.read("dead_products")), expected)


def test_reports_read_latest_store_version(odd, run, tmp_path):
    result, _ = run(feedback.report_failures)
    summary_df = queues.backlog_summary(odd.session, str(tmp_path)).filter(
        "grain = 'all'"
    )
    assert (
        summary_df.first().failed_rows
        == result.filter("sync_status = 'failed'").count()
    )
