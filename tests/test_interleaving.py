"""Test polls interleaved with other requests: hand-computed results and materialized row counts."""

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from syncframe.operators.joins import prefilter_by_keys
from syncframe.plans.service import serve_both_environments, service_replay
from tests.snapshots import add_file, at, collect_tuples, write_snapshot

ORDER = {"shop": "a", "sync_status": "not synced", "last_modified_date": at(days=1)}
ORDERS = [ORDER | {"heroku_id": n, "id": n, "shopify_id": n} for n in range(50)]
POLLS = [
    {"seq": n, "as_of": at(hours=n), "entity": "orders", "datalength": 2}
    for n in (1, 3, 5)
]
FAILURE_REPORT = {
    "seq": 2,
    "received_at": at(hours=2),
    "entity": "orders",
    "body": '[{"HerokuId__c":2}]',
}


@pytest.fixture
def copied_rows(spark, monkeypatch):
    """Record the row count of each scratch table that contains full order records."""
    row_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        write_parquet(writer, path)
        df = spark.read.parquet(path)
        if "financial_status" in df.columns:
            row_counts.append(df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_replay_copies_only_referenced_rows_between_polls(spark, tmp_path, copied_rows):
    tables = {
        "buffer_orders": ORDERS,
        "poll_requests": POLLS,
        "failure_reports": [FAILURE_REPORT],
    }
    result_df = service_replay(spark, write_snapshot(tmp_path, **tables))
    delivered = collect_tuples(
        result_df.filter("target = 'batch.orders'"), "poll_seq", "row_id"
    )
    assert delivered == [(1, "0"), (1, "1"), (3, "3"), (3, "4"), (5, "5"), (5, "6")]
    assert copied_rows == [1] * len(POLLS)


def test_mixed_stream_copies_only_referenced_rows_between_polls(
    spark, tmp_path, copied_rows
):
    seed = write_snapshot(tmp_path / "seed", buffer_orders=ORDERS)
    for name in ("customers", "products", "orders", "lineitems"):
        add_file(seed, f"buffer_sandbox_{name}", [], like=f"buffer_{name}")
    requests = [poll | {"kind": "poll", "received_at": poll["as_of"]} for poll in POLLS]
    requests.append(FAILURE_REPORT | {"kind": "report"})
    lines = (
        json.dumps(request | {"sandbox": False}, default=datetime.isoformat)
        for request in requests
    )
    (tmp_path / "crm_requests").mkdir()
    (tmp_path / "crm_requests" / "landed.json").write_text("\n".join(lines))

    result_df = serve_both_environments(spark, seed, str(tmp_path)).filter(
        "deliveries + reports > 0"
    )
    expected = [(n, "retry", 0) if n == 2 else (n, "syncing", 1) for n in range(7)]
    assert (
        collect_tuples(result_df, "heroku_id", "sync_status", "deliveries") == expected
    )
    assert copied_rows == [1] * len(POLLS)


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)
    candidate_ids, excluded_ids = (
        [row.id for row in split_df.collect()]
        for split_df in prefilter_by_keys(df, keys_df, ["id"])
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert set(range(0, 10_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 1100
    int_keys_df = keys_df.select(keys_df.id.cast("int"))
    assert prefilter_by_keys(df, int_keys_df, ["id"])[1].isEmpty()
