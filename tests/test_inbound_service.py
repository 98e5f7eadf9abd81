"""Webhooks and failure reports that land in separate batches, with results worked out by hand."""

import json

from pyspark.sql.functions import udf

from syncframe.plans.service import serve_inbound_requests
from syncframe.sources.landing import read_payloads, write_payloads
from syncframe.sources.store import Store
from syncframe.streaming.runner import start_batch_query
from tests.snapshots import add_file, at, collect_tuples, write_snapshot


def make_request(hour, records):
    body = json.dumps(records)
    return {
        "seq": hour,
        "received_at": at(hours=hour),
        "entity": "products",
        "body": body,
    }


def webhook(hour, sku, row_id):
    return make_request(
        hour, [{"heroku_id": row_id, "shop": "a", "sku": sku, "sync_status": "synced"}]
    )


def make_failure_report(hour, *row_ids):
    return make_request(hour, [{"HerokuId__c": row_id} for row_id in row_ids])


def test_late_requests_take_their_place_among_those_of_earlier_batches(spark, tmp_path):
    seed = write_snapshot(tmp_path / "seed")

    def land(**logs):
        for log, requests in logs.items():
            add_file(seed, log, requests)
        state = serve_inbound_requests(spark, seed, str(tmp_path / "store"))
        return collect_tuples(state, "record_key", "heroku_id", "sync_status")

    webhooks = [webhook(5, "x", 1), webhook(6, "y", 3), webhook(7, "z", 4)]
    state = land(
        webhook_requests=webhooks,
        failure_reports=[make_failure_report(1, 2), make_failure_report(8, 2, 4)],
    )
    assert state == [("x", 1, "synced"), ("y", 3, "synced"), ("z", 4, "retry")]

    # x turns out to have had id 2, and takes the one failure that came after its last webhook.
    # The late failure of y came before its webhook, which has overwritten it.
    reports = [make_failure_report(4, 3), make_failure_report(9, 4)]
    state = land(webhook_requests=[webhook(2, "x", 2)], failure_reports=reports)
    assert state == [("x", 2, "retry"), ("y", 3, "synced"), ("z", 4, "failed")]


def test_landed_lines_are_read_once_however_often_a_job_uses_them(spark, tmp_path):
    seed = write_snapshot(
        tmp_path / "seed", failure_reports=[make_failure_report(n, 1) for n in range(5)]
    )
    store = Store(spark, str(tmp_path / "store"), seed)
    landing = str(tmp_path / "landing")
    write_payloads(store.read("failure_reports"), landing)
    reads = spark.sparkContext.accumulator(0)

    @udf("long")
    def counted(seq):
        reads.add(1)
        return seq

    def apply(change, batch):
        for table in ("one", "other"):
            change.add(table, batch)

    stream = read_payloads(spark, landing, "failure_reports", streaming=True)
    start_batch_query(
        store, "copy", stream.withColumn("seq", counted("seq")), apply
    ).awaitTermination()
    assert reads.value == store.read("one").count() == store.read("other").count() == 5
