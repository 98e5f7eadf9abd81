"""Test job sequences on a shared store and edge-case requests against hand-computed results."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit, struct, when

from syncframe.entities import MIRROR_TABLE
from syncframe.jobs.mirror import HISTORY_TABLE, apply_mirror_requests
from syncframe.operators import properties
from syncframe.operators.risk import fit_risk_model, score_risk
from syncframe.plans import feedback, mirror_updates, service, traffic
from syncframe.sources.snapshots import SCHEMAS
from syncframe.sources.store import Store
from tests.model import bodies
from tests.snapshots import NOW, at, collect_tuples, write_snapshot

# The email address is synthetic test data.
CUSTOMER = {
    "heroku_id": 1,
    "shop": "a",
    "email": "1@shop.example",
    "sync_status": "not synced",
}
FAILURE_REPORT = {
    "seq": 1,
    "received_at": NOW,
    "entity": "customer",
    "body": '[{"HerokuId__c":1}]',
}
ACK = {
    "heroku_id": 1,
    "entity": "customer",
    "delivered_modified_date": NOW,
    "acked_at": NOW,
}
POLL = {"as_of": NOW, "entity": "customer"}
ACCOUNT = {"sandbox": False, "entity": "account"}


def make_account(record_id, properties="{}"):
    return ACCOUNT | {
        "id": record_id,
        "last_modified_date": NOW,
        "properties": properties,
    }


def make_request(seq, method, body):
    return ACCOUNT | {
        "seq": seq,
        "received_at": NOW,
        "http_method": method,
        "body": body,
    }


def make_patch_request(seq, record_id, fields):
    body = (
        f'[{{"Id":"{record_id}","LastModifiedDate":"2024-02-01T00:00:00Z",{fields}}}]'
    )
    return make_request(seq, "POST", body)


@pytest.fixture
def runner(spark, tmp_path):
    """Return a factory that takes seed tables and creates a plan runner backed by a shared store."""

    def make_runner(**tables):
        paths = write_snapshot(tmp_path / "seed", **tables), str(tmp_path / "store")
        return lambda plan, *columns, **options: collect_tuples(
            plan(spark, *paths, **options), *columns
        )

    return make_runner


def test_delete_requests_accept_any_json_array_body(runner):
    payloads = [
        '["A",{"IsDeleted":"maybe"}]',
        '["B",{"Id":"x"},{"Id":"x"},[1e999999999]]',
    ]
    run = runner(
        mirror_records=[make_account(record_id) for record_id in "ABC"],
        mirror_requests=[
            make_request(seq, "DELETE", body) for seq, body in enumerate(payloads)
        ],
    )
    assert run(traffic.route_requests, "status_code") == [(204,), (204,)]
    deletion_flags = run(mirror_updates.mirror_delete, "id", "is_deleted")
    assert deletion_flags == [("A", True), ("B", True), ("C", None)]


def test_replay_after_deletes_matches_replay_on_fresh_store(runner):
    run = runner(
        mirror_records=[
            make_account(record_id, '{"b": 1.50, "a": 1}') for record_id in "ABC"
        ],
        mirror_requests=[
            make_request(1, "DELETE", '["A","B"]'),
            make_patch_request(2, "B", '"IsDeleted":false'),
        ],
    )
    run(mirror_updates.mirror_delete, "id")
    columns = "id", "is_deleted", "last_seq", "properties"
    a, b, c = run(mirror_updates.mirror_replay_with_deletes, *columns)
    assert (a[:3], b[:3], c[:3]) == (("A", True, 1), ("B", False, 2), ("C", None, None))
    assert a[3] == c[3] == '{"a":1,"b":1.5}'


def test_handles_deeply_nested_json_and_unpaired_surrogates(runner):
    nested_field = '"deep":' + "[" * 5000 + "]" * 5000
    run = runner(
        mirror_records=[
            make_account("A", f'{{{nested_field},"Name":"a"}}'),
            make_account("B", r'{"Name":"\ud83d"}'),
        ],
        mirror_requests=[
            make_patch_request(1, "C", f'"Name":"c",{nested_field}'),
            make_patch_request(2, "D", '"n":1e999999999'),
        ],
    )
    expected_names = [("A", "a"), ("B", r"\ud83d"), ("C", "c")]
    assert (
        run(mirror_updates.mirror_typed_accounts, "id", "account_name")
        == expected_names[:2]
    )
    properties_by_id = dict(run(mirror_updates.mirror_upsert, "id", "properties"))
    assert (properties_by_id["A"], properties_by_id["B"]) == (
        f'{{"Name":"a",{nested_field}}}',
        r'{"Name":"\ud83d"}',
    )
    assert (
        run(mirror_updates.mirror_typed_accounts, "id", "account_name")
        == expected_names
    )


def test_json_field_extraction_preserves_values_and_skips_python_for_simple_ones(
    spark, monkeypatch
):
    native_values = [
        '"x"',
        '""',
        '"\\u00e9"',
        "true",
        "null",
        "12",
        "-" + "9" * 30,
        '"12"',
    ]
    fallback_values = [
        "1.50",
        "1e2",
        "-0",
        "1e999",
        "-1e-999",
        "[1, 2]",
        '{"a" :1}',
        '"1.5"',
        "9" * 2000,
    ]
    df = spark.createDataFrame(
        [(f'{{"k":1,"k":{v}}}',) for v in native_values + fallback_values], ["text"]
    )

    def collect_fields():
        return [
            row.fields[0]
            for row in properties.with_json_fields(df, "text", ["k"]).collect()
        ]

    expected = [
        bodies.text(bodies.parse(value)) for value in native_values + fallback_values
    ]
    assert collect_fields() == expected
    fallback_marker = struct(
        array(struct(lit(["python"]).alias("fields"))).alias("elements")
    )
    monkeypatch.setattr(
        properties,
        "split_json",
        lambda text, _: when(text.isNotNull(), fallback_marker),
    )
    assert collect_fields() == expected[: len(native_values)] + ["python"] * len(
        fallback_values
    )


def test_single_record_update_reads_only_its_bucket_even_when_late(spark, tmp_path):
    seed = write_snapshot(
        tmp_path / "seed", mirror_records=[make_account(f"R{n}") for n in range(40)]
    )
    store = Store(spark, tmp_path / "store", seed)

    def commit_requests(*requests):
        batch_df = spark.createDataFrame(list(requests), SCHEMAS["mirror_requests"])
        return store.commit(partial(apply_mirror_requests, requests=batch_df))

    version = commit_requests(
        *(make_patch_request(10 + n, f"R{n}", '"a":1') for n in range(40))
    )
    key_df = version.read(MIRROR_TABLE).filter("id = 'R0'")
    region = version.region(MIRROR_TABLE, key_df, ["sandbox", "entity", "id"])
    data_dirs = [seed, *version.paths(MIRROR_TABLE), *version.paths(HISTORY_TABLE)]
    for data_dir in (
        path for path in data_dirs if not path.endswith(f"={region.buckets[0]}")
    ):
        for file in filter(Path.is_file, Path(data_dir).rglob("*.parquet")):
            file.write_text("Corrupted on purpose, so that reading it would fail.")

    commit_requests(make_patch_request(99, "R0", '"b":2'))
    row = (
        commit_requests(make_patch_request(1, "R0", '"a":0,"c":3'))
        .read(MIRROR_TABLE, region)
        .filter("id = 'R0'")
        .first()
    )
    assert row.properties.endswith('"a":1,"b":2,"c":3}') and row.last_seq == 99


def test_failure_report_is_applied_once_across_sync_cycles_and_jobs(runner):
    synced_customer = CUSTOMER | {
        "heroku_id": 2,
        "email": None,
        "sync_status": "synced",
    }
    report = FAILURE_REPORT | {"body": '[{"HerokuId__c":1},{"HerokuId__c":2}]'}
    run = runner(
        buffer_customers=[CUSTOMER, synced_customer],
        failure_reports=[report],
        delivery_acks=[ACK],
    )
    for as_of in (NOW, at(seconds=1)):
        statuses = run(
            feedback.sync_round_trip, "heroku_id", "sync_status", as_of=as_of
        )
        assert statuses == [(1, "retry"), (2, "synced")]
    assert run(feedback.report_failures, "sync_status", "reports") == [("retry", 1)] * 2


def test_replayed_ack_does_not_overwrite_failure_status(runner):
    run = runner(
        buffer_customers=[CUSTOMER],
        failure_reports=[FAILURE_REPORT],
        delivery_acks=[ACK],
    )
    assert run(feedback.acknowledge_deliveries, "sync_status") == [("synced",)]
    assert run(feedback.report_failures, "old_status", "sync_status") == [
        ("synced", "retry")
    ]
    assert run(feedback.acknowledge_deliveries, "sync_status") == [("retry",)]


def test_concurrent_pollers_claim_disjoint_non_null_business_keys(runner):
    emails = ["a", "a", None, "b"]
    run = runner(
        buffer_customers=[
            CUSTOMER | {"heroku_id": n, "email": email}
            for n, email in enumerate(emails)
        ],
        poll_requests=[POLL | {"seq": n, "datalength": n} for n in (1, 2)],
    )
    assert run(service.concurrent_extract_claims, "seq", "heroku_id") == [
        (1, 0),
        (1, 1),
        (2, 3),
    ]


def test_risk_model_handles_high_cardinality_shop_feature(spark):
    orders_df = spark.range(5000).selectExpr(
        "array('shop=' || id) AS traits", "id % 2 = 0 AS bad"
    )
    scored_df = score_risk(orders_df, fit_risk_model(orders_df, "bad"))
    # Allow for a few feature hash collisions between shops with opposite labels.
    assert scored_df.filter("if(bad, risk > 0.51, risk < 0.49)").count() > 0.95 * 5000
