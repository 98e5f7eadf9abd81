"""Test poll output: documents, claims, and table state after interrupted or concurrent commits."""

import json
import threading
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import create_map, lit

from syncframe.entities import CUSTOMERS, ORDERS, PollRequest, get_buffer_entity
from syncframe.jobs.batches import BATCH_OUTPUT, get_batch_paths, receipts
from syncframe.jobs.extract import answer_in_turn, answer_poll, serve_poll
from syncframe.jobs.webhooks import apply_webhooks
from syncframe.operators import nesting
from syncframe.operators.extraction import SHOP_ID_JOIN_KEY, select_orders
from syncframe.plans import extracts
from syncframe.session import run_in_parallel
from syncframe.sources.snapshots import SCHEMAS
from syncframe.sources.store import Transaction, Store
from tests.model import buffers
from tests.snapshots import (
    NOW,
    add_file,
    assert_same_rows,
    at,
    collect_rows,
    collect_tuples,
    write_snapshot,
)


def customer(number, status="not synced", **columns):
    # Email addresses are synthetic test data.
    row = {"heroku_id": number, "shop": "a", "email": f"{number}@shop.example"}
    return (
        row
        | {"sync_status": status, "last_modified_date": at(hours=number - 9)}
        | columns
    )


def order(number, status="not synced", **columns):
    return customer(number, status, **{"id": number, "shopify_id": number} | columns)


def read_lines(output_dir):
    files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for file in files for line in file.read_text("utf-8").split("\n") if line
    ]


def collect_statuses(rows):
    return dict(collect_tuples(rows, "heroku_id", "sync_status"))


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: Store(
        spark, tmp_path / "store", write_snapshot(tmp_path / "seed", **tables)
    )


@pytest.mark.parametrize("entity", [CUSTOMERS, ORDERS], ids=lambda entity: entity.name)
def test_documents_and_updated_table_match_reference_model(odd, tmp_path, entity):
    expected_rows = buffers.copy_buffers(odd.tables)[entity.name]
    get_order_items = buffers.build_order_items_lookup(odd.tables)
    poll = {"entity": entity.name, "as_of": NOW, "datalength": 90, "fromtime": None}
    expected_batch = buffers.claim_batch(expected_rows, poll, get_order_items)
    if entity == ORDERS:
        expected_batch = [
            row | {"items": get_order_items(row) or None} for row in expected_batch
        ]

    version = serve_poll(
        Store(odd.session, tmp_path, odd.folder), entity, PollRequest(NOW, 90)
    )
    assert read_lines(version.output_path(BATCH_OUTPUT)) == [
        buffers.document(row) for row in expected_batch
    ]
    assert_same_rows(collect_rows(version.read(entity.table)), expected_rows)


def test_batches_are_partitioned_by_shop_in_delivery_order(odd, tmp_path):
    selected_df = extracts.extract_orders_per_shop(
        odd.session, odd.folder, str(tmp_path)
    )
    partition_dirs = Path(
        Store(odd.session, tmp_path).latest().output_path(BATCH_OUTPUT)
    ).glob("shop_folder=*")
    batches = [
        [json.loads(line) for line in read_lines(path)] for path in partition_dirs
    ]
    assert all(len({row["shop"] for row in batch}) == 1 for batch in batches)
    assert all(batch == buffers.sort_by_delivery_order(batch) for batch in batches)
    assert {row["heroku_id"] for batch in batches for row in batch} == collect_statuses(
        selected_df
    ).keys()


def test_batch_budget_never_splits_or_skips_an_order(store_of):
    order_ids = [1, 1, 3, 3, 3, 3]
    store = store_of(
        buffer_orders=[order(number) for number in (1, 2, 3, 4)],
        buffer_lineitems=[
            {"id": i, "shop": "a", "order_id": o} for i, o in enumerate(order_ids)
        ],
    )
    tables = store.read(ORDERS.table), store.read("buffer_lineitems")
    counts_by_budget = {
        n: select_orders(*tables, PollRequest(NOW, n))[0].count()
        for n in (0, 2, 4, 8, 9)
    }
    assert counts_by_budget == {0: 0, 2: 0, 4: 2, 8: 2, 9: 3}
    pairs = collect_tuples(
        nesting.join_children(*tables).filter("heroku_id < 3"), "heroku_id", "item.id"
    )
    assert pairs == [(1, 0), (1, 1), (2, None)]


def test_each_order_is_one_json_line_regardless_of_size(store_of):
    order_ids = [1, *[2] * 100_001, 3]
    store = store_of(
        buffer_orders=[order(3), order(2), order(1)],
        buffer_lineitems=[
            {"id": -i, "shop": "a", "order_id": o} for i, o in enumerate(order_ids)
        ],
    )
    version = serve_poll(store, ORDERS, PollRequest(NOW))
    small, large, _ = documents = list(
        map(json.loads, read_lines(version.output_path(BATCH_OUTPUT)))
    )
    assert [document["heroku_id"] for document in documents] == [1, 2, 3]
    assert [item["id"] for item in large["items"]] == list(range(-100_001, 0))
    assert list(large) == list(small) and list(large["items"][0]) == list(
        small["items"][0]
    )


def test_small_poll_materializes_only_candidate_line_items(store_of):
    store = store_of(
        buffer_orders=[order(number) for number in range(8)],
        buffer_lineitems=[{"id": i, "shop": "a", "order_id": i} for i in range(8)],
    )
    all_items_df = store.read("buffer_lineitems")
    selected_df, items_df = select_orders(
        store.read(ORDERS.table), all_items_df, PollRequest(NOW, 3)
    )
    assert (selected_df.count(), items_df.count()) == (1, 3)
    assert not {*selected_df.inputFiles(), *items_df.inputFiles()} & set(
        all_items_df.inputFiles()
    )


def test_each_logged_poll_has_output_directory_even_when_empty(store_of):
    store = store_of(buffer_customers=[customer(2), customer(1)])
    polls = {-1: PollRequest(NOW, 0), 2: PollRequest(NOW)}
    version = store.commit(partial(answer_in_turn, entity=CUSTOMERS, polls=polls))
    lines = {
        seq: read_lines(path)
        for seq, path in get_batch_paths(version, CUSTOMERS).items()
    }
    assert all(
        Path(path).is_dir() for path in get_batch_paths(version, CUSTOMERS).values()
    )
    assert lines[-1] == [] and [json.loads(line)["heroku_id"] for line in lines[2]] == [
        1,
        2,
    ]


@pytest.mark.parametrize("plan", ["customers", "products", "orders", "order_bundles"])
def test_unlimited_poll_returns_all_rows_at_or_after_from_time(spark, store_of, plan):
    rows = [order(number, sku=str(number)) for number in range(600)]
    seed = store_of(**{f"buffer_{plan.replace('_bundle', '')}": rows}).seed
    assert (
        getattr(extracts, f"extract_{plan}")(spark, seed, from_time=NOW).count() == 591
    )


def test_shop_scoped_join_key_excludes_orders_from_other_shops(store_of):
    store = store_of(buffer_orders=[order(1), order(2, "failed", id=1, shop="b")])
    assert collect_statuses(
        serve_poll(store, ORDERS, PollRequest(NOW)).output(BATCH_OUTPUT)
    ).keys() == {1, 2}
    version = serve_poll(store, ORDERS, PollRequest(NOW), match_on=SHOP_ID_JOIN_KEY)
    assert collect_statuses(version.output(BATCH_OUTPUT)).keys() == {1}


def test_empty_backlog_writes_empty_batch_and_leaves_table_unchanged(store_of):
    version = serve_poll(
        store_of(buffer_orders=[order(1, "failed")]), ORDERS, PollRequest(NOW)
    )
    assert (
        Path(version.output_path(BATCH_OUTPUT)).is_dir()
        and read_lines(version.output_path(BATCH_OUTPUT)) == []
    )
    assert collect_statuses(version.read(ORDERS.table)) == {1: "failed"}


def test_reading_corrupt_batch_raises_instead_of_returning_nulls(store_of):
    version = serve_poll(
        store_of(buffer_customers=[customer(1)]), CUSTOMERS, PollRequest(NOW)
    )
    Path(version.output_path(BATCH_OUTPUT), "part-x").write_text(
        '{"heroku_'
    )  # Intentionally malformed JSON.
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        version.output(BATCH_OUTPUT).collect()


def test_interruption_after_batch_write_claims_no_rows_and_retry_delivers_batch(
    store_of, monkeypatch
):
    store = store_of(buffer_customers=[customer(1), customer(2)])
    poll = PollRequest(NOW, 1)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "update", raise_interrupted)
        serve_poll(store, CUSTOMERS, poll)
    assert collect_statuses(store.read(CUSTOMERS.table)) == {
        1: "not synced",
        2: "not synced",
    }
    for _ in range(2):
        assert collect_statuses(
            serve_poll(store, CUSTOMERS, poll).output(BATCH_OUTPUT)
        ) == {1: "syncing"}
        assert collect_statuses(store.read(CUSTOMERS.table)) == {
            1: "syncing",
            2: "not synced",
        }


def test_concurrent_polls_and_webhook_commit_without_lost_updates(spark, store_of):
    store = store_of(buffer_customers=[customer(number) for number in range(8)])
    body = '{"heroku_id":7,"shop":"a","email":"7@shop.example","sync_status":"edited"}'
    webhook_df = spark.createDataFrame(
        [(1, NOW, "customer", body)], SCHEMAS["webhook_requests"]
    )
    poll = PollRequest(NOW, 2, lease_hours=24)
    steps = [
        partial(answer_poll, entity=CUSTOMERS, poll=poll),
        partial(
            answer_in_turn, entity=CUSTOMERS, polls={1: poll, 2: poll}, exclusive=True
        ),
        partial(apply_webhooks, requests=webhook_df, entities=[CUSTOMERS]),
    ]
    commit_barrier = threading.Barrier(len(steps), timeout=120)

    def run_with_barrier(step, txn):
        step(txn)
        if txn.number == 0:
            commit_barrier.wait()

    single_poll_version, multi_poll_version, _ = run_in_parallel(
        spark, [partial(store.commit, partial(run_with_barrier, s)) for s in steps]
    )
    batches = [
        single_poll_version.output(BATCH_OUTPUT),
        receipts(multi_poll_version, CUSTOMERS),
    ]
    assert sorted(
        row.heroku_id for batch_df in batches for row in batch_df.collect()
    ) == list(range(6))
    expected_statuses = dict.fromkeys(range(6), "syncing") | {
        6: "not synced",
        7: "edited",
    }
    assert collect_statuses(store.read(CUSTOMERS.table)) == expected_statuses


def test_sandbox_uses_separate_buffer_tables(spark, store_of):
    store = store_of(buffer_customers=[customer(1)])
    add_file(
        store.seed, "buffer_sandbox_customers", [customer(2)], like=CUSTOMERS.table
    )
    batch_df = extracts.extract_customers(
        spark, store.seed, store.root.location, sandbox=True
    )
    assert collect_statuses(batch_df) == {2: "syncing"}
    assert list(store.latest().tables) == ["buffer_sandbox_customers"]


def test_extra_columns_are_preserved_in_documents_and_tables(spark, store_of):
    item = {"id": 5, "shop": "a", "order_id": 1}
    store = store_of(buffer_orders=[order(1)], buffer_lineitems=[item])
    extra_columns = {"gift.wrap": create_map(lit("paper"), lit(2)), "weight": lit(0.5)}

    def add_extra_columns(txn):
        for table in (ORDERS.table, "buffer_lineitems"):
            txn.write(table, txn.read(table).withColumns(extra_columns))

    store.commit(add_extra_columns)
    version = serve_poll(store, ORDERS, PollRequest(NOW, 2))
    [document] = map(json.loads, read_lines(version.output_path(BATCH_OUTPUT)))
    for row in (document, *document["items"]):
        assert (row["gift.wrap"], row["weight"]) == ({"paper": 2}, 0.5)
    assert version.read(ORDERS.table).columns[-2:] == list(extra_columns)


@pytest.mark.parametrize("limit", [-1, 1.5, "10", True])
def test_limit_must_be_a_non_negative_integer(limit):
    with pytest.raises(ValueError, match="non-negative integer"):
        PollRequest(NOW, limit)


def test_rejects_unknown_entity_name():
    with pytest.raises(ValueError, match="unknown buffer entity"):
        get_buffer_entity("customer; --")
