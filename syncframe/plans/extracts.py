"""Polls and exports that deliver data to the CRM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    zeroifnull,
)

from syncframe.entities import (
    CUSTOMERS,
    ITEMS_TABLE,
    ORDERS,
    PRODUCTS,
    ROW_ID,
    Entity,
    PollRequest,
    get_buffer_entities,
    get_buffer_entity,
)
from syncframe.functions.names import quoted
from syncframe.functions.status import is_pending
from syncframe.jobs.batches import BATCH_OUTPUT
from syncframe.jobs.extract import (
    PICKS_OUTPUT,
    answer_poll_per_shop,
    extract_with_dependencies,
    build_commit_label,
    serve_poll,
    store_claims,
)
from syncframe.operators.extraction import ID_JOIN_KEY, build_order_queue
from syncframe.operators.frames import materialize, save_measured, union_all
from syncframe.operators.joins import with_match_flag, semi_join
from syncframe.operators.nesting import (
    NESTED_COLUMN,
    document_of,
    get_document_schema,
    build_json_batches,
    nest_children,
)
from syncframe.operators.selection import (
    filter_pending,
    take_within_budget,
    with_delivery_pos,
)
from syncframe.operators.transitions import claim
from syncframe.plans.inputs import (
    DEFAULT_AS_OF,
    open_store,
    open_tables,
    union_entities,
)
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction

DEFAULT_FROM_TIME = datetime(2024, 1, 23, 3, tzinfo=UTC)


def extract_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    limit: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 0,
    from_time: datetime | None = None,
) -> DataFrame:
    """Claim up to `limit` pending customers (all by default) and deliver them as JSON.

    Returns the batch with each row's `delivery_pos`.
    """
    entity = get_buffer_entity(CUSTOMERS.name, sandbox)
    poll = PollRequest(as_of, limit, lease_hours, from_time)
    return _number_batch_rows(
        serve_poll(open_store(spark, data_dir, store_dir), entity, poll).output(
            BATCH_OUTPUT
        )
    )


def extract_customer_page(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the routine customer poll: `extract_customers` with a limit of 500."""
    return extract_customers(spark, data_dir, store_dir, limit=500)


def extract_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    limit: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 0,
    from_time: datetime | None = None,
) -> DataFrame:
    """Claim up to `limit` pending products (all by default) and deliver them as JSON.

    Returns the batch with each row's `delivery_pos`.
    """
    poll = PollRequest(as_of, limit, lease_hours, from_time)
    entity = get_buffer_entity(PRODUCTS.name, sandbox)
    return _number_batch_rows(
        serve_poll(open_store(spark, data_dir, store_dir), entity, poll).output(
            BATCH_OUTPUT
        )
    )


def extract_product_quarter(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `extract_products` as a bulk poll, limited to a quarter of the table's row count."""
    limit = open_tables(spark, data_dir).read(PRODUCTS.table).count() // 4
    return extract_products(spark, data_dir, store_dir, limit=limit)


def extract_modified_since(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    from_time: datetime = DEFAULT_FROM_TIME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Claim and deliver the pending customers and products modified at or after `from_time`."""
    store = open_store(spark, data_dir, store_dir)
    poll = PollRequest(as_of, from_time=from_time)
    entities = [
        get_buffer_entity(entity.name, sandbox) for entity in (CUSTOMERS, PRODUCTS)
    ]
    versions = run_in_parallel(
        spark, [partial(serve_poll, store, e, poll) for e in entities]
    )

    def get_delivered_rows(entity: Entity) -> DataFrame:
        batch_df = versions[entities.index(entity)].output(BATCH_OUTPUT)
        business_key = col(entity.key_column).alias("business_key")
        return batch_df.select(
            ROW_ID, "shop", business_key, "sync_status", "last_modified_date"
        )

    return _number_batch_rows(
        union_entities(entities, get_delivered_rows), by=["entity"]
    )


def extract_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    budget: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 0,
    from_time: datetime | None = None,
    match_on: Sequence[str] = ID_JOIN_KEY,
) -> DataFrame:
    """Claim and deliver whole orders, up to `budget` order and item rows (unlimited by default).

    Returns each delivered order with its status before and after the claim, a `picked` flag for
    whether it was selected directly, and its item ids.
    """
    store = open_store(spark, data_dir, store_dir)
    entity = get_buffer_entity(ORDERS.name, sandbox)
    poll = PollRequest(as_of, budget, lease_hours, from_time)
    version = serve_poll(store, entity, poll, match_on=match_on)
    selected_df = version.output(PICKS_OUTPUT)
    id_columns = [ROW_ID, "shop", "id", "shopify_id"]
    item_ids = array_join(col("items.id").cast("array<string>"), ",").alias("item_ids")
    batch_df = version.output(BATCH_OUTPUT).select(
        *id_columns, "last_modified_date", "sync_status", item_ids
    )
    sent_df = _number_batch_rows(batch_df).withColumn("sent_status", col("sync_status"))
    claimed_df = claim(sent_df, selected_df, entity.key)
    return with_match_flag(claimed_df, selected_df, [ROW_ID], "picked").select(
        "delivery_pos",
        *id_columns,
        col("sent_status").alias("sync_status"),
        col("sync_status").alias("stored_status"),
        "picked",
        "item_ids",
    )


def extract_order_share(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `extract_orders` as a bulk poll, using the table's row count as the budget."""
    budget = open_tables(spark, data_dir).read(ORDERS.table).count()
    return extract_orders(spark, data_dir, store_dir, budget=budget)


def extract_orders_unlimited(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 0,
) -> DataFrame:
    """Claim and deliver the whole order backlog.

    Returns one row per delivered order and item; an order without items has `item_pos` 0.
    """
    store = open_store(spark, data_dir, store_dir)
    entity = get_buffer_entity(ORDERS.name, sandbox)
    documents_df = serve_poll(
        store, entity, PollRequest(as_of, lease_hours=lease_hours)
    ).output(BATCH_OUTPUT)
    item_pos = zeroifnull(col("_index") + 1).cast("int")
    return documents_df.select(
        "*", posexplode_outer("items").alias("_index", "item")
    ).select(
        ROW_ID,
        "shop",
        "id",
        "sync_status",
        item_pos.alias("item_pos"),
        col("item.id").alias("item_id"),
        "item.sku",
        "item.quantity",
        "item.price",
    )


def extract_orders_per_shop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Extract orders with a separate budget per shop, so a large shop cannot starve the others.

    Each shop's budget is its order count. Returns the selected orders with their weights.
    """
    store = open_store(spark, data_dir, store_dir)
    entity = get_buffer_entity(ORDERS.name, sandbox)
    budgets_df = (
        store.read(entity.table).groupBy("shop").agg(count(lit(1)).alias("budget"))
    )
    step = partial(
        answer_poll_per_shop, orders=entity, poll=PollRequest(as_of), budgets=budgets_df
    )
    selected_df = store.commit(
        step, build_commit_label(f"extract-per-shop-{entity.table}", as_of)
    ).output(PICKS_OUTPUT)
    return selected_df.select(
        ROW_ID, "shop", "id", "sync_status", "weight", "running_weight"
    )


def extract_order_bundles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    budget: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 0,
    from_time: datetime | None = None,
) -> DataFrame:
    """Extract orders together with the pending customers and products they depend on in the CRM.

    `budget` and `from_time` apply only to the orders. Returns every delivered row with its status
    before and after the claim.
    """
    poll = PollRequest(as_of, budget, lease_hours, from_time)
    entities = get_buffer_entities(sandbox)
    order_entity = get_buffer_entity(ORDERS.name, sandbox)

    def extract_bundles(txn: Transaction) -> None:
        pre_claim_dfs = {entity: txn.read(entity.table) for entity in entities}
        selected_dfs = extract_with_dependencies(txn, order_entity, poll)

        def get_status_transitions(entity: Entity) -> DataFrame:
            join_key = ID_JOIN_KEY if entity == order_entity else entity.key
            sent_df = semi_join(pre_claim_dfs[entity], selected_dfs[entity], join_key)
            sent_df = sent_df.withColumn("old_status", col("sync_status"))
            stored_status = col("sync_status").alias("stored_status")
            claimed_df = claim(sent_df, selected_dfs[entity], entity.key)
            return claimed_df.select(ROW_ID, "shop", "old_status", stored_status)

        txn.attach("statuses", union_entities(entities, get_status_transitions))

    label = build_commit_label(f"bundle-{order_entity.table}", poll)
    return (
        open_store(spark, data_dir, store_dir)
        .commit(extract_bundles, label)
        .output("statuses")
    )


def extract_recent_bundles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `extract_order_bundles` from `DEFAULT_FROM_TIME`, using the order count as the budget."""
    budget = open_tables(spark, data_dir).read(ORDERS.table).count()
    return extract_order_bundles(
        spark, data_dir, store_dir, budget=budget, from_time=DEFAULT_FROM_TIME
    )


def claimed_order_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = 0.75,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Claim `share` of the backlog by weight and return all orders with a `claimed` flag."""

    def claim_orders(txn: Transaction) -> None:
        orders_df = txn.read(ORDERS.table)
        queue_df = build_order_queue(
            orders_df, txn.read(ITEMS_TABLE), PollRequest(as_of)
        )
        queue_df, backlog_metrics = save_measured(
            queue_df, materialize, weight=F.sum("weight")
        )
        budget = int((backlog_metrics["weight"] or 0) * share)
        selected_df = txn.attach(PICKS_OUTPUT, take_within_budget(queue_df, budget))
        store_claims(txn, ORDERS, selected_df)

    label = build_commit_label("claim-orders", share, as_of)
    version = open_store(spark, data_dir, store_dir).commit(claim_orders, label)
    return with_match_flag(
        version.read(ORDERS.table), version.output(PICKS_OUTPUT), ORDERS.key, "claimed"
    )


def order_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export every order as one JSON line with its items nested, to reload the CRM."""
    store = open_store(spark, data_dir, store_dir)
    nested_df = nest_children(store.read(ORDERS.table), store.read(ITEMS_TABLE))
    item_count = zeroifnull(col(NESTED_COLUMN)["count"]).alias("item_count")
    document = document_of(nested_df).alias("document")
    documents_df = materialize(nested_df.select(ROW_ID, item_count, document))
    json_lines_df = documents_df.select("document")
    schema = get_document_schema(nested_df)
    store.commit(lambda txn: txn.attach("documents", json_lines_df, json_of=schema))
    return documents_df


def customer_json_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 50,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Batch each shop's pending customers into JSON arrays of `size` rows, or ``[]`` if none."""
    customers_df = open_tables(spark, data_dir).read(CUSTOMERS.table)
    empty_batches_df = (
        customers_df.groupBy("shop")
        .agg(count_if(is_pending(as_of)).alias("row_count"))
        .filter(col("row_count") == 0)
        .withColumns({"batch_no": lit(1), "body": lit("[]")})
    )
    return union_all(
        [
            build_json_batches(filter_pending(customers_df, as_of), size, by=["shop"]),
            empty_batches_df,
        ]
    )


def _number_batch_rows(batch_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `delivery_pos` to a delivered batch, placing it right after the leading `by` columns."""
    other_columns = map(quoted, batch_df.drop(*by).columns)
    return with_delivery_pos(batch_df, by).select(*by, "delivery_pos", *other_columns)
