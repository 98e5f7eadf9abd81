"""Shop webhook processing: buffer upserts and diagnostic reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, nvl2, struct
from pyspark.sql.types import StructType

from syncframe.entities import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    ROW_ID,
    ROW_KEY,
    Entity,
    get_buffer_entities,
    get_buffer_entity,
)
from syncframe.functions.times import MILLISECOND, elapsed_units
from syncframe.jobs.journal import ingest_requests
from syncframe.jobs.webhooks import apply_webhooks
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.joins import lookup_join, rows_missing
from syncframe.operators.requests import (
    check_webhooks,
    extract_webhook_records,
    extract_webhook_edits,
)
from syncframe.operators.scan import running_max, with_running_aggregates
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.timelines import with_ack_time
from syncframe.plans.inputs import (
    get_declared_schemas,
    open_store,
    open_tables,
    union_entities,
    read_log,
)
from syncframe.sources.store import Version


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Upsert customers from webhooks by shop and email, and return the updated table."""
    return _upsert(
        spark, data_dir, store_dir, get_buffer_entity(CUSTOMERS.name, sandbox)
    )


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Upsert products from webhooks by shop and SKU, and return the updated table."""
    return _upsert(
        spark, data_dir, store_dir, get_buffer_entity(PRODUCTS.name, sandbox)
    )


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Upsert orders from webhooks by shop and order ID, and return the updated table."""
    return _upsert(spark, data_dir, store_dir, get_buffer_entity(ORDERS.name, sandbox))


def webhook_product_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    entity: str = PRODUCTS.name,
    schema: str | None = None,
) -> DataFrame:
    """Parse product webhook records using the table's schema, without merging them.

    Pass `entity` to parse another buffer's records, and a DDL `schema` if its columns differ
    from the declared schema.
    """
    store = open_store(spark, data_dir, store_dir)
    target = get_buffer_entity(entity)
    record_schema = (
        StructType.fromDDL(schema) if schema else get_declared_schemas()[target]
    )
    validator = partial(check_webhooks, schemas={target: record_schema})
    requests = filter_by_entity(read_log(store, "webhook_requests"), target)
    journal = f"typed_{target.plural}"
    version = store.commit(
        lambda txn: ingest_requests(txn, journal, requests, validator)
    )
    return extract_webhook_records(version.read(journal), target).select(
        "seq", "pos", "record.*"
    )


def webhook_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find webhook records that overwrite a newer row version, as upserts do not compare dates."""
    tables = open_tables(spark, data_dir)
    key = ["entity", "shop", "business_key"]
    latest_seed = (
        _read_seed_rows(tables)
        .groupBy(*key)
        .agg(F.max("last_modified_date").alias("stored_date"))
    )
    edits = (
        _read_edits(tables)
        .select("seq", "pos", *key, "last_modified_date")
        .dropna(subset=key)
    )
    previous_edit = running_max(struct("seq", "last_modified_date")).before()
    edits_with_previous = with_running_aggregates(
        edits, key, ["seq"], previous=previous_edit
    )
    overwritten_date = nvl2("previous", "previous.last_modified_date", "stored_date")
    return (
        lookup_join(edits_with_previous, latest_seed, key)
        .select(*edits.columns, overwritten_date.alias("overwritten_date"))
        .filter(col("last_modified_date") < col("overwritten_date"))
    )


def webhook_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row IDs that would be shared by multiple rows of a buffer after applying webhooks.

    Failure reports and acks match rows by ID alone, so they would affect every colliding row.
    """
    tables = open_tables(spark, data_dir)
    key = ["entity", "shop", "business_key"]
    seed_rows = _read_seed_rows(tables)
    edits = materialize(_read_edits(tables).select("seq", ROW_ID, *key))
    first_edit_aggs = min_by(ROW_ID, "seq").alias(ROW_ID), F.min("seq").alias("seq")
    new_keys = rows_missing(
        edits.dropna().groupBy(*key).agg(*first_edit_aggs), seed_rows, key
    )
    null_key_edits = edits.filter(isnull("shop") | isnull("business_key"))
    return (
        union_all([seed_rows, new_keys, null_key_edits])
        .groupBy(*ROW_KEY)
        .agg(
            count_if(isnull("seq")).alias("stored_rows"),
            count("seq").alias("inserted_rows"),
            F.min("seq").alias("first_seq"),
        )
        .filter(col("stored_rows") + col("inserted_rows") > 1)
    )


def webhook_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from receiving each shop edit to the CRM acking it or a newer version."""
    tables = open_tables(spark, data_dir)
    edit_cols = ["seq", "pos", *ROW_KEY, "received_at"]
    edits = materialize(_read_edits(tables).select(*edit_cols, "last_modified_date"))
    latency = elapsed_units("received_at", "acked_at", MILLISECOND).alias("latency_ms")
    return with_ack_time(edits, tables.read("delivery_acks")).select(
        *edit_cols, "acked_at", latency
    )


def _upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None, entity: Entity
) -> DataFrame:
    store = open_store(spark, data_dir, store_dir)
    requests = filter_by_entity(read_log(store, "webhook_requests"), entity)
    version = store.commit(
        partial(apply_webhooks, requests=requests, entities=[entity])
    )
    return version.read(entity.table).drop("first_seq")


def _read_seed_rows(tables: Version) -> DataFrame:
    """Read the buffer rows from before any webhook, with column names matching `_read_edits`."""

    def read_entity_seed(entity: Entity) -> DataFrame:
        key = col(entity.key_column).cast("string").alias("business_key")
        df = tables.store.read_seed(entity.table)
        return df.select(ROW_ID, "shop", key, "last_modified_date")

    return union_entities(get_buffer_entities(), read_entity_seed)


def _read_edits(tables: Version) -> DataFrame:
    validated = check_webhooks(
        read_log(tables, "webhook_requests"), get_declared_schemas()
    )
    return extract_webhook_edits(validated, get_buffer_entities())
