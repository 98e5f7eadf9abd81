"""Maintenance jobs: archive old orders, requeue stuck rows and recover rejected records."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, isnull, lit, when

from syncframe.entities import (
    ENTITY_NAMES,
    LINE_ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_ID,
    Entity,
    get_buffer_entities,
    get_buffer_entity,
    buffer_table,
)
from syncframe.functions.objects import written_elements
from syncframe.jobs.extract import build_commit_label
from syncframe.operators.frames import save_scratch, union_all
from syncframe.operators.joins import rows_missing
from syncframe.operators.requests import (
    check_failure_reports,
    check_mirror_requests,
    check_webhooks,
    get_rejected_requests,
    webhook_keys,
)
from syncframe.operators.salvage import validate_elements, rebuild_requests
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.transitions import get_latest_acks
from syncframe.operators.upkeep import (
    ACTION,
    CAUSE,
    PLACE,
    with_item_destination,
    with_order_destination,
    requeue_stranded,
)
from syncframe.plans.inputs import (
    get_declared_schemas,
    open_store,
    union_entities,
    read_log,
)
from syncframe.plans.traffic import LOG_TABLES
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, BucketSelection

DEFAULT_ARCHIVE_BEFORE = datetime(2024, 1, 1, tzinfo=UTC)
DESTINATION_COLUMNS = ("entity", "row_id", "shop", "place")


def archive_settled_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    before: datetime = DEFAULT_ARCHIVE_BEFORE,
) -> DataFrame:
    """Move old synced orders and their items to the ``_archive`` tables.

    Later polls are unaffected. Returns the destination (`place`) of every order and item:
    'archive', 'buffer', or 'both' for an archived item that a buffered order still references.
    """
    orders = get_buffer_entity(ORDERS.name, sandbox)
    items_table = buffer_table(LINE_ITEMS, sandbox)

    def archive(txn: Transaction) -> None:
        orders_df = save_scratch(with_order_destination(txn.read(orders.table), before))
        items_df = with_item_destination(txn.read(items_table), orders_df)
        should_archive = col(PLACE) != "buffer"
        should_retain = col(PLACE) != "archive"
        retained_orders = orders_df.filter(should_retain).drop(PLACE)
        items_to_archive = items_df.filter(should_archive).drop(PLACE)
        if txn.has(f"{items_table}_archive"):
            items_to_archive = rows_missing(
                items_to_archive, txn.read(f"{items_table}_archive"), ["id"]
            )
        destinations = union_all(
            df.select(lit(name), id_col, "shop", PLACE).toDF(*DESTINATION_COLUMNS)
            for name, df, id_col in [
                (ORDERS.name, orders_df, ROW_ID),
                (LINE_ITEMS, items_df, "id"),
            ]
        )
        writes = [
            partial(
                txn.add,
                f"{orders.table}_archive",
                orders_df.filter(should_archive).drop(PLACE),
            ),
            partial(txn.add, f"{items_table}_archive", items_to_archive),
            partial(
                txn.write,
                orders.table,
                retained_orders,
                region=BucketSelection(orders.key),
            ),
            partial(txn.write, items_table, items_df.filter(should_retain).drop(PLACE)),
            partial(txn.attach, "places", destinations),
        ]
        run_in_parallel(spark, writes)

    label = build_commit_label(f"archive-{orders.table}", before)
    return (
        open_store(spark, data_dir, store_dir).commit(archive, label).output("places")
    )


def requeue_stranded_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Requeue stuck rows that no poll would select, unless the CRM already has their version.

    Returns every buffer row, with the reason it was stuck (`cause`) and the `action` taken.
    """
    entities = get_buffer_entities(sandbox)

    def repair(txn: Transaction) -> None:
        latest_acks = get_latest_acks(txn.read("delivery_acks"))

        def requeue_rows(entity: Entity, buffer: DataFrame) -> DataFrame:
            return requeue_stranded(
                buffer, filter_by_entity(latest_acks, entity), entity.key
            )

        def build_report(entity: Entity) -> DataFrame:
            outcome_cols = col(CAUSE).alias("cause"), col(ACTION).alias("action")
            df = requeue_rows(entity, txn.read(entity.table))
            return df.select(ROW_ID, *outcome_cols, "sync_status", "last_synced_date")

        def update_buffer(entity: Entity) -> None:
            txn.update(
                entity.table,
                lambda df: requeue_rows(entity, df).drop(CAUSE, ACTION),
                entity.key,
            )

        attach_report = partial(
            txn.attach, "rows", union_entities(entities, build_report)
        )
        writes = [
            attach_report,
            *(partial(update_buffer, entity) for entity in entities),
        ]
        run_in_parallel(spark, writes)

    return open_store(spark, data_dir, store_dir).commit(repair).output("rows")


def salvage_refused_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild rejected requests from their valid records so that they pass validation.

    Writes them to ``salvaged_requests``, invalid elements to ``faulty_elements``, and requests that
    cannot be split to ``unsalvaged_requests``. Returns the validation result for each element.
    """
    store = open_store(spark, data_dir, store_dir)
    entity = col("entity")
    # Per log: (validator, predicate for requests that contain records, ID field, record key).
    rules = {
        "mirror": (
            check_mirror_requests,
            col("http_method") == "POST",
            "Id",
            get("records.Id", 0),
        ),
        "webhook": (
            partial(check_webhooks, schemas=get_declared_schemas()),
            entity.isin(PRODUCTS.name, ORDERS.name),
            ROW_ID,
            get(coalesce(webhook_keys(PRODUCTS), webhook_keys(ORDERS)), 0),
        ),
        "failure": (
            check_failure_reports,
            entity.isin(*ENTITY_NAMES),
            "HerokuId__c",
            lit(None),
        ),
    }

    def split_requests(source: str) -> tuple[DataFrame, DataFrame]:
        validator, has_records, *id_and_key = rules[source]
        raw_elements = written_elements(when(has_records, col("body")))
        rejected = get_rejected_requests(validator(read_log(store, LOG_TABLES[source])))
        rejected = save_scratch(
            rejected.withColumns({"source": lit(source), "parts": raw_elements})
        )
        elements = save_scratch(validate_elements(rejected, validator, *id_and_key))
        return elements, rejected.filter(isnull("parts"))

    def salvage(txn: Transaction) -> None:
        by_source = run_in_parallel(
            spark, [partial(split_requests, source) for source in rules]
        )
        elements, unsplittable = map(union_all, zip(*by_source))
        results = elements.select(
            "source", "seq", "pos", "record_id", "fault", "resend_no"
        )
        writes = [
            partial(txn.write, "salvaged_requests", rebuild_requests(elements)),
            partial(txn.write, "faulty_elements", elements.filter("fault IS NOT NULL")),
            partial(txn.write, "unsalvaged_requests", unsplittable.drop("parts")),
            partial(txn.attach, "verdicts", results),
        ]
        run_in_parallel(spark, writes)

    return store.commit(salvage).output("verdicts")
