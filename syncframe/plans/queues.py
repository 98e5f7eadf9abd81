"""Backlog reports: pending rows, queue positions and blockers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from syncframe.entities import (
    CUSTOMERS,
    ITEMS_TABLE,
    ORDERS,
    PRODUCTS,
    ROW_ID,
    Entity,
    PollRequest,
)
from syncframe.functions.status import (
    FAILED,
    RETRY,
    STATUSES,
    SYNCING,
    is_pending,
    pending_reason,
)
from syncframe.operators.extraction import build_order_queue
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.joins import lookup_join
from syncframe.operators.nesting import with_child_aggregates
from syncframe.operators.packing import pack_in_order
from syncframe.operators.scan import running_row_number, with_running_aggregates, total
from syncframe.operators.selection import (
    PRIORITY_ORDER,
    filter_pending,
    running_weight,
    with_delivery_pos,
)
from syncframe.plans.inputs import DEFAULT_AS_OF, read_all_buffers, open_tables


def pending_with_lease(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lease_hours: float = 6,
) -> DataFrame:
    """Return pending buffer rows with their `reason`, expiring claims after `lease_hours`."""
    pending = filter_pending(
        read_all_buffers(open_tables(spark, data_dir)), as_of, lease_hours
    )
    return pending.withColumn("reason", pending_reason(as_of, lease_hours)).drop(
        "last_synced_date"
    )


def queue_positions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each pending row's position in its buffer queue, shop queue and delivery order."""
    df = filter_pending(read_all_buffers(open_tables(spark, data_dir)), as_of).drop(
        "last_synced_date"
    )
    df = with_running_aggregates(
        df, ["entity"], PRIORITY_ORDER, queue_pos=running_row_number()
    )
    df = with_running_aggregates(
        df, ["entity", "shop"], ["queue_pos"], shop_pos=running_row_number()
    )
    return with_delivery_pos(df, ["entity"]).drop("last_modified_date")


def backlog_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count rows by sync state per shop, per entity and overall.

    `stuck_rows` counts rows that have not failed but will never be selected by a poll.
    """
    status = col("sync_status")
    modified_date = col("last_modified_date")
    conditions = {
        "total_rows": lit(True),
        "pending_rows": is_pending(as_of),
        "retry_rows": status == RETRY,
        "failed_rows": status == FAILED,
        "stuck_rows": ~status.isin(*STATUSES)
        | ((status == SYNCING) & modified_date.isNull()),
    }
    shop_counts = materialize(
        read_all_buffers(open_tables(spark, data_dir))
        .groupBy("entity", "shop")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(when(conditions["pending_rows"], modified_date)).alias(
                "oldest_pending"
            ),
        )
    )
    rollup_aggs = [coalesce(F.sum(name), lit(0)).alias(name) for name in conditions]
    rollup_aggs.append(F.min("oldest_pending").alias("oldest_pending"))
    grains = {
        "shop": shop_counts,
        "entity": shop_counts.groupBy("entity").agg(*rollup_aggs),
        "all": shop_counts.agg(*rollup_aggs),
    }
    return union_all(
        df.select(lit(name).alias("grain"), "*") for name, df in grains.items()
    )


def order_running_weights(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each pending order's `running_weight`, the minimum budget needed to include it."""
    queue = running_weight(_read_weighted_orders(spark, data_dir, as_of))
    return queue.select(ROW_ID, "shop", "id", "weight", "queue_pos", "running_weight")


def oversized_order_blockers(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = 100,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return pending orders that individually exceed `budget`, with the backlog each one blocks.

    A blocker's backlog covers the orders between it and the next blocker.
    """
    is_oversized = col("weight") > budget
    queue = with_running_aggregates(
        _read_weighted_orders(spark, data_dir, as_of),
        (),
        PRIORITY_ORDER,
        queue_pos=running_row_number(),
        blockers=total(is_oversized.cast("int")),
    )
    blocker = struct(ROW_ID, "shop", "id", "weight", "queue_pos")
    return (
        queue.filter(col("blockers") > 0)
        .groupBy("blockers")
        .agg(
            F.max(when(is_oversized, blocker)).alias("blocker"),
            count_if(~is_oversized).alias("orders_behind"),
            F.sum(when(is_oversized, 0).otherwise(col("weight"))).alias(
                "weight_behind"
            ),
        )
        .select("blocker.*", "orders_behind", "weight_behind")
    )


def drain_order_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = 200,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Assign each pending order to a delivery batch, assuming every poll succeeds.

    If needed, the budget is raised to the maximum order weight so that no order blocks the queue.
    """
    queue = running_weight(_read_weighted_orders(spark, data_dir, as_of))
    batches = pack_in_order(
        queue.select(ROW_ID, "weight", "queue_pos", "running_weight"), budget
    )
    return batches.select(ROW_ID, "batch_no", "batch_pos", "weight", "batch_weight")


def order_dependency_check(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each pending order's customer and products are already synced to the CRM."""
    tables = open_tables(spark, data_dir)

    def with_synced_flag(df: DataFrame, entity: Entity) -> DataFrame:
        """Add the `arrived` flag, which is null if no entity row matches the join key."""
        any_synced = bool_or(isnotnull("last_synced_date")).alias("arrived")
        synced_flags = tables.read(entity.table).groupBy(*entity.key).agg(any_synced)
        return lookup_join(df, synced_flags, entity.key)

    is_synced = col("arrived")
    count_aggs = {
        "item_count": count(lit(1)),
        "unknown_items": count_if(is_synced.isNull()),
        "waiting_items": count_if(~is_synced),
    }
    orders = with_synced_flag(
        filter_pending(tables.read(ORDERS.table), as_of), CUSTOMERS
    )
    items = with_synced_flag(tables.read(ITEMS_TABLE), PRODUCTS)
    customer_state = (
        when(isnull("email"), "no_email")
        .when(is_synced.isNull(), "unknown")
        .when(is_synced, "arrived")
        .otherwise("waiting")
    )
    dependencies = with_child_aggregates(orders, items, **count_aggs).select(
        ROW_ID,
        customer_state.alias("customer_state"),
        *(coalesce(name, lit(0)).alias(name) for name in count_aggs),
    )
    items_ready = col("unknown_items") + col("waiting_items") == 0
    return dependencies.withColumn(
        "ready", (col("customer_state") == "arrived") & items_ready
    )


def _read_weighted_orders(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    orders = tables.read(ORDERS.table)
    items = tables.read(ITEMS_TABLE)
    return build_order_queue(orders, items, PollRequest(as_of))
