"""Data quality checks for buffer rows that would sync incorrectly, twice or not at all."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    nullifzero,
    regexp_replace,
    translate,
    trim,
    when,
)

from syncframe.entities import (
    CUSTOMERS,
    ITEMS_TABLE,
    ORDERS,
    ROW_ID,
    ROW_KEY,
    Entity,
    get_buffer_entities,
)
from syncframe.functions.status import is_pending
from syncframe.operators.extraction import ID_JOIN_KEY
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.graph import connected_components
from syncframe.operators.joins import with_match_flag, lookup_join, rows_missing
from syncframe.operators.nesting import with_child_aggregates
from syncframe.plans.inputs import (
    DEFAULT_AS_OF,
    open_store,
    open_tables,
    union_entities,
    written,
)


def buffer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buffer rows whose keys break claims or upserts, with one row per `problem`.

    Detects null keys, duplicate keys, keys that differ only in case or surrounding spaces, and
    order ids reused across shops. `other_rows` is the number of conflicting rows.
    """
    tables = open_tables(spark, data_dir)

    def read_keys(entity: Entity) -> DataFrame:
        value = col(entity.key_column).cast("string")
        key_columns = value.alias("value"), _normalize_text(value).alias("folded")
        return tables.read(entity.table).select(ROW_ID, "shop", *key_columns)

    def unpivot_problems(rows: DataFrame, **problems: Column) -> DataFrame:
        counts = map_from_arrays(lit(list(problems)), array(*problems.values()))
        return rows.select(
            *ROW_KEY, explode(counts).alias("problem", "other_rows")
        ).dropna()

    keys = union_entities(get_buffer_entities(), read_keys)
    keys = _with_peer_counts(keys, ["entity", "shop", "folded"], "value")
    order_ids = _with_peer_counts(
        union_entities([ORDERS], lambda entity: tables.read(entity.table)),
        ["id"],
        "shop",
    )
    null_key_marker = when(isnull("shop") | isnull("value"), 0)
    return union_all(
        [
            unpivot_problems(
                keys,
                null_key=null_key_marker,
                repeated_key=col("alike"),
                near_key=col("unlike"),
            ),
            unpivot_problems(order_ids, id_in_other_shop=col("unlike")),
        ]
    )


def order_claim_mismatches(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report orders that a poll of the full backlog would select, claim and deliver inconsistently.

    Orders are claimed by business key but delivered by `id`. If either is null or duplicated,
    an order is delivered repeatedly without being claimed, or claimed but never delivered.
    """
    orders = open_tables(spark, data_dir).read(ORDERS.table)
    is_selected = is_pending(as_of).eqNullSafe(True).alias("picked")
    rows = orders.select(
        ROW_ID, "shop", "id", ORDERS.key_column, "sync_status", is_selected
    )
    selected_orders = rows.filter("picked")
    rows = with_match_flag(rows, selected_orders, ORDERS.key, "claimed")
    rows = with_match_flag(rows, selected_orders, ID_JOIN_KEY, "delivered")
    return rows.filter("picked != claimed OR picked != delivered")


def orphan_line_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine line items that have no matching order and would therefore never be delivered."""
    store = open_store(spark, data_dir, store_dir)
    orders = store.read(ORDERS.table).select("shop", col("id").alias("order_id"))
    orphans = rows_missing(store.read(ITEMS_TABLE), orders, ["shop", "order_id"])
    reason = (
        when(isnull("shop") | isnull("order_id"), "null_key")
        .when(col("id_exists"), "other_shop")
        .otherwise("no_order")
    )
    orphans = with_match_flag(orphans, orders, ["order_id"], "id_exists").withColumn(
        "reason", reason
    )
    quarantined = written(store, "orphan_line_items", orphans.drop("id_exists"))
    return quarantined.select("id", "order_id", "shop", "reason")


def incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose items do not sum to the total, e.g. due to missing or duplicate items."""
    tables = open_tables(spark, data_dir)
    amount = col("quantity") * col("price")
    orders = with_child_aggregates(
        tables.read(ORDERS.table).select(ROW_ID, "shop", "id", "total_price"),
        tables.read(ITEMS_TABLE),
        item_count=count(lit(1)),
        item_total=F.sum(amount).cast("decimal(38,2)"),
        unpriced=bool_or(amount.isNull()),
    )
    problem = (
        when(isnull("item_count"), "no_items")
        .when(isnull("total_price") | col("unpriced"), "unpriced")
        .when(col("item_total") < col("total_price"), "short")
        .when(col("item_total") > col("total_price"), "over")
    )
    return (
        orders.withColumns(
            {"item_count": coalesce("item_count", lit(0)), "problem": problem}
        )
        .filter(isnotnull("problem"))
        .drop("unpriced")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that share an email or a phone number, directly or transitively.

    Rows with the same email are first merged into one node. Nodes that share a phone number are
    then linked to their minimum node id, so a common value forms a star graph, not a clique.
    """
    customers = open_tables(spark, data_dir).read(CUSTOMERS.table)
    contacts = customers.select(
        ROW_ID,
        "shop",
        nullif(_normalize_text(col("email")), lit("")).alias("email"),
        nullif(regexp_replace("phone", "[^0-9]", ""), lit("")).alias("phone"),
    )
    email_nodes = contacts.groupBy("email").agg(F.min(ROW_ID).alias("node"))
    nodes = lookup_join(contacts, email_nodes, ["email"]).withColumn(
        "node", coalesce("node", ROW_ID)
    )
    nodes = materialize(nodes.drop("email"))
    shared_phones = (
        nodes.groupBy("phone")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter(col("b") < col("last"))
    )
    edges = lookup_join(nodes, shared_phones, ["phone"], "inner").select(
        col("node").alias("a"), "b"
    )
    group_id = coalesce("component", "node").alias("group_id")
    members = lookup_join(nodes, connected_components(edges), ["node"])
    members = materialize(members.select(ROW_ID, "shop", group_id))
    groups = members.groupBy("group_id").agg(
        count(lit(1)).alias("group_size"), count_distinct("shop").alias("shop_count")
    )
    return lookup_join(members.drop("shop"), groups, ["group_id"])


def _normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def _with_peer_counts(
    rows: DataFrame, group: list[str], variant_column: str
) -> DataFrame:
    """Count other rows in the group that match (`alike`) or differ (`unlike`) on `variant_column`.

    Zero counts are returned as null. Rows with a null in `group` or `variant_column` get null
    counts and are not counted for other rows.
    """
    variant_counts = (
        rows.dropna(subset=[*group, variant_column])
        .groupBy(*group, variant_column)
        .count()
    )
    duplicate_groups = (
        variant_counts.groupBy(*group)
        .agg(F.sum("count").alias("size"))
        .filter(col("size") > 1)
    )
    peer_counts = lookup_join(variant_counts, duplicate_groups, group, "inner").select(
        *group,
        variant_column,
        nullifzero(col("count") - 1).alias("alike"),
        nullifzero(col("size") - col("count")).alias("unlike"),
    )
    return lookup_join(rows, peer_counts, [*group, variant_column])
