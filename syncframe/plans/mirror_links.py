"""Links between mirror records: accounts to parents, and orders and cases to related records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from syncframe.entities import MIRROR_KEY, MIRROR_TABLE
from syncframe.jobs.mirror import mirror_layout, record_repairs
from syncframe.operators.frames import materialize
from syncframe.operators.graph import find_roots, find_nearest_origins
from syncframe.operators.joins import with_match_flag, lookup_join, semi_join
from syncframe.operators.mirror import is_live, soft_delete
from syncframe.operators.properties import with_json_fields
from syncframe.plans.inputs import read_deletion_ids, open_store, open_tables
from syncframe.sources.snapshots import repartition_small_input
from syncframe.sources.store import Transaction

# Maps each foreign key property to the entity it references.
LINK_TARGETS = {"ParentId": "account", "AccountId": "account", "OrderId": "order"}


def mirror_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links from live records to missing or deleted records."""
    mirror_df = open_tables(spark, data_dir).read(MIRROR_TABLE)
    targets_df = mirror_df.select(
        struct(*MIRROR_KEY).alias("target"), is_live().alias("is_live")
    )
    problem = when(isnull("is_live"), "missing").when(~col("is_live"), "deleted")
    return (
        lookup_join(_extract_links(mirror_df.filter(is_live())), targets_df, ["target"])
        .withColumns({"target_id": col("target.id"), "problem": problem})
        .filter(isnotnull("problem"))
        .select("node.*", "property_name", "target_id", "problem")
    )


def mirror_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root ancestor and depth, so that a reload can send parents first."""
    mirror_df = open_tables(spark, data_dir).read(MIRROR_TABLE)
    accounts_df = mirror_df.filter(col("entity") == "account")
    nodes_df = accounts_df.select(struct(*MIRROR_KEY).alias("node"))
    edges_df = _extract_links(accounts_df, ["ParentId"]).select(
        "node", col("target").alias("parent")
    )
    roots_df = find_roots(
        materialize(semi_join(edges_df, nodes_df.toDF("parent"), ["parent"]))
    )
    in_cycle = col("in_loop").eqNullSafe(True)
    return lookup_join(nodes_df, roots_df, ["node"]).select(
        "node.sandbox",
        "node.id",
        when(~in_cycle, coalesce("root.id", "node.id")).alias("root_id"),
        when(~in_cycle, coalesce("depth", lit(0))).cast("int").alias("depth"),
        in_cycle.alias("in_loop"),
    )


def mirror_cascade_delete(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cascade soft deletes to all direct and transitive dependents of deleted records.

    Returns the deleted records with their hop count to the nearest directly deleted record.
    """

    def cascade_deletes(txn: Transaction) -> None:
        mirror_df = txn.read(MIRROR_TABLE)
        origins_df = (
            with_match_flag(mirror_df, read_deletion_ids(txn), MIRROR_KEY, "listed")
            .filter(col("is_deleted") | col("listed"))
            .select(struct(*MIRROR_KEY).alias("node"), col("id").alias("origin"))
        )
        # Long chains stay within one entity, so prefer same-entity edges for path shortcutting.
        is_cross_entity = col("node.entity") != col("target.entity")
        edges_df = _extract_links(mirror_df).select(
            "node", "target", is_cross_entity.alias("rank")
        )
        reachable_df = find_nearest_origins(origins_df, edges_df).select(
            "node.*", col("hops").cast("int"), col("origin").alias("origin_id")
        )
        deleted_df = txn.attach("deleted", reachable_df)
        txn.update(
            MIRROR_TABLE,
            partial(soft_delete, ids=deleted_df),
            MIRROR_KEY,
            mirror_layout(),
        )
        record_repairs(txn, deleted_df.filter(col("hops") > 0))

    return (
        open_store(spark, data_dir, store_dir).commit(cascade_deletes).output("deleted")
    )


def _extract_links(
    mirror: DataFrame, properties: Sequence[str] = tuple(LINK_TARGETS)
) -> DataFrame:
    """Return one row per link, with the `node` and `target` keys and the `property_name`."""

    def build_link(index: int, name: str) -> Column:
        entity = lit(LINK_TARGETS[name]).alias("entity")
        target = struct("sandbox", entity, col("fields")[index].alias("id"))
        return struct(lit(name).alias("property_name"), target.alias("target"))

    links = array(*(build_link(index, name) for index, name in enumerate(properties)))
    return (
        with_json_fields(
            repartition_small_input(mirror, "id"), "properties", properties
        )
        .select(struct(*MIRROR_KEY).alias("node"), inline(links))
        .filter(isnotnull("target.id"))
    )
