"""Audit the mirror for consistency internally and with its sandbox, change log and buffers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_values,
    map_zip_with,
    struct,
    when,
)

from syncframe.entities import (
    CUSTOMERS,
    MIRROR_KEY,
    MIRROR_TABLE,
    PRODUCTS,
    ROW_ID,
    Entity,
)
from syncframe.functions.objects import json_type, json_to_map
from syncframe.functions.status import SYNCED
from syncframe.functions.values import as_rounded_long
from syncframe.operators.frames import union_all
from syncframe.operators.mirror import (
    ENVELOPE_COLUMNS,
    is_live,
    full_outer_join_mirrors,
)
from syncframe.operators.mirror_history import explode_property_map, with_property_map
from syncframe.operators.properties import with_json_fields
from syncframe.operators.requests import ENVELOPE_FIELDS
from syncframe.plans.inputs import change_records, open_tables, union_entities
from syncframe.sources.snapshots import repartition_small_input

# Maps each typed column to its source property.
ENVELOPE_PROPERTIES = {
    "created_date": "CreatedDate",
    "last_modified_date": "LastModifiedDate",
    "is_deleted": "IsDeleted",
}

# Maps each buffer to its mirror entity and the property that holds its business key.
BUFFER_MIRROR_MAPPING = {
    CUSTOMERS: ("account", "Email__c"),
    PRODUCTS: ("product", "Sku__c"),
}


def mirror_envelope_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find typed columns that differ from their source properties after patches and deletions."""
    mirror_df = repartition_small_input(
        open_tables(spark, data_dir).read(MIRROR_TABLE), "id"
    )

    def build_finding(index: int, name: str) -> Column:
        raw_value = col("fields")[index]
        column = col(name)
        parsed_value = ENVELOPE_FIELDS[ENVELOPE_PROPERTIES[name]](raw_value)
        problem = (
            when(raw_value.isNotNull() & parsed_value.isNull(), "unreadable")
            .when(column.eqNullSafe(parsed_value), None)
            .when(column.isNull(), "column_null")
            .when(raw_value.isNull(), "property_null")
            .otherwise("different")
        )
        return struct(lit(name).alias("column_name"), problem.alias("problem"))

    findings = array(
        *(build_finding(index, name) for index, name in enumerate(ENVELOPE_PROPERTIES))
    )
    parsed_df = with_json_fields(
        mirror_df, "properties", list(ENVELOPE_PROPERTIES.values())
    )
    return parsed_df.select(*MIRROR_KEY, inline(findings)).filter(isnotnull("problem"))


def mirror_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each mirror table's property names and JSON types, flagging those changes add."""
    tables = open_tables(spark, data_dir)
    input_dfs = repartition_small_input(
        tables.read(MIRROR_TABLE), "id"
    ), change_records(tables, with_properties=True)
    property_key = ["sandbox", "entity", "property_name"]
    profile_df = (
        explode_property_map(with_property_map(union_all(input_dfs)))
        .groupBy(*property_key, json_type("value_json").alias("json_type"))
        .agg(
            count_if(isnull("seq")).alias("stored_rows"),
            count("seq").alias("change_records"),
            F.min("seq").alias("first_seq"),
        )
    )
    # Each window partition has at most six rows, one per JSON type.
    name_is_stored = F.max("stored_rows").over(Window.partitionBy(*property_key)) > 0
    drift = when(col("stored_rows") > 0, "known").when(name_is_stored, "new_type")
    return profile_df.withColumn("drift", drift.otherwise("new_name"))


def mirror_sandbox_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sandbox with production, counting the columns and properties that differ."""
    mirror_df = open_tables(spark, data_dir).read(MIRROR_TABLE)
    in_sandbox = col("sandbox")
    joined_df = full_outer_join_mirrors(
        mirror_df.filter(in_sandbox), mirror_df.filter(~in_sandbox), ["entity", "id"]
    )
    sandbox = col("held")
    production = col("given")
    # Only pairs whose raw JSON differs need to be parsed.
    is_same_json = sandbox["properties"] == production["properties"]
    property_maps = [
        json_to_map(when(~is_same_json, side["properties"]))
        for side in (sandbox, production)
    ]
    match_flags = map_values(
        map_zip_with(*property_maps, lambda _, a, b: a.eqNullSafe(b))
    )
    property_diff_count = when(is_same_json, 0).otherwise(
        array_size(array_remove(match_flags, True))
    )
    column_diff_count = sum(
        (~sandbox[name].eqNullSafe(production[name])).cast("int")
        for name in ENVELOPE_COLUMNS
    )
    diff_counts = {
        "differing_columns": when(is_same_json.isNotNull(), column_diff_count),
        "differing_properties": property_diff_count,
    }
    finding = (
        when(sandbox.isNull(), "production_only")
        .when(production.isNull(), "sandbox_only")
        .when(sum(map(col, diff_counts)) == 0, "equal")
        .otherwise("different")
    )
    return joined_df.withColumns(diff_counts).select(
        "entity", "id", finding.alias("finding"), *diff_counts
    )


def buffer_mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each synced customer and product has exactly one mirror row with the same key."""
    tables = open_tables(spark, data_dir)
    mirror_df = repartition_small_input(
        tables.read(MIRROR_TABLE).filter(~col("sandbox") & is_live()), "id"
    )

    def reconcile_entity(entity: Entity) -> DataFrame:
        mirror_entity, key_property = BUFFER_MIRROR_MAPPING[entity]
        records_df = mirror_df.filter(col("entity") == mirror_entity)
        mirror_summary_df = (
            with_json_fields(records_df, "properties", ["HerokuId__c", key_property])
            .groupBy(as_rounded_long(col("fields")[0]).alias(ROW_ID))
            .agg(
                count(lit(1)).alias("mirror_rows"),
                F.min("id").alias("mirror_id"),
                F.min(col("fields")[1]).alias("mirror_key"),
            )
            .filter(isnotnull(ROW_ID))
        )
        buffer_row = struct("sync_status", col(entity.key_column).alias("key")).alias(
            "row"
        )
        finding = (
            when(isnull("row"), "no_buffer_row")
            .when(col("mirror_rows") > 1, "duplicated")
            .when(isnull("mirror_rows") & (col("row.sync_status") == SYNCED), "missing")
            .when(isnull("mirror_rows"), "not_sent")
            .when(~col("mirror_key").eqNullSafe(col("row.key")), "key_differs")
            .otherwise("match")
        )
        mirror_row_count = coalesce("mirror_rows", lit(0)).alias("mirror_rows")
        joined_df = (
            tables.read(entity.table)
            .select(ROW_ID, buffer_row)
            .join(mirror_summary_df, ROW_ID, "full")
        )
        return joined_df.select(
            ROW_ID, mirror_row_count, "mirror_id", finding.alias("finding")
        )

    return union_entities(list(BUFFER_MIRROR_MAPPING), reconcile_entity)
