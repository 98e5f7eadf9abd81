"""Validation of raw request bodies and parsing into typed rows.

Each ``check_*`` function returns one row per request and adds `reason`, `element_count` and the
typed records. Any failed check rejects the whole request: `reason` is set and the other added
columns are null. Validation is done per row, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from syncframe.entities import ENTITY_NAMES, PROVENANCE_COLUMNS, ROW_ID, Entity
from syncframe.functions.objects import split_json
from syncframe.functions.values import (
    as_flag,
    as_instant,
    as_rounded_long,
    as_text,
    as_type,
)
from syncframe.operators.frames import with_pushdown_barrier

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Rejection reasons in priority order. If several apply, the first is reported.
REJECTION_REASONS = (
    "bad_route",
    "bad_json",
    "bad_shape",
    "missing_id",
    "bad_value",
    "repeated_key",
)

# CRM record fields that a mirror table also stores as columns.
ENVELOPE_FIELDS: FieldParsers = {
    "Id": as_text,
    "CreatedDate": as_instant,
    "LastModifiedDate": as_instant,
    "IsDeleted": as_flag,
}
# Failure report fields holding the buffer row id and the error message.
FAILURE_FIELDS: FieldParsers = {"HerokuId__c": as_rounded_long, "Error__c": as_text}


def check_mirror_requests(
    requests: DataFrame, with_properties: bool = False
) -> DataFrame:
    """Validate upserts (POST: an array of records) and deletions (DELETE: an array of ids).

    Unless `with_properties` is set, each record keeps only the fields in `ENVELOPE_FIELDS`.
    """
    is_post = col("http_method") == "POST"
    is_delete = col("http_method") == "DELETE"
    field_names = list(ENVELOPE_FIELDS)
    parsed = with_pushdown_barrier(
        requests, split_json("body", field_names, with_properties or is_delete)
    )
    records = col("records")
    has_overflow = array_contains("elements.overflows", True)
    checks = {
        "bad_route": ~(is_post | is_delete),
        "bad_shape": (col("shape") != "array") | (is_post & _has_non_object()),
        "missing_id": is_post & _has_missing_field(field_names.index("Id")),
        "bad_value": is_post
        & (_has_invalid_value(records, field_names, field_names[1:]) | has_overflow),
        "repeated_key": is_post & _has_duplicate_key(records["Id"]),
    }
    typed_records = _cast_elements(field_names, ENVELOPE_FIELDS, keep=["text"])
    return _with_validation_result(parsed, {"records": typed_records}, checks)


def check_failure_reports(reports: DataFrame) -> DataFrame:
    """Validate failure reports and deduplicate those logged more than once under the same `seq`."""
    field_names = list(FAILURE_FIELDS)
    parsed = with_pushdown_barrier(reports, split_json("body", field_names))
    checks = {
        "bad_route": ~col("entity").isin(*ENTITY_NAMES),
        "bad_shape": col("shape") != "array",
        "bad_value": _has_invalid_value(col("records"), field_names, field_names[:1]),
    }
    validated = _with_validation_result(
        parsed, {"records": _cast_elements(field_names, FAILURE_FIELDS)}, checks
    )
    return validated.dropDuplicates(["seq"])


def check_webhooks(
    requests: DataFrame, schemas: Mapping[Entity, StructType]
) -> DataFrame:
    """Validate shop webhooks and cast their records to each entity's table schema.

    Missing fields become null and unknown fields are dropped. Requests for an entity that is
    not in `schemas` are rejected as ``bad_route``.
    """
    parsers_by_entity = {
        entity: _build_column_parsers(schema) for entity, schema in schemas.items()
    }
    field_names = list(
        dict.fromkeys(
            name for parsers in parsers_by_entity.values() for name in parsers
        )
    )
    typed_columns = {}
    checks = {"bad_route": ~col("entity").isin([e.name for e in schemas])}
    for entity, parsers in parsers_by_entity.items():
        matches_entity = col("entity") == entity.name
        typed_columns[_records_column_name(entity)] = when(
            matches_entity, _cast_elements(field_names, parsers)
        )
        for reason, condition in _build_webhook_checks(
            entity, field_names, parsers
        ).items():
            checks[reason] = when(matches_entity, condition).otherwise(
                checks.get(reason)
            )
    return _with_validation_result(
        with_pushdown_barrier(requests, split_json("body", field_names)),
        typed_columns,
        checks,
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their original log columns and `reason`."""
    output_columns = validated.columns[: validated.columns.index("reason") + 1]
    return validated.filter(isnotnull("reason")).select(*output_columns)


def explode_records(
    validated: DataFrame, records: Column | str, *keep: str
) -> DataFrame:
    """Explode valid requests into one row per record: `seq`, 0-based `pos`, `keep`, `record`."""
    exploded = posexplode(when(isnull("reason"), _to_column(records))).alias(
        "pos", "record"
    )
    return validated.select("seq", *keep, exploded).select(
        "seq", "pos", *keep, "record"
    )


def mirror_rows(validated: DataFrame) -> DataFrame:
    """Extract the records of valid upserts into the mirror's columns; `properties` is as sent."""
    return _explode_mirror_records(validated, "POST").select(
        "seq",
        "pos",
        "received_at",
        "sandbox",
        "entity",
        col("record.Id").alias("id"),
        col("record.CreatedDate").alias("created_date"),
        col("record.LastModifiedDate").alias("last_modified_date"),
        col("record.IsDeleted").alias("is_deleted"),
        col("record.text").alias("properties"),
    )


def extract_deletion_ids(validated: DataFrame) -> DataFrame:
    """Extract the ids from valid deletion requests; a JSON null becomes a null `id`."""
    deletions = _explode_mirror_records(validated, "DELETE")
    return deletions.withColumn("id", col("record.text")).drop("record")


def extract_failure_ids(validated: DataFrame) -> DataFrame:
    """Extract the row id, if any, and error text from each element of valid failure reports."""
    failure_columns = {
        ROW_ID: col("record.HerokuId__c"),
        "error_text": col("record.Error__c"),
    }
    elements = explode_records(validated, "records", "received_at", "entity")
    return elements.withColumns(failure_columns).drop("record")


def extract_webhook_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Extract the records of an entity's valid webhooks as structs typed by its table schema."""
    return explode_records(validated, _records_column_name(entity), "received_at")


def webhook_keys(entity: Entity) -> Column:
    """Encode each validated webhook record's business key as a string; null if any part is null."""

    def encode_key(record: Column) -> Column:
        shop, value = (record[name].cast("string") for name in entity.key)
        return concat(length(shop).cast("string"), lit(":"), shop, value)

    return transform(_records_column_name(entity), encode_key)


def extract_webhook_edits(
    validated: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Extract the row id, business key and modification date of every record in valid webhooks."""

    def build_edits(entity: Entity) -> Column:
        return transform(
            _records_column_name(entity),
            lambda record: struct(
                record[ROW_ID].alias(ROW_ID),
                record["shop"].alias("shop"),
                record[entity.key_column].cast("string").alias("business_key"),
                record["last_modified_date"].alias("last_modified_date"),
            ),
        )

    edits = explode_records(
        validated, coalesce(*map(build_edits, entities)), "received_at", "entity"
    )
    return edits.select("*", "record.*").drop("record")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _records_column_name(entity: Entity) -> str:
    return f"{entity.name}_records"


def _explode_mirror_records(validated: DataFrame, method: str) -> DataFrame:
    requests = validated.filter(col("http_method") == method)
    return explode_records(requests, "records", "received_at", "sandbox", "entity")


def _build_column_parsers(schema: StructType) -> FieldParsers:
    return {
        column.name: (
            as_text
            if column.dataType.typeName() == "string"
            else partial(as_type, target=column.dataType)
        )
        for column in schema
        if column.name not in PROVENANCE_COLUMNS
    }


def _build_webhook_checks(
    entity: Entity, field_names: list[str], parsers: FieldParsers
) -> dict[str, Column]:
    records = col(_records_column_name(entity))
    expected_shape = "object" if entity.sent_singly else "array"
    fields_to_check = [
        name for name, parser in parsers.items() if parser is not as_text
    ]
    return {
        "bad_shape": (col("shape") != expected_shape) | _has_non_object(),
        "missing_id": _has_missing_field(field_names.index(ROW_ID)),
        "bad_value": _has_invalid_value(records, field_names, fields_to_check),
        "repeated_key": _has_duplicate_key(webhook_keys(entity)),
    }


def _cast_elements(
    field_names: list[str], parsers: FieldParsers, keep: Sequence[str] = ()
) -> Column:
    """Cast each element to a typed struct. `field_names` is in the order passed to `split_json`."""

    def cast_element(element: Column) -> Column:
        raw_values = element["fields"]
        values = [
            parser(raw_values[field_names.index(name)]).alias(name)
            for name, parser in parsers.items()
        ]
        return struct(*values, *(element[field].alias(field) for field in keep))

    return transform("elements", cast_element)


def _has_invalid_value(
    records: Column, field_names: list[str], fields_to_check: Sequence[str]
) -> Column:
    def has_failed_cast(element: Column, record: Column) -> Column:
        raw_values = element["fields"]
        failed_casts = (
            isnotnull(raw_values[field_names.index(name)]) & isnull(record[name])
            for name in fields_to_check
        )
        return reduce(or_, failed_casts)

    return array_contains(zip_with("elements", records, has_failed_cast), True)


def _has_missing_field(index: int) -> Column:
    return exists("elements", lambda element: isnull(element["fields"][index]))


def _has_non_object() -> Column:
    return array_contains("elements.is_object", False)


def _has_duplicate_key(keys: Column) -> Column:
    """Check for duplicate non-null keys. Use string keys: Spark hashes strings, but not structs."""
    non_null_keys = array_compact(keys)
    return array_size(array_distinct(non_null_keys)) < array_size(non_null_keys)


def _with_validation_result(
    parsed: DataFrame, typed_columns: dict[str, Column], checks: dict[str, Column]
) -> DataFrame:
    checks = checks | {"bad_json": isnull("shape")}
    reason = coalesce(
        *(when(checks[name], name) for name in REJECTION_REASONS if name in checks)
    )
    validated = with_pushdown_barrier(
        parsed.withColumns(typed_columns), struct(reason.alias("reason"))
    )
    payload = {"element_count": array_size("elements")} | {
        name: col(name) for name in typed_columns
    }
    return validated.select(
        *parsed.drop("shape", "elements").columns,
        "reason",
        *(when(isnull("reason"), value).alias(name) for name, value in payload.items()),
    )
