"""Read snapshots: directories with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SYNC_STATE_DDL = (
    "sync_status string, last_modified_date timestamp, last_synced_date timestamp"
)
_REQUEST_DDL = "seq bigint, received_at timestamp"

# Columns required by the jobs. Buffer tables may have additional columns.
SCHEMAS = {
    "buffer_customers": f"""
        heroku_id bigint, shop string, email string, {_SYNC_STATE_DDL}, first_name string,
        last_name string, phone string, country string, accepts_marketing boolean,
        total_spent decimal(12,2), note string""",
    "buffer_products": f"""
        heroku_id bigint, shop string, sku string, {_SYNC_STATE_DDL}, title string,
        product_type string, price decimal(12,2), inventory_quantity int, body_html string""",
    "buffer_orders": f"""
        heroku_id bigint, shop string, id bigint, shopify_id bigint, {_SYNC_STATE_DDL}, email string,
        created_at timestamp, financial_status string, currency string,
        total_price decimal(12,2), note string""",
    "buffer_lineitems": """
        id bigint, order_id bigint, shop string, sku string, title string, quantity int,
        price decimal(12,2)""",
    "mirror_records": """
        sandbox boolean, entity string, id string, created_date timestamp,
        last_modified_date timestamp, properties string, is_deleted boolean""",
    "mirror_requests": f"""
        {_REQUEST_DDL}, sandbox boolean, entity string, http_method string, body string""",
    "webhook_requests": f"{_REQUEST_DDL}, entity string, body string",
    "failure_reports": f"{_REQUEST_DDL}, entity string, body string",
    "delivery_acks": """
        heroku_id bigint, entity string, delivered_modified_date timestamp, acked_at timestamp""",
    "poll_requests": """
        seq bigint, as_of timestamp, entity string, datalength bigint, fromtime timestamp""",
}

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30}


def file_name(table: str) -> str:
    return f"{table}.parquet"


def read_snapshot(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read a snapshot table. Buffer tables keep all their columns; others use the declared schema."""
    reader = (
        spark.read if table.startswith("buffer_") else spark.read.schema(SCHEMAS[table])
    )
    return reader.parquet(f"{snapshot_dir}/{file_name(table)}")


def stream_snapshot(
    spark: SparkSession, snapshot_dir: str, table: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream a log table, limiting each micro-batch to `files_per_batch` files, or 64 GB if unset."""
    size_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _BATCH_SIZE_OPTIONS
    )
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **size_options, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # A file stream rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{snapshot_dir}/{{{file_name(table)}}}")


def repartition_small_input(rows: DataFrame, column: str) -> DataFrame:
    """Repartition newly read input by `column` if it has fewer partitions than there are cores.

    Useful before JSON parsing, which costs far more than the read. Large inputs are unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, column)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
