"""Request routing and traffic metrics: volume, latency and skew."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from syncframe.entities import MIRROR_KEY
from syncframe.functions.times import (
    HOUR,
    SECOND,
    elapsed_units,
    period_number,
    to_utc_date,
    truncate_to_utc_hour,
)
from syncframe.jobs.routing import ROUTED_TABLE, route
from syncframe.operators.frames import materialize
from syncframe.operators.requests import check_failure_reports
from syncframe.plans.inputs import (
    change_records,
    get_declared_schemas,
    open_store,
    open_tables,
    read_log,
)

LOG_TABLES = {
    "mirror": "mirror_requests",
    "webhook": "webhook_requests",
    "failure": "failure_reports",
}

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# An HLL sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def route_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate logged requests, route them by target table and quarantine invalid ones."""
    store = open_store(spark, data_dir, store_dir)
    logs = {source: read_log(store, log) for source, log in LOG_TABLES.items()}
    routed = store.commit(
        partial(route, logs=logs, schemas=get_declared_schemas())
    ).read(ROUTED_TABLE)
    return routed.select(
        "source", "seq", "target", "status_code", "reason", "element_count"
    )


def failure_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    factor: int = 4,
    at_least: int = 5,
) -> DataFrame:
    """Count hourly failures per entity and flag spikes against the mean of the previous `hours`."""
    reports = check_failure_reports(
        read_log(open_tables(spark, data_dir), "failure_reports")
    )
    distinct_id_count = array_size(array_distinct(array_compact("records.HerokuId__c")))
    hourly = (
        reports.groupBy(
            "entity", truncate_to_utc_hour("received_at").alias("hour_start")
        )
        .agg(F.sum(distinct_id_count).alias("failures"))
        .filter(col("failures") > 0)
    )
    # With one row per entity and hour, window partitions grow with the time range, not with volume.
    window = Window.partitionBy("entity").orderBy(period_number("hour_start", HOUR))
    failures = col("failures")
    trailing_sum = coalesce(
        F.sum(failures).over(window.rangeBetween(-hours, -1)), lit(0)
    )
    is_spike = (failures >= at_least) & (failures * hours > trailing_sum * factor)
    return hourly.withColumns({"baseline": trailing_sum / hours, "is_spike": is_spike})


def sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from shop edit to acknowledgement, per entity and day."""
    acks = open_tables(spark, data_dir).read("delivery_acks")
    lag = elapsed_units("delivered_modified_date", "acked_at", SECOND)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        acks.filter(isnotnull("delivered_modified_date"))
        .groupBy("entity", to_utc_date("acked_at").alias("ack_day"))
        .agg(
            count(lit(1)).alias("acks"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
            F.max(lag).alias("max_seconds"),
        )
    )


def changed_records_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct records change per mirror table, day and trailing week.

    IDs are aggregated into HLL sketches map-side. Weekly estimates merge seven daily sketches.
    """
    day = to_utc_date("received_at").alias("change_day")
    # Hash the IDs first because HLL sketches ignore the empty string, which is a valid ID.
    sketch = hll_sketch_agg(xxhash64("id"), SKETCH_BITS)
    daily_sketches = (
        change_records(open_tables(spark, data_dir))
        .groupBy("sandbox", "entity", day)
        .agg(count(lit(1)).alias("change_records"), sketch.alias("ids"))
    )
    window = Window.partitionBy("sandbox", "entity").orderBy(unix_date("change_day"))
    estimates = {
        "ids_day": hll_sketch_estimate("ids"),
        "ids_week": hll_sketch_estimate(
            hll_union_agg("ids").over(window.rangeBetween(-6, 0))
        ),
    }
    return daily_sketches.withColumns(estimates).drop("ids")


def hot_mirror_records(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find hot keys that skew merges: records with at least 1 / `one_in` of all changes.

    The counts are exact because map-side counting is cheap compared with parsing.
    """
    records = change_records(open_tables(spark, data_dir))
    counts = materialize(
        records.groupBy(*MIRROR_KEY).agg(count("id").alias("estimated_changes"))
    )
    total_changes = counts.agg(F.sum("estimated_changes")).first()[0] or 0
    hot_keys = counts.filter(col("estimated_changes") * one_in >= total_changes)
    return hot_keys.withColumn("total_changes", lit(total_changes).cast("bigint"))
