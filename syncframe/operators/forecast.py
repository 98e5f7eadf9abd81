"""A seasonal forecast of hourly request counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from syncframe.functions.times import (
    HOUR,
    elapsed_units,
    instant,
    to_micros,
    shift_timestamp,
)

DAY_HOURS, WEEK_HOURS = 24, 168


def forecast_hourly(
    requests: DataFrame,
    series_cols: Sequence[str],
    start: datetime,
    training_weeks: int,
) -> DataFrame:
    """Train on `training_weeks` from `start`; return next week's hourly `actual` and `forecast`.

    Each hour's forecast is the mean count for its weekday times its hour of day's share of all
    requests. These 7 + 24 parameters are stable even on series far too sparse for a mean per
    hour of the week. Series with no requests in the training period are excluded.
    """
    hour = col("hour")
    received_at = col("received_at")
    training_hours = training_weeks * WEEK_HOURS
    start_ts = instant(start)
    end_ts = shift_timestamp(start_ts, (training_hours + WEEK_HOURS) * HOUR)
    hourly_counts = (
        requests.filter((received_at >= start_ts) & (received_at < end_ts))
        .groupBy(
            *series_cols,
            elapsed_units(start_ts, received_at, HOUR).cast("int").alias("hour"),
        )
        .count()
    )

    def get_count(hour_index: Column) -> Column:
        return coalesce(try_element_at("counts", hour_index), lit(0))

    # From here on, a series has at most one entry per hour, regardless of its request volume.
    grid = (
        hourly_counts.groupBy(*series_cols)
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
        .filter(array_min(map_keys("counts")) < training_hours)
        .withColumn("hour", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .select(
            *series_cols,
            hour,
            sum(
                get_count(hour + week * WEEK_HOURS) for week in range(training_weeks)
            ).alias("seen"),
            get_count(hour + training_hours).alias("actual"),
        )
    )

    def sum_training_counts(*period_cols: Column) -> Column:
        return F.sum("seen").over(Window.partitionBy(*series_cols, *period_cols))

    weekday_mean = sum_training_counts(floor(hour / DAY_HOURS)) / training_weeks
    hour_start = timestamp_micros(
        unix_micros(start_ts) + (hour + training_hours) * to_micros(HOUR)
    )
    return grid.select(
        *series_cols,
        hour_start.alias("hour_start"),
        "actual",
        (
            weekday_mean * sum_training_counts(hour % DAY_HOURS) / sum_training_counts()
        ).alias("forecast"),
    )
