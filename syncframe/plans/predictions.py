"""Predict order failures and forecast request volume from historical traffic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from syncframe.entities import ITEMS_TABLE, ORDERS, ROW_ID
from syncframe.functions.times import instant
from syncframe.operators.forecast import forecast_hourly
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.joins import with_match_flag
from syncframe.operators.risk import fit_risk_model, with_order_features, score_risk
from syncframe.operators.selection import filter_by_entity
from syncframe.plans.inputs import (
    DEFAULT_AS_OF,
    open_store,
    open_tables,
    read_failure_ids,
    written,
)

RISK_MODEL_TABLE = "order_risk_model"
DEFAULT_TRAIN_BEFORE = datetime(2024, 1, 18, tzinfo=UTC)


def order_failure_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train a CRM rejection model on orders created before `train_before` and score all orders.

    The model is stored as `RISK_MODEL_TABLE`; use `operators.risk.score_risk` to score new orders.
    """
    store = open_store(spark, data_dir, store_dir)
    orders_df = with_order_features(store.read(ORDERS.table), store.read(ITEMS_TABLE))
    is_held_out = ~(col("created_at") < instant(train_before)).eqNullSafe(True)
    orders_df = orders_df.select(ROW_ID, is_held_out.alias("held_out"), "traits")
    failures_df = filter_by_entity(read_failure_ids(store), ORDERS)
    labelled_df = materialize(
        with_match_flag(orders_df, failures_df, [ROW_ID], "reported")
    )
    model_df = fit_risk_model(labelled_df.filter(~col("held_out")), "reported")
    return score_risk(labelled_df, written(store, RISK_MODEL_TABLE, model_df)).drop(
        "traits"
    )


def request_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_AS_OF,
    weeks: int = 3,
) -> DataFrame:
    """Forecast next week's hourly request volume per source and entity from `weeks` of history."""
    tables = open_tables(spark, data_dir)
    requests_df = union_all(
        tables.read(f"{source}_requests").withColumn("source", lit(source))
        for source in ("mirror", "webhook")
    )
    return forecast_hourly(requests_df, ["source", "entity"], start, weeks)
