"""Logistic regression model of the risk that the CRM rejects an order.

The `traits` column holds an order's categorical features, such as ``shop=a`` or ``no_email=true``.
Their vocabulary is unbounded, so feature hashing maps them to a fixed number of indices: no feature
is dropped, and the model stays a small table with one weight per observed index.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    floor,
    get,
    isnull,
    length,
    lit,
    log2,
    pmod,
    split,
    struct,
    transform,
    trim,
)

from syncframe.operators.frames import materialize, save_measured
from syncframe.operators.nesting import with_child_aggregates

# The row with a null `feature` holds the intercept.
MODEL_SCHEMA = "feature int, weight double"
NUM_FEATURES = 1 << 16

# Total L2 penalty, divided by the training set size so that its effect shrinks with more data.
_REGULARIZATION_STRENGTH = 3.0
_MAX_ITERATIONS = 30


def with_order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add `traits`: the order's categorical features. Ids and sync state are excluded."""
    item_aggregates = struct(
        count(lit(1)).alias("count"),
        bool_or(isnull("sku")).alias("no_sku"),
        bool_or(isnull("title")).alias("no_title"),
        bool_or(isnull("price") | isnull("quantity")).alias("no_amount"),
        bool_or(col("quantity") <= 0).alias("returned"),
        F.max(length("title")).alias("longest_title"),
    )
    item_stats = col("_items")
    features = {
        "shop": col("shop"),
        "currency": col("currency"),
        "financial_status": col("financial_status"),
        "no_email": coalesce(trim("email") == "", lit(True)),
        "no_total": isnull("total_price"),
        "note_length": _log2_bucket(length("note")),
        "item_count": _log2_bucket(item_stats["count"]),
        "title_length": _log2_bucket(item_stats["longest_title"]),
        **{
            name: item_stats[name]
            for name in ("no_sku", "no_title", "no_amount", "returned")
        },
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    with_item_stats = with_child_aggregates(orders, items, _items=item_aggregates)
    return with_item_stats.withColumn("traits", array(*tokens)).drop("_items")


def fit_risk_model(training: DataFrame, label_column: str) -> DataFrame:
    """Fit a model of the boolean `label_column` on `traits` and return a `MODEL_SCHEMA` table.

    Orders with the same features and label become one weighted example, so iterations do not
    rescan the orders. With a single class the model predicts that class; with no data, 0.
    """
    example_counts = training.groupBy(
        "traits", col(label_column).cast("double").alias("label")
    ).count()
    examples, metrics = save_measured(
        example_counts.sortWithinPartitions("traits", "label"),
        materialize,
        orders=F.sum("count"),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if metrics["least"] == metrics["greatest"]:
        weights = [(None, math.inf if metrics["least"] else -math.inf)]
    else:
        weights = _fit_weights(examples, _REGULARIZATION_STRENGTH / metrics["orders"])
    table = pa.table(list(map(list, zip(*weights))), names=["feature", "weight"])
    return training.sparkSession.createDataFrame(table, MODEL_SCHEMA).coalesce(1)


def score_risk(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk`, a probability from 0 to 1. `orders` must have a `traits` column."""
    weights = dict(model.take(NUM_FEATURES + 1))
    weights_csv = ",".join(
        str(weights.get(feature, 0)) for feature in range(NUM_FEATURES)
    )
    weight_array = split(lit(weights_csv), ",").cast("array<double>")

    def add_term_weight(logit: Column, term: Column) -> Column:
        return logit + get(weight_array, pmod(F.hash(term), NUM_FEATURES))

    logit = aggregate(_feature_terms(), lit(weights[None]), add_term_weight)
    return orders.withColumn("risk", 1 / (1 + exp(-logit)))


def _feature_terms() -> Column:
    """Encode `traits` as integers, which `HashingTF` and the SQL function hash identically."""
    return transform("traits", lambda token: F.hash(token))


def _fit_weights(
    examples: DataFrame, reg_param: float
) -> list[tuple[int | None, float]]:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="terms", outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    )
    model = estimator.fit(
        hashing_tf.transform(examples.withColumn("terms", _feature_terms()))
    )
    weights = enumerate(model.coefficients.toArray().tolist())
    return [(None, model.intercept), *(pair for pair in weights if pair[1])]


def _log2_bucket(size: Column) -> Column:
    return floor(log2(size))
