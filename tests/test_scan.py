"""Running aggregates match standard window functions, and skewed keys are spread across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from syncframe.operators.joins import (
    with_match_flag,
    lookup_join,
    semi_join,
    rows_missing,
)
from syncframe.operators.scan import (
    running_max,
    running_min,
    running_row_number,
    with_running_aggregates,
    total,
)
from syncframe.session import tune_session
from tests.snapshots import at, collect_rows


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with partition coalescing disabled and an 8 KB skew threshold."""
    session = tune_session(spark.newSession())
    for key, value in {
        "spark.syncframe.scan.minSliceRows": "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(key, value)
    return session


def make_skewed_df(session):
    """Return 60,000 rows, a third of which share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(0, 60_000, numPartitions=16).withColumn("key", key)


def get_max_partition_share(df, column):
    partition_ids = df.select(
        spark_partition_id().alias("task"), "id", column
    ).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("by", [[], ["shop"], ["shop", "flag"]])
def test_running_aggregates_match_window_functions(strained, by):
    choose = random.Random(3).choice
    rows = [
        (
            row_id,
            choose(["hot", "hot", None, None, "", 'q"\n🙂', f"cold{row_id}"]),
            choose([True, None]),
            choose([None, at(), at(microseconds=1), at(days=-300_000)]),
            choose([None, -5, 1, 70]),
        )
        for row_id in range(1500)
    ]
    df = strained.createDataFrame(
        rows, "n long, shop string, flag boolean, t timestamp, v long"
    )
    actual_df = with_running_aggregates(
        df,
        by,
        ["t", "n"],
        place=running_row_number(),
        sum=total("v"),
        sum_before=total("v").before(),
        max_before=running_max("t").before(),
        least=running_min(struct("v", "n")),
    )
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("t"), "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "place": row_number().over(window),
        "sum": F.sum("v").over(window),
        "sum_before": F.sum("v").over(preceding_window),
        "max_before": F.max("t").over(preceding_window),
        "least": F.min(struct("v", "n")).over(window),
    }
    assert collect_rows(actual_df.orderBy("n")) == collect_rows(
        df.withColumns(expected_columns).orderBy("n")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_split_skewed_groups_across_partitions(uncoalesced, by):
    assert (
        get_max_partition_share(
            with_running_aggregates(
                make_skewed_df(uncoalesced), by, ["id"], place=running_row_number()
            ),
            "place",
        )
        < 0.12
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup_join(df, df.groupBy("key").count(), ["key"]),
        lambda df: with_match_flag(df, df.where("id < 50000"), ["key"], "found"),
        lambda df: semi_join(df, df.where("id < 50000"), ["key"]),
        lambda df: rows_missing(df, df.where("key > 50000"), ["key"]),
    ],
    ids=["lookup", "flag", "matching", "missing"],
)
def test_joins_split_skewed_keys_across_partitions(uncoalesced, join):
    joined_df = join(make_skewed_df(uncoalesced))
    assert get_max_partition_share(joined_df, joined_df.columns[-1]) < 0.12
