"""Test approximate aggregates against exact results and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from syncframe.operators.risk import with_order_features, score_risk
from syncframe.plans import predictions, traffic
from syncframe.sources.store import Store
from tests.model import buffers, mirror
from tests.model.service import truncate_to_hour
from tests.snapshots import Dataset, at, collect_rows, collect_tuples, write_snapshot


@pytest.fixture(scope="module")
def large(spark, sample_dir):
    return Dataset(spark, sample_dir("sf0.1"))


@pytest.fixture(params=["large", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def test_lag_quantiles_are_within_rank_tolerance(data):
    lags_by_group = defaultdict(list)
    for ack in data.tables["delivery_acks"]:
        if ack["delivered_modified_date"]:
            lag = (ack["acked_at"] - ack["delivered_modified_date"]) // timedelta(
                seconds=1
            )
            lags_by_group[ack["entity"], ack["acked_at"].date()].append(lag)
    for row in collect_rows(traffic.sync_lag_quantiles(data.session, data.folder)):
        lags = sorted(lags_by_group.pop((row["entity"], row["ack_day"])))
        assert (row["acks"], row["max_seconds"]) == (len(lags), lags[-1])
        for percentile in (50, 90, 99):
            target_rank, tolerance = percentile / 100 * len(lags), len(lags) / 1000 + 1
            candidates = [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_seconds"] in candidates
    assert not lags_by_group


def test_distinct_records_are_estimated_within_five_percent(data):
    ids = defaultdict(list)
    for record in mirror.parse_request_records(data.tables, "POST"):
        ids[record["sandbox"], record["entity"], record["received_at"].date()].append(
            record["id"]
        )
    rows = collect_rows(traffic.changed_records_estimate(data.session, data.folder))
    assert len(rows) == len(ids)
    for row in rows:
        days = [row["change_day"] - timedelta(days=offset) for offset in range(7)]
        daily_ids = [ids[row["sandbox"], row["entity"], day] for day in days]
        assert row["change_records"] == len(daily_ids[0])
        assert row["ids_day"] == pytest.approx(len(set(daily_ids[0])), rel=0.05, abs=2)
        assert row["ids_week"] == pytest.approx(
            len(set().union(*daily_ids)), rel=0.05, abs=2
        )


def test_forecasts_cover_every_hour_and_beat_mean_baseline_on_high_volume_series(data):
    hourly_counts = Counter()
    training_counts = Counter()
    rows_by_series = defaultdict(list)
    for source in ("mirror", "webhook"):
        for request in data.tables[f"{source}_requests"]:
            hourly_counts[
                source, request["entity"], truncate_to_hour(request["received_at"])
            ] += 1
            if at() <= request["received_at"] < at(weeks=3):
                training_counts[source, request["entity"]] += 1
    for row in collect_rows(
        predictions.request_volume_forecast(data.session, data.folder)
    ):
        assert (
            row["actual"]
            == hourly_counts[row["source"], row["entity"], row["hour_start"]]
        )
        assert 0 <= row["forecast"] < math.inf
        rows_by_series[row["source"], row["entity"]].append(row)
    assert rows_by_series.keys() == training_counts.keys()
    for series, rows in rows_by_series.items():
        assert sorted(r["hour_start"] for r in rows) == [
            at(weeks=3, hours=h) for h in range(168)
        ]
        if training_counts[series] >= 2000:
            mae = mean(abs(row["actual"] - row["forecast"]) for row in rows)
            assert mae <= 0.75 * mean(
                abs(row["actual"] - training_counts[series] / 504) for row in rows
            )


def test_forecasts_ignore_requests_outside_training_window(odd, tmp_path):
    training_tables = {
        log: [
            row for row in odd.tables[log] if at() <= row["received_at"] < at(weeks=3)
        ]
        for log in ("mirror_requests", "webhook_requests")
    }
    full_df, training_only_df = (
        predictions.request_volume_forecast(odd.session, snapshot_dir).drop("actual")
        for snapshot_dir in (odd.folder, write_snapshot(tmp_path, **training_tables))
    )
    assert collect_tuples(full_df, "*") == collect_tuples(training_only_df, "*")


def collect_risk_scores(scored_df):
    return dict(collect_tuples(scored_df, "heroku_id", "risk"))


def test_risk_model_meets_holdout_auc_and_saved_model_reproduces_scores(
    large, tmp_path
):
    scored_df = predictions.order_failure_risk(
        large.session, large.folder, str(tmp_path)
    )
    rows = collect_rows(scored_df)
    failures_by_key = buffers.group_by_row_key(buffers.failures(large.tables))
    assert len(rows) == len(large.tables["buffer_orders"])
    assert all(
        row["reported"] == (("orders", row["heroku_id"]) in failures_by_key)
        for row in rows
    )
    negatives, positives = (
        sorted(
            row["risk"] for row in rows if row["held_out"] and row["reported"] == label
        )
        for label in (False, True)
    )
    auc = mean(
        (bisect_left(negatives, r) + bisect_right(negatives, r)) / 2 for r in positives
    ) / len(negatives)
    assert auc >= 0.72

    store = Store(large.session, tmp_path)
    orders_df = with_order_features(
        store.read("buffer_orders"), store.read("buffer_lineitems")
    )
    assert collect_risk_scores(
        score_risk(orders_df, store.read(predictions.RISK_MODEL_TABLE))
    ) == collect_risk_scores(scored_df)


def score_six_orders(spark, snapshot_dir, reported, training_size=4):
    orders = [
        {
            "heroku_id": n,
            "shop": "ab"[n % 2],
            "created_at": at(days=-9) if n < training_size else None,
        }
        for n in range(6)
    ]
    reports = [
        {
            "seq": n,
            "received_at": at(),
            "entity": "orders",
            "body": f'[{{"HerokuId__c":{n}}}]',
        }
        for n in reported
    ]
    write_snapshot(snapshot_dir, buffer_orders=orders, failure_reports=reports)
    return collect_risk_scores(predictions.order_failure_risk(spark, str(snapshot_dir)))


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    baseline_scores = score_six_orders(spark, tmp_path / "a", reported=[0])
    assert baseline_scores[4] > baseline_scores[5]
    assert score_six_orders(spark, tmp_path / "b", reported=[0, 5]) == baseline_scores


@pytest.mark.parametrize(
    ("reported", "training", "risk"),
    [([5], 4, 0.0), ([0, 1, 2, 3], 4, 1.0), ([0], 0, 0.0)],
)
def test_risk_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, reported, training, risk
):
    assert set(score_six_orders(spark, tmp_path, reported, training).values()) == {risk}
