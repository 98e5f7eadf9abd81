"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from syncframe.entities import MIRROR_TABLE
from syncframe.operators.frames import materialize
from syncframe.operators.mirror import replay_mirror, replay_versions
from syncframe.operators.mirror_history import build_property_lineage
from syncframe.plans import buffer_audits, mirror_audits, queues, traffic
from syncframe.plans.inputs import change_records, read_deletion_ids, open_tables


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        traffic.changed_records_estimate,
        traffic.failure_spikes,
        mirror_audits.mirror_envelope_drift,
    ],
)
def test_downstream_filters_do_not_duplicate_parsing_udf(sample, plan_of, report):
    plan = plan_of(report(sample.session, sample.folder))
    assert (
        count_plan_nodes(plan, "ArrowEvalPython"),
        count_plan_nodes(plan, "BatchEvalPython"),
    ) == (1, 0)


def test_file_scans_use_predicate_pushdown_and_column_pruning(sample, plan_of):
    pending_plan = plan_of(queues.pending_with_lease(sample.session, sample.folder))
    assert len(re.findall(r"PushedFilters.*sync_status", pending_plan)) == 3
    assert count_plan_nodes(pending_plan, "Exchange") == 0
    orders_plan = plan_of(
        buffer_audits.incomplete_orders(sample.session, sample.folder)
    )
    assert not re.search(
        r"ReadSchema.*(note|title|body_html)", pending_plan + orders_plan
    )
    deletions_plan = plan_of(
        read_deletion_ids(open_tables(sample.session, sample.folder))
    )
    assert "EqualTo(http_method,DELETE)" in deletions_plan


def test_global_running_sum_avoids_single_partition(odd, plan_of):
    assert "SinglePartition" not in plan_of(
        queues.order_running_weights(odd.session, odd.folder)
    )


def test_versions_of_non_skewed_keys_are_shuffled_once(odd, plan_of):
    tables = open_tables(odd.session, odd.folder)
    mirror_df = tables.read(MIRROR_TABLE)
    changes_df = materialize(
        change_records(tables, with_properties=True).filter("id != 'R1'")
    )
    assert (
        count_plan_nodes(
            plan_of(build_property_lineage(mirror_df, changes_df)), "Exchange"
        )
        == 1
    )
    # The second Exchange shuffles the deleted IDs.
    replayed_df = replay_versions(mirror_df, changes_df, read_deletion_ids(tables))
    assert count_plan_nodes(plan_of(replayed_df), "Exchange") == 2


def test_replay_skips_rows_without_matching_requests(sample, monkeypatch):
    tables = open_tables(sample.session, sample.folder)
    replayed_counts = []

    def spy_replay_versions(mirror_df, *args):
        replayed_counts.append(mirror_df.count())
        return replay_versions(mirror_df, *args)

    monkeypatch.setattr(
        "syncframe.operators.mirror.replay_versions", spy_replay_versions
    )
    mirror_df = tables.read(MIRROR_TABLE)
    changes_df = change_records(tables).limit(0)
    deletions_df = materialize(
        mirror_df.limit(3).selectExpr("sandbox", "entity", "id", "1L AS seq")
    )
    assert (
        replay_mirror(mirror_df, changes_df, deletions_df).count() == mirror_df.count()
    )
    assert replayed_counts == [3]
