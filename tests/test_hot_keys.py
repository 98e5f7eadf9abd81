"""Test skew handling by lowering thresholds so keys in the edge-case dataset count as hot keys."""

import pytest

from syncframe.jobs import extract
from syncframe.operators import (
    extraction,
    mirror,
    mirror_history,
    nesting,
    selection,
    timelines,
)
from syncframe.plans.catalog import discover_plans
from tests.expected import expected_rows
from tests.side_by_side import run_cases_concurrently
from tests.snapshots import assert_same_rows, collect_rows

LIMIT_OVERRIDES = [
    (extract, "POLLS_PER_COMMIT", 1),
    (mirror, "FOLD_LIMIT", 4),
    (mirror_history, "BLOCK", 3),
    (nesting, "BLOCK_BITS", 2),
    (timelines, "FEW_ACKS", 1),
    (selection, "TOP_K_LIMIT", 3),
    (selection, "TOP_K_FAN_IN", 1),
    (extraction, "TOP_K_LIMIT", 3),
]
AFFECTED_PLANS = [
    "concurrent_extract_claims",
    "extract_order_share",
    "extract_orders_per_shop",
    "extract_orders_unlimited",
    "extract_product_quarter",
    "mirror_log_compaction",
    "mirror_lost_properties",
    "mirror_property_changes",
    "mirror_property_lineage",
    "mirror_rebuild_by_date",
    "mirror_replay_with_deletes",
    "mirror_version_history",
    "mirror_weekly_snapshots",
    "order_documents",
    "stream_extract_orders",
    "webhook_delivery_latency",
]


@pytest.fixture(scope="module")
def result_of(request, odd):
    def make_job(plan):
        return lambda: collect_rows(discover_plans()[plan](odd.session, odd.folder))

    with pytest.MonkeyPatch.context() as patch:
        for override in LIMIT_OVERRIDES:
            patch.setattr(*override)
        yield from run_cases_concurrently(request, make_job)


@pytest.mark.parametrize("plan", AFFECTED_PLANS)
def test_hot_key_path_returns_expected_rows(odd, result_of, plan):
    assert_same_rows(result_of(plan=plan), expected_rows(plan, odd))
