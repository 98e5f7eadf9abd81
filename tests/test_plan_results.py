"""Check each exact-result plan against its reference SQL or row-by-row model on three datasets."""

import pytest

from syncframe.plans.catalog import discover_plans
from tests.expected import EXACT_PLANS, expected_rows
from tests.side_by_side import run_cases_concurrently
from tests.snapshots import assert_same_rows, collect_rows

PLANS = discover_plans()


@pytest.fixture(scope="module")
def result_of(request):
    def make_job(plan, dataset):
        data = request.getfixturevalue(dataset)
        return lambda: collect_rows(PLANS[plan](data.session, data.folder))

    yield from run_cases_concurrently(request, make_job)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", EXACT_PLANS)
def test_plan_returns_expected_rows(request, result_of, plan, dataset):
    expected = expected_rows(plan, request.getfixturevalue(dataset))
    assert expected or dataset == "empty"
    assert_same_rows(result_of(plan=plan, dataset=dataset), expected)
