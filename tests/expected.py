"""Expected rows for each plan, from its reference SQL if available, else its reference model."""

from pathlib import Path

import duckdb

from syncframe.plans.catalog import discover_plans, get_reference_sql
from syncframe.sources.snapshots import SCHEMAS
from tests.model import buffers, mirror, service

# Maps streaming plans to the batch plans that produce the same final result.
EQUIVALENT_PLANS = {
    "stream_acknowledge": "acknowledge_deliveries",
    "stream_failure_reports": "report_failures",
}
REFERENCE_SQL = get_reference_sql()
REFERENCE_MODELS = {
    name: getattr(module, name)
    for module in (service, buffers, mirror)
    for name in discover_plans()
    if hasattr(module, name)
}
EXACT_PLANS = [*REFERENCE_MODELS, *REFERENCE_SQL, *EQUIVALENT_PLANS]


def expected_rows(plan, dataset):
    plan = EQUIVALENT_PLANS.get(plan, plan)
    return (
        run_sql(REFERENCE_SQL[plan], dataset.folder)
        if plan in REFERENCE_SQL
        else list(REFERENCE_MODELS[plan](dataset.tables))
    )


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
