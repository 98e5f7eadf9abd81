"""Tests for the CLI and its Spark session helpers."""

import json
from types import SimpleNamespace

import pytest

from syncframe import cli
from syncframe.session import get_checkpoint_dir, new_scratch_dir
from tests.snapshots import at, collect_tuples, write_snapshot


def parse_command_line(line):
    return cli.build_parser().parse_args(line.split())


def test_runs_plan_with_cli_options(spark, tmp_path):
    rows = [
        {"heroku_id": row_id, "shop": "a", "sku": str(row_id)} for row_id in range(3)
    ]
    snapshot_dir = write_snapshot(tmp_path / "data", buffer_products=rows)
    dir_args = [
        "--store-dir",
        f"{tmp_path}/store",
        "--result-dir",
        f"{tmp_path}/result",
    ]
    cli.main(["extract_products", snapshot_dir, "--limit", "2", *dir_args])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "heroku_id") == [
        (0,),
        (1,),
    ]


def test_rejects_non_integer_limit():
    with pytest.raises(SystemExit):
        parse_command_line("extract_customers d --limit 1.5")


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "test")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
