"""Test that ingested data survives a write/read round trip."""

import logging
import uuid

import pytest
from pyspark.sql.functions import col, length, lit, repeat
from syncframe.sources.landing import read_payloads, write_payloads
from syncframe.sources.snapshots import read_snapshot
from tests.snapshots import collect_tuples

VALID_LINE = (
    '{"seq":1,"received_at":"2024-01-25T00:00:00Z","entity":"orders","body":""}'
)


def test_max_size_body_round_trips_through_landing_files(odd, tmp_path):
    request_df = read_snapshot(odd.session, odd.folder, "mirror_requests").limit(1)
    body_size = col("seq") * 0 + 50_000_000
    write_payloads(
        request_df.withColumn("body", repeat(lit("x"), body_size)), str(tmp_path)
    )
    landed_df = read_payloads(odd.session, str(tmp_path), "mirror_requests")
    assert collect_tuples(landed_df, length("body")) == [(50_000_000,)]
