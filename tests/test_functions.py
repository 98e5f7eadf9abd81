"""Test column functions on hand-picked inputs."""

from decimal import Decimal

from pyspark.sql.functions import (
    array,
    col,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
)

from syncframe.functions import objects, status, values
from syncframe.functions.names import folder_name
from syncframe.functions.times import (
    SECOND,
    elapsed_units,
    to_utc_date,
    truncate_to_utc_hour,
)
from tests.snapshots import NOW, at, collect_rows


def evaluate_on_inputs(spark, column_fn, inputs, schema="text string"):
    """Evaluate a column function and return a dict mapping each input to its result."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    df = spark.createDataFrame(rows, schema)
    results = collect_rows(df.select(column_fn(*map(col, df.columns)).alias("result")))
    return dict(zip(inputs, (row["result"] for row in results)))


def test_ids_round_half_away_from_zero_without_precision_loss(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "1.2345E4": 12345,
        "9007199254740993.4": 9007199254740993,
        "0.4" + "9" * 60: 0,
        "9223372036854775807.4": 2**63 - 1,
        "5e-1": 1,
        "0e99": 0,
        "1e-999999999": 0,
    }
    invalid_inputs = [
        "9223372036854775807.5",
        "1e999999999",
        "x",
        "",
        "+1",
        "01",
        "1 ",
        "1\n",
        "٣",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate_on_inputs(spark, values.as_rounded_long, cases) == cases


def test_timestamp_parsing_requires_seconds_and_time_zone(strained):
    cases = {
        "2024-01-25T00:00:00Z": NOW,
        "2024-01-25T02:00:00.000+0200": NOW,
        "2024-01-24T18:30:00.000001-05:30": at(microseconds=1),
    }
    cases |= dict.fromkeys(
        ["2024-01-25", "2024-01-25T00:00:00", "2023-02-29T00:00:00Z", "now"]
    )
    assert evaluate_on_inputs(strained, values.as_instant, cases) == cases


def test_boolean_parsing_is_case_insensitive(spark):
    cases = {
        "TRUE": True,
        "on": True,
        "1": True,
        "Off": False,
        "n": False,
        "tr": None,
        " t": None,
    }
    assert evaluate_on_inputs(spark, values.as_flag, cases) == cases


def test_casts_strings_to_target_column_type(spark):
    for target_type, cases in [
        (IntegerType(), {"-7": -7, "7.0": None, "2147483648": None}),
        (DecimalType(4, 2), {"1.005": Decimal("1.01"), "99.995": None}),
        (DoubleType(), {"1.5": 1.5, "x": None}),
        (ArrayType(StringType()), {'["a", "b"]': ["a", "b"], "x": None}),
    ]:
        assert (
            evaluate_on_inputs(
                spark, lambda text: values.as_type(text, target_type), cases
            )
            == cases
        )


def test_property_merge_is_shallow_and_preserves_json_null(spark):
    def merge(old, new):
        return objects.merge_properties(array(old, new))

    cases = {
        (
            '{"a":1,"k":0,"n":{"x":1}}',
            '{"n":{"y":2},"a":null}',
        ): '{"a":null,"k":0,"n":{"y":2}}',
        ('{"b": 1.50, "a": "1"}', None): '{"a":"1","b":1.5}',
        (None, "{}"): "{}",
    }
    assert evaluate_on_inputs(spark, merge, cases, "old string, new string") == cases


def test_pending_reason_boundary_cases(spark):
    before_cutoff = at(hours=-7)
    cutoff = at(hours=-6)
    after_cutoff = at(hours=-6, microseconds=1)
    cases = {
        ("not synced", None, None): "new",
        (None, None, None): "new",
        ("retry", None, None): "retry",
        ("failed", before_cutoff, None): None,
        ("Retry", before_cutoff, None): None,
        ("synced", cutoff, before_cutoff): "changed",
        ("synced", before_cutoff, before_cutoff): None,
        ("synced", cutoff, None): None,
        ("syncing", cutoff, None): "lease_expired",
        ("syncing", after_cutoff, None): None,
        ("syncing", None, None): None,
    }
    schema = (
        "sync_status string, last_modified_date timestamp, last_synced_date timestamp"
    )
    assert (
        evaluate_on_inputs(
            spark, lambda *_: status.pending_reason(NOW, 6), cases, schema
        )
        == cases
    )


def test_time_functions_truncate_in_utc_and_round_down(strained):
    def derive_time_values(timestamp):
        return array(
            unix_micros(truncate_to_utc_hour(timestamp)),
            unix_date(to_utc_date(timestamp)),
            elapsed_units(timestamp_micros(lit(0)), timestamp, SECOND),
        )

    cases = {-1: [-3_600_000_000, -1, -1], 86_399_999_999: [82_800_000_000, 0, 86_399]}
    assert (
        evaluate_on_inputs(
            strained, lambda n: derive_time_values(timestamp_micros(n)), cases, "n long"
        )
        == cases
    )


def test_folder_names_are_path_safe_and_unique(spark):
    names = [
        "mirror.account",
        "mirror.Account",
        "../up",
        "..",
        "",
        "_x",
        "a/b",
        "é",
        "x" * 300,
    ]
    folders = evaluate_on_inputs(spark, folder_name, names)
    assert folders.pop("mirror.account") == "mirror.account"
    assert len(set(folders.values())) == len(folders)
    assert all(name[0] == "~" and name[1:].isalnum() for name in folders.values())
