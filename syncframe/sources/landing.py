"""Read and write gateway requests in the landing zone as JSON Lines files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from syncframe.functions.documents import JSON_OPTIONS, to_json_document
from syncframe.functions.times import to_utc_date
from syncframe.operators.frames import with_pushdown_barrier
from syncframe.sources.snapshots import UNLIMITED_FILE_AGE_OPTIONS, SCHEMAS

UNREADABLE_TABLE = "unreadable_lines"

# In addition to the snapshot logs, a gateway may write a combined log of CRM polls and failure
# reports for both environments. `kind` is 'poll' or 'report'; a poll's as-of time is `received_at`.
LOG_SCHEMAS = SCHEMAS | {"crm_requests": """
        seq bigint, received_at timestamp, sandbox boolean, kind string, entity string,
        datalength bigint, fromtime timestamp, body string"""}

# Nullable log columns. A line missing any other column is flagged as unreadable.
_OPTIONAL_COLUMNS = {
    "body",
    "heroku_id",
    "delivered_modified_date",
    "datalength",
    "fromtime",
}
# No timestamp format is set because timestamps may use any ISO 8601 form.
_STRICT_JSON_OPTIONS = {
    name: JSON_OPTIONS[name] for name in ("timeZone", "maxStringLen")
} | {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def read_payloads(
    spark: SparkSession, path: str, log: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Recursively read the JSON Lines files under `path` as a batch or streaming DataFrame.

    The result has the schema declared for `log`, with bodies unmodified, plus an `unreadable`
    column: null for valid lines, otherwise a struct of `file`, `line` and `reason`.
    """
    schema = StructType.fromDDL(LOG_SCHEMAS[log])
    reader = (spark.readStream if streaming else spark.read).options(
        **UNLIMITED_FILE_AGE_OPTIONS | options
    )
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    parse_schema = StructType(list(schema)).add("_corrupt", "string")
    parsed = with_pushdown_barrier(
        lines, from_json("line", parse_schema, _STRICT_JSON_OPTIONS)
    )
    # The parser stops after the first value, so parse the line as an array to detect trailing content.
    values = from_json(
        concat(lit("["), "line", lit("]")), ArrayType(schema[:1]), _STRICT_JSON_OPTIONS
    )
    not_null_checks = (
        isnotnull(name) for name in schema.names if name not in _OPTIONAL_COLUMNS
    )
    is_valid_json = isnull("_corrupt") & array_size(values).eqNullSafe(1)
    reason = when(~is_valid_json, "bad_line").when(
        ~reduce(and_, not_null_checks), "missing_field"
    )
    unreadable = when(
        reason.isNotNull(), struct("file", "line", reason.alias("reason"))
    )
    return parsed.select(*schema.names, unreadable.alias("unreadable"))


def filter_readable_requests(payloads: DataFrame) -> DataFrame:
    """Return the valid rows from `read_payloads`. Input from other sources is returned unchanged."""
    if "unreadable" not in payloads.columns:
        return payloads
    return payloads.filter(isnull("unreadable")).drop("unreadable")


def get_unreadable_lines(payloads: DataFrame) -> DataFrame:
    """Return the `file`, `line` and `reason` of each line that `read_payloads` flagged as unreadable."""
    return payloads.filter(isnotnull("unreadable")).select("unreadable.*")


def write_payloads(
    requests: DataFrame, path: str, time_column: str = "received_at"
) -> None:
    """Append requests in the format `read_payloads` expects, partitioned by UTC date."""
    lines = requests.select(
        to_json_document(struct("*")), to_utc_date(time_column).alias("day")
    )
    lines.write.mode("append").partitionBy("day").text(path, lineSep="\n")
