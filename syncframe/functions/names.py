"""Helpers for column, table and directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2, when

_TABLE_NAME_PATTERN = r"\A[a-z][a-z0-9_]{0,62}\z"
_FOLDER_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,127}\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def is_valid_table_name(name: Column) -> Column:
    """Check for 1-63 lowercase ASCII letters, digits or underscores, starting with a letter."""
    return name.rlike(_TABLE_NAME_PATTERN)


def mirror_namespace() -> Column:
    return when(col("sandbox"), "mirror_sandbox").otherwise("mirror")


def mirror_target_table() -> Column:
    """The table that a row with `sandbox` and `entity` belongs to, such as ``mirror.account``."""
    return concat(mirror_namespace(), lit("."), "entity")


def folder_name(name: Column) -> Column:
    """Map an untrusted name to a safe, unique directory name.

    Safe names are unchanged. Others are hashed to prevent path traversal, overlong names and
    collisions on case-insensitive file systems.
    """
    hashed_name = concat(lit("~"), sha2(name, 256))
    return when(name.rlike(_FOLDER_NAME_PATTERN), name).otherwise(hashed_name)
