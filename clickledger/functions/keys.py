"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder and separator for key parts. Changing either invalidates stored keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic key: the MD5 hex digest of the columns cast to strings."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def id_text(name: str) -> Column:
    """Cast an id column to string for output."""
    return F.col(name).cast("string").alias(name)


def numeric_id(name: str) -> Column:
    """Cast a clickstream id to long for numeric tie-breaking, so that 9 sorts before 10."""
    return F.col(name).cast("long")
