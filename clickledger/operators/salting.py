"""Salted joins for skewed data that may contain millions of duplicate rows.

Adaptive query execution (AQE) detects skew by compressed size, and duplicates compress to almost nothing.
When rows cannot be pre-aggregated before a join, hot keys are therefore detected by row count and salted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import join_lookup
from clickledger.sources.tables import is_input_smaller_than

# A key is hot if it has more rows than one task should process, regardless of its share of the table.
MIN_HOT_ROWS = 250_000
# Maximum number of hot keys to salt, most frequent first. The rest are joined unsalted and split by AQE.
MAX_HOT_KEYS = 20_000
SALTS = 2_048
# Below this input file size, hot key detection costs more time than any skew would.
MIN_SEARCHED_BYTES = 32 << 20

# Expected number of sampled rows for a key at the hot threshold; this sets the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 100


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, scanning the key columns once and shuffling only a small sample."""
    if is_input_smaller_than(rows, MIN_SEARCHED_BYTES):
        return []
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / MIN_HOT_ROWS)
    counts = (
        rows.select(F.xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= MIN_HOT_ROWS * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row["hash"] for row in hot_keys.collect()]


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Collection[int] | None = None,
    hot_in_lookup: Collection[int] = (),
) -> DataFrame:
    """Run :func:`join_lookup` with hot keys salted, so their rows stay as distributed as in the input.

    Rows with a hot key are salted with their partition ID, which is stable across task retries, and the
    matching lookup rows are replicated for every salt value. All other rows are joined unsalted. The join keys
    must have the same types on both sides. Pass ``hot`` to reuse a result of :func:`find_hot_key_hashes`. For
    inner joins, ``hot_in_lookup`` also accepts the lookup's hot key hashes, which are salted with the sides swapped.
    """
    if hot_in_lookup and how != "inner":
        raise ValueError("only an inner join can be spread on both sides")
    hot = find_hot_key_hashes(rows, keys) if hot is None else hot
    if not hot and not hot_in_lookup:
        return join_lookup(rows, lookup, keys, how)

    def key_hash_in(hashes: Collection[int]) -> Column:
        literals = ", ".join(f"{key_hash}L" for key_hash in hashes) or "NULL"
        return F.expr(f"xxhash64({', '.join(keys)}) IN ({literals})")

    def with_salt(
        df: DataFrame,
        salted_hashes: Collection[int],
        replicated_hashes: Collection[int],
    ) -> DataFrame:
        salt = F.when(
            key_hash_in(salted_hashes), F.spark_partition_id() % SALTS
        ).otherwise(0)
        max_salt = F.when(key_hash_in(replicated_hashes), SALTS - 1).otherwise(
            F.col("_salt")
        )
        salted = df.withColumn("_salt", salt)
        return (
            salted.withColumn("_salt", F.explode(F.sequence("_salt", max_salt)))
            if replicated_hashes
            else salted
        )

    lookup_only_hashes = set(hot_in_lookup) - set(hot)
    salted_inputs = with_salt(rows, hot, lookup_only_hashes), with_salt(
        lookup, lookup_only_hashes, hot
    )
    return join_lookup(*salted_inputs, [*keys, "_salt"], how).drop("_salt")
