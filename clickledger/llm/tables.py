"""Corpus table readers and size thresholds for broadcasting and repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.tables import get_raw_path, is_input_smaller_than

# Maximum size of a broadcast lookup table. Text processing tasks need most of the executor memory.
LOOKUP_BYTES = 32 << 20
# Up to this size, a shuffle is cheaper than leaving cores idle while a few tasks process all the texts.
REPARTITION_BYTES = 24 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(get_raw_path(data_dir, table_name))


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table with :func:`read_table`, repartitioning small inputs to use all cores."""
    df = read_table(spark, data_dir, table_name)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_input_smaller_than(df, REPARTITION_BYTES)
        else df
    )
