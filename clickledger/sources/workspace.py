"""Shared storage for checkpoints, scratch files and the output of jobs with no explicit target."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 256 << 20

_ROW_OVERHEAD_BYTES = 64


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given, otherwise a unique output path in the shared folder."""
    if not target:
        target = f"{get_shared_folder(spark)}/clickledger/output-{uuid.uuid4().hex}"
        log.info("no target given, storing in %s", target)
    return target


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access for the lifetime of the application."""
    return filesystem.make_scratch_folder(
        spark, f"{get_shared_folder(spark)}/clickledger", label
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but round-trip through Parquet to reset Spark's size estimate.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate each time, so
    after a dozen iterations planning time is dominated by multiplying numbers with millions of digits.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal_path(path))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Without the hint, Spark would shuffle the large side of a join before learning the size of ``df``. A
    DataFrame above ``max_bytes`` is returned without a hint and uses a shuffle join.
    """
    checkpointed_df = checkpoint(df)
    size_bytes = checkpointed_df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (
        F.broadcast(checkpointed_df)
        if (size_bytes or 0) <= max_bytes
        else checkpointed_df
    )
