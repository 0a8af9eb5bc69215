"""A Parquet table with atomic, exactly-once batch commits.

Plain Parquet can't be read and overwritten in one job, and a partial overwrite loses rows. Each batch
therefore writes new folders and then publishes a manifest listing the active folders and the batches
applied so far. Readers see the previous version until the manifest exists; after that, the batch is recorded
as applied and is skipped on replay. Rows are partitioned by an integer *period*, such as their day, so that a
batch rewrites only the partitions it affects.

Only one writer at a time is supported. Data is never deleted; see :meth:`BatchTable.obsolete_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.numbers import zero_if_null
from clickledger.sources import filesystem
from clickledger.sources.tables import create_inline_table

PERIOD_COLUMN = "period"


class BatchTable:
    """The table at ``path``, as of its latest committed batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        manifest_files = filesystem.list_folder(spark, f"{path}/versions")
        self._note = {"version": 0, "schema": None, "batches": [], "folders": []}
        if manifest_files:
            self._note = json.loads(
                filesystem.read_text(spark, manifest_files[-1].path)
            )

    def batches(self) -> list[str]:
        """Return the IDs of the applied batches, in commit order."""
        return list(self._note["batches"])

    def has_applied(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id in self._note["batches"]

    def periods(self, batches: Collection[str] | None = None) -> set[int]:
        """Return the non-empty periods, optionally limited to those with rows written by ``batches``."""
        return {folder[PERIOD_COLUMN] for folder in self._folders(None, batches)}

    def read(
        self,
        periods: Collection[int] | None = None,
        batches: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to the given periods and batches."""
        if self._note["schema"] is None:
            raise FileNotFoundError(f"no batch has been applied to {self._path} yet")
        schema = StructType.fromJson(self._note["schema"])
        paths = [
            f"{self._path}/{folder['path']}"
            for folder in self._folders(periods, batches)
        ]
        if not paths:
            return create_inline_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *map(filesystem.literal_path, paths), recursiveFileLookup=True
        )

    def size(self, periods: Collection[int] | None = None) -> int:
        """Return the storage size in bytes of the table, or of the given periods."""
        paths = [
            f"{self._path}/{folder['path']}" for folder in self._folders(periods, None)
        ]
        return sum(filesystem.get_size_bytes(self._spark, path) for path in paths)

    def commit(
        self,
        batch_id: str,
        df: DataFrame,
        period: Column | int = 0,
        replacing: Collection[int] = (),
    ) -> None:
        """Commit ``df`` as a batch partitioned by ``period``, superseding the periods in ``replacing``."""
        version = self._note["version"] + 1
        batch_dir = f"data/{version:010d}-{uuid.uuid4().hex}"
        if isinstance(period, int):
            output_df = df.withColumn(PERIOD_COLUMN, F.lit(period))
        else:
            # Rebalance so that tasks don't each write a small file to every period. Large periods are still split.
            output_df = df.withColumn(PERIOD_COLUMN, zero_if_null(period)).hint(
                "rebalance", PERIOD_COLUMN
            )
        output_df.write.partitionBy(PERIOD_COLUMN).parquet(f"{self._path}/{batch_dir}")

        new_folders = [
            {
                "path": f"{batch_dir}/{entry.name}",
                PERIOD_COLUMN: int(entry.name.partition("=")[2]),
                "batch": batch_id,
            }
            for entry in filesystem.list_folder(
                self._spark, f"{self._path}/{batch_dir}"
            )
        ]
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "batches": list(dict.fromkeys([*self._note["batches"], batch_id])),
            "folders": [
                folder
                for folder in self._note["folders"]
                if folder[PERIOD_COLUMN] not in replacing
            ]
            + new_folders,
        }
        filesystem.publish_note(
            self._spark,
            f"{self._path}/versions/{version:010d}.json",
            json.dumps(manifest),
        )
        self._note = manifest

    def obsolete_folders(self) -> list[str]:
        """List superseded or orphaned folders. A retention job may delete them while nothing reads or writes them."""
        active_paths = {folder["path"] for folder in self._note["folders"]}
        entries = filesystem.list_matches(
            self._spark,
            f"{filesystem.literal_path(self._path)}/data/*/{PERIOD_COLUMN}=*",
        )
        return [
            entry.path
            for entry in entries
            if "/".join(entry.path.split("/")[-3:]) not in active_paths
        ]

    def _folders(
        self, periods: Collection[int] | None, batches: Collection[str] | None
    ) -> list[dict]:
        batches = None if batches is None else set(batches)
        return [
            folder
            for folder in self._note["folders"]
            if (periods is None or folder[PERIOD_COLUMN] in periods)
            and (batches is None or folder["batch"] in batches)
        ]
