"""Track which input files a recurring job has ingested, so that each is processed exactly once."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from clickledger.sources import filesystem
from clickledger.sources.filesystem import FileSignature


class ChangedInputError(RuntimeError):
    """A previously ingested file was modified or removed, so its rows can't be reconciled."""


class Arrival(NamedTuple):
    """The new files discovered by one run and the number of batches used to ingest them."""

    number: int
    files: dict[str, FileSignature]
    batches: int


class IngestionLog:
    """A write-ahead log of ``arrivals`` in ``log_dir``, so that an interrupted run is replayed identically."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark, self._folder = spark, log_dir
        entries = filesystem.list_folder(spark, log_dir)
        self.arrivals = [
            Arrival(**json.loads(filesystem.read_text(spark, entry.path)))
            for entry in entries
        ]

    def unseen(
        self, files: Mapping[str, FileSignature], may_vanish: bool = False
    ) -> dict[str, FileSignature]:
        """Return the ``files`` not yet logged. Raise if a logged file changed, or is missing without ``may_vanish``."""
        logged = {
            path: FileSignature(*signature)
            for arrival in self.arrivals
            for path, signature in arrival.files.items()
        }
        for path, signature in logged.items():
            if files.get(path, signature if may_vanish else None) != signature:
                raise ChangedInputError(
                    f"{path} was taken in and has since changed or gone; use a new target"
                )
        return {
            path: signature for path, signature in files.items() if path not in logged
        }

    def record(
        self, files: Mapping[str, FileSignature], num_batches: int = 1
    ) -> Arrival:
        """Append a new arrival to the log and return it."""
        arrival = Arrival(len(self.arrivals), dict(files), num_batches)
        path = f"{self._folder}/{arrival.number:010d}.json"
        filesystem.publish_note(self._spark, path, json.dumps(arrival._asdict()))
        self.arrivals.append(arrival)
        return arrival
