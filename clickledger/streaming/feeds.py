"""Incremental file ingestion from raw tables and inboxes into live tables.

Each run ingests exactly the files that no earlier run has, regardless of their contents. A file that is
modified or deleted after ingestion raises an error, because a live table can't retract input rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.sources import filesystem
from clickledger.sources.intake import Arrival, IngestionLog
from clickledger.sources.schemas import RAW_SCHEMAS
from clickledger.sources.tables import get_raw_path, read_raw
from clickledger.streaming.merging import LiveTable

# Each run splits its new rows into this many batches, so an interruption loses only part of its work.
DEFAULT_NUM_BATCHES = 3
MAX_BATCH_BYTES = 1 << 40


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``inbox_dir`` or its subfolders."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, Spark skips files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        inbox_dir, recursiveFileLookup=True
    )


def start_live_table_stream(
    stream_df: DataFrame,
    table: LiveTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start streaming into a live table, triggering every ``interval`` or, by default, with ``availableNow``.

    On restart, Spark replays the unfinished batch with the same id, and the table skips it if it was already
    committed. The checkpoint and the table must therefore stay in sync: delete both or neither.
    """
    writer = (
        table.parts(stream_df)
        .writeStream.foreachBatch(
            lambda updates_df, batch_id: table.absorb(f"stream-{batch_id}", updates_df)
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def split_by_load_day(
    raw_events: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split raw events into consecutive ``load_day`` ranges. Raises if any ``load_day`` is null."""
    load_day = F.col("load_day")
    min_day, max_day, null_count = raw_events.agg(
        F.min(load_day), F.max(load_day), F.count_if(load_day.isNull())
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} ad events have no load_day, so their order of arrival is unknown"
        )
    min_day, max_day = min_day or 0, max_day or 0
    boundaries = [
        min_day + (max_day - min_day + 1) * i // batches for i in range(batches + 1)
    ]
    return [
        raw_events.filter(load_day.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def split_evenly(df: DataFrame, batches: int = DEFAULT_NUM_BATCHES) -> list[DataFrame]:
    """Split rows into batches by row hash, for tables that don't record arrival order."""
    bucket = F.pmod(F.xxhash64(*df.columns), batches)
    return [df.filter(bucket == i) for i in range(batches)]


def apply_new_files(
    table: LiveTable,
    data_dir: str,
    table_names: Iterable[str],
    split_fn: Callable[[Iterable[str], int], Sequence[DataFrame]],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Resume any interrupted run, then apply new files from the raw tables in ``table_names``.

    ``split_fn`` turns file paths into a given number of batches and must be deterministic.
    """
    ingestion_log = IngestionLog(table.spark, f"{table.path}/intake")
    new_files = ingestion_log.unseen(
        filesystem.list_files(
            table.spark, [get_raw_path(data_dir, name) for name in table_names]
        )
    )

    def get_batch_ids(arrival: Arrival) -> list[str]:
        return [f"arrival-{arrival.number}-batch-{i}" for i in range(arrival.batches)]

    def apply_batches(arrival: Arrival, batch_dfs: Sequence[DataFrame]) -> None:
        for batch_id, batch_df in zip(get_batch_ids(arrival), batch_dfs, strict=True):
            table.apply(batch_id, batch_df)

    for last_arrival in ingestion_log.arrivals[-1:]:
        if not set(get_batch_ids(last_arrival)) <= set(table.batches()):
            apply_batches(
                last_arrival, split_fn(last_arrival.files, last_arrival.batches)
            )
    if new_files or not ingestion_log.arrivals:
        # Split first, so that rejected files aren't recorded as ingested and can still be fixed.
        batch_dfs = split_fn(new_files, batches)
        apply_batches(ingestion_log.record(new_files, batches), batch_dfs)


def stream_new_files(
    table: LiveTable,
    data_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    combine_fn: Callable[..., DataFrame] = lambda df: df,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream new files from raw tables into a live table and then stop, like a scheduled nightly run.

    ``columns_by_table`` maps each raw table to the columns to read, and ``combine_fn`` combines the streams into
    one input. A table stored as a folder is streamed in place. A single file can't span micro-batches, so it is
    split into chunks that are moved to an inbox one at a time, restarting the stream for each.
    """
    spark = table.spark
    inbox_root = f"{table.path}/inbox"
    paths = {name: get_raw_path(data_dir, name) for name in columns_by_table}
    ingestion_log = IngestionLog(spark, f"{table.path}/intake")
    if new_files := ingestion_log.unseen(filesystem.list_files(spark, paths.values())):
        ingestion_log.record(new_files, batches)
    batch_bytes = min(
        MAX_BATCH_BYTES,
        sum(file_info.size for file_info in new_files.values()) // batches
        or MAX_BATCH_BYTES,
    )

    streams, pending_moves = [], {}
    for name, path in paths.items():
        if filesystem.is_file(spark, path):
            for chunk in _split_into_chunks(
                table, data_dir, name, columns_by_table[name], batches
            ):
                pending_moves.setdefault(chunk.name, []).append(
                    (chunk.path, f"{inbox_root}/{name}/{chunk.name}")
                )
            filesystem.make_folder(spark, f"{inbox_root}/{name}")
            streams.append(read_inbox(spark, f"{inbox_root}/{name}", name))
        else:
            streams.append(read_inbox(spark, path, name, batch_bytes))
    for moves in list(pending_moves.values()) or [[]]:
        for chunk, destination in moves:
            filesystem.move(spark, chunk, destination)
        start_live_table_stream(
            combine_fn(*streams), table, f"{table.path}/checkpoint"
        ).awaitTermination()
    if not table.batches():
        table.apply(
            "nothing",
            combine_fn(
                *(
                    read_raw(spark, data_dir, name, among=[])
                    for name in columns_by_table
                )
            ),
        )


def _split_into_chunks(
    table: LiveTable,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    num_chunks: int,
) -> list[filesystem.FileEntry]:
    """Split a single-file table into consecutive chunks on first use, and list those not yet moved to the inbox."""
    spark = table.spark
    chunks_dir = f"{table.path}/stretches/{table_name}"
    if not filesystem.exists(spark, chunks_dir):
        raw_df = read_raw(spark, data_dir, table_name)
        temp_dir = f"{chunks_dir}-{uuid.uuid4().hex}"
        chunk_index = F.expr(
            f"_metadata.row_index * {num_chunks} div {max(raw_df.count(), 1)}"
        )
        raw_df.select(*columns, chunk_index.alias("stretch")).write.partitionBy(
            "stretch"
        ).parquet(temp_dir)
        filesystem.move(spark, temp_dir, chunks_dir)
    return filesystem.list_folder(spark, chunks_dir)
