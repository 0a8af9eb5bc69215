"""Strategies for incrementally merging batches into a stored result."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numbers import zero_if_null
from clickledger.operators.frames import union_by_name, sum_by
from clickledger.sources.batch_table import BatchTable

SIGN_COLUMN = "sign"
# An append-only table compacts its smallest partitions when it has more than this many.
MAX_PIECES = 12
# A batch's keys are broadcast as a bitmap of at most this many 64-bit words, regardless of batch size.
BITMAP_WORDS = 1 << 22


class LiveTable(ABC):
    """A result table stored under ``path`` and updated incrementally, one batch at a time."""

    # The input columns that the table uses.
    reads: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.table = BatchTable(spark, f"{path}/result")

    def parts(self, batch: DataFrame) -> DataFrame:
        """Transform input rows into updates. This must work row by row so that it can run on a stream."""
        return batch

    @abstractmethod
    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        """Apply the updates produced by :meth:`parts`, unless ``batch_id`` has already been applied."""

    def apply(self, batch_id: str, batch: DataFrame) -> None:
        """Transform and apply a batch of input rows, unless ``batch_id`` has already been applied."""
        self.absorb(batch_id, self.parts(batch))

    def batches(self) -> list[str]:
        """Return the ids of the batches applied so far."""
        return self.table.batches()

    def read(self) -> DataFrame:
        """Return the result over all applied batches."""
        return self.table.read()


class MergedTable(LiveTable):
    """A table of mergeable aggregates, such as sums or latest versions, each confined to one period partition.

    Every new row becomes a partial aggregate. These are merged with the stored aggregates of the affected
    partitions, which are then overwritten. Other partitions are untouched, and no earlier input is reread.
    """

    @abstractmethod
    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of each group."""

    @abstractmethod
    def period(self) -> Column:
        """Return the expression that assigns an aggregate to its period partition."""

    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        if self.table.has_applied(batch_id):
            return
        stored_periods = self.table.periods()
        affected_periods = (
            stored_periods & get_distinct_periods(updates_df, self.period())
            if stored_periods
            else set()
        )
        if affected_periods:
            updates_df = self.table.read(affected_periods).unionByName(updates_df)
        self.table.commit(
            batch_id, self.merge(updates_df), self.period(), replacing=affected_periods
        )


class AppendOnlySummaryTable(LiveTable):
    """A merge-on-read table of aggregates, where a new row may affect an aggregate in any partition.

    Updating in place would make every batch process the whole table. Instead, each batch appends its partial
    aggregates as a new partition, readers merge the partitions, and small partitions are periodically compacted.
    """

    @abstractmethod
    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of each group. Merging the result again must preserve its column types."""

    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        if not self.table.has_applied(batch_id):
            self.table.commit(
                batch_id, self.merge(updates_df), period=len(self.table.batches())
            )
        _compact_small_batches(self.table, self.table.batches(), self.merge)

    def read(self) -> DataFrame:
        return self.merge(self.table.read())


class RevisableTotalsTable(LiveTable):
    """A report on totals that aren't additive across batches, because a user's share depends on their history.

    A history table stores each batch's sums by ``sum_keys``. For the ``revised_by`` keys in a batch, the previous
    contributions are retracted from the totals and the updated ones are added. The rest of the history is
    filtered out during the scan, so it is neither shuffled nor recomputed.
    """

    sum_keys: tuple[str, ...]
    revised_by: tuple[str, ...]
    total_keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.history = BatchTable(spark, f"{path}/history")
        self.totals = BatchTable(spark, f"{path}/totals")

    @abstractmethod
    def contributions(self, sums_df: DataFrame) -> DataFrame:
        """Compute ``total_keys`` and additive measures from complete sums, separately per ``SIGN_COLUMN`` value."""

    @abstractmethod
    def report(self, totals_df: DataFrame) -> DataFrame:
        """Build the final report from the totals."""

    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        """Update the history, totals and report. If interrupted, the old report remains until a retry resumes."""
        if not self.history.has_applied(batch_id):
            self.history.commit(
                batch_id,
                sum_by(updates_df, *self.sum_keys),
                period=len(self.history.batches()),
            )
        if not self.totals.has_applied(batch_id):
            existing_totals = [self.totals.read()] if self.totals.batches() else []
            totals_df = sum_by(
                union_by_name([*existing_totals, self.revisions(batch_id)]),
                *self.total_keys,
            )
            self.totals.commit(
                batch_id,
                totals_df.filter(F.col("contributors") != 0),
                replacing=self.totals.periods(),
            )
        if not self.table.has_applied(batch_id):
            self.table.commit(
                batch_id,
                self.report(self.totals.read()),
                replacing=self.table.periods(),
            )
        # An interrupted batch is excluded from compaction until a retry applies it to the totals.
        _compact_small_batches(
            self.history,
            self.totals.batches(),
            lambda sums_df: sum_by(sums_df, *self.sum_keys),
        )

    def revisions(self, batch_id: str) -> DataFrame:
        """Compute the deltas to apply to the totals for one batch in the history."""
        new_df = self.history.read(batches=[batch_id])
        signed_df = new_df.withColumn(SIGN_COLUMN, F.lit(1))
        if applied_batches := self.totals.batches():
            previous_df = _prefilter_by_key_bitmap(
                self.history.read(batches=applied_batches), new_df, self.revised_by
            )
            signed_df = signed_df.unionByName(
                previous_df.withColumn(SIGN_COLUMN, F.explode(F.lit([-1, 1])))
            )
        contributions_df = self.contributions(
            sum_by(signed_df, SIGN_COLUMN, *self.sum_keys)
        ).withColumn("contributors", F.lit(1))
        measure_columns = [
            name
            for name in contributions_df.columns
            if name not in (SIGN_COLUMN, *self.total_keys)
        ]
        return contributions_df.selectExpr(
            *self.total_keys,
            *[
                f"if({SIGN_COLUMN} < 0, -{name}, {name}) AS {name}"
                for name in measure_columns
            ],
        )


def _prefilter_by_key_bitmap(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all existing rows for the keys in ``new_df`` and for the few false positives from hash collisions."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = new_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.bit_or(F.expr(bit_mask)).alias("_bits")
    )
    return existing_df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
        "left_semi",
    )


def _compact_small_batches(
    table: BatchTable,
    batches: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact the smallest partitions of ``batches`` once there are more than ``MAX_PIECES``.

    The two smallest are always merged. To limit write amplification, a larger partition is included only if
    those already selected add up to at least half its size.
    """
    partitions = table.periods(batches)
    if len(partitions) <= MAX_PIECES:
        return
    sizes = {partition: table.size([partition]) for partition in partitions}
    to_compact = []
    for partition in sorted(partitions, key=sizes.get):
        if len(to_compact) < 2 or sizes[partition] <= 2 * sum(
            map(sizes.get, to_compact)
        ):
            to_compact.append(partition)
    table.commit(
        batches[0],
        merge_fn(table.read(to_compact)),
        min(to_compact),
        replacing=to_compact,
    )


def get_distinct_periods(rows: DataFrame, period: Column) -> set[int]:
    """Collect the distinct periods in ``rows``. The result size depends on the time range, not the row count."""
    return {row[0] for row in rows.select(zero_if_null(period)).distinct().collect()}
