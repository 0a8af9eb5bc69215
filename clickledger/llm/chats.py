"""Deduplicate cumulative conversation snapshots and render them for training.

A service that logs the full history with every request stores a conversation once per turn. Each snapshot is
a prefix of the next, so training on all of them would repeat the early turns. This module computes a rolling
hash of every conversation prefix, then uses an anti-join to drop conversations that are a proper prefix of
another. That step shuffles only hashes and aggregates them before any join, so neither a common opening greeting
nor a heavily duplicated conversation creates a hot key. Everything runs in Spark SQL.

Input rows are (conv_id, turn, role, text); other columns are ignored. A null role defaults to ``unknown`` and null
text to an empty string. Duplicate rows count once. Turns are ordered by ``turn``, nulls last, with ties broken by
content hash; only the relative order matters. Rows with a null ``conv_id`` are dropped, and empty input produces
empty output.
"""

from __future__ import annotations

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.spans import prefix_scan
from clickledger.llm.tables import LOOKUP_BYTES
from clickledger.operators.skew import join_lookup, with_running_count
from clickledger.sources.workspace import broadcast_if_small, checkpoint_to_parquet

PART_TURNS = 1_024

_LAST_TURN = 2**63 - 1


class Template(NamedTuple):
    """A chat template. Each turn renders as ``before_role``, role, ``before_text``, text and ``after_text``."""

    before_role: str
    before_text: str
    after_text: str


CHATML = Template("<|im_start|>", "\n", "<|im_end|>\n")


def maximal_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for conversations that are not a proper prefix of another.

    Identical conversations are deduplicated, keeping the smallest id.
    """
    digests = checkpoint_to_parquet(
        _normalise_turns(turns)
        .select("conv_id", "turn", _turn_digest().alias("digest"))
        .distinct()
    )
    block = F.floor(F.col("turn") / part_turns)
    length = F.col("rows_before") + 1
    numbered_turns = checkpoint_to_parquet(
        with_running_count(digests, ["conv_id"], ["turn", "digest"], block).select(
            "conv_id",
            "turn",
            length.alias("length"),
            F.col("group_rows").alias("n_turns"),
            _prefix_hash_term(length, F.col("digest")).alias("term"),
        )
    )
    prefixes = checkpoint_to_parquet(
        with_running_count(
            numbered_turns, ["conv_id"], ["length"], block, weight=F.col("term")
        ).select(
            "conv_id",
            "length",
            "n_turns",
            (F.col("rows_before") + F.col("term")).alias("prefix_hash"),
        )
    )
    proper_prefixes = (
        prefixes.filter(F.col("length") < F.col("n_turns"))
        .select("length", "prefix_hash")
        .distinct()
    )
    return (
        prefixes.filter(F.col("length") == F.col("n_turns"))
        .groupBy("length", "prefix_hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, ["length", "prefix_hash"], "left_anti")
        .select("conv_id", F.col("length").alias("n_turns"), "n_copies")
    )


def format_chats(
    turns: DataFrame,
    template: Template = CHATML,
    trained_role: str = "assistant",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render the :func:`maximal_conversations` as (conv_id, part, n_turns, n_copies, text, trained_spans).

    ``trained_spans`` holds the (start, end) code point offsets of each ``trained_role`` message, including its end
    marker. A conversation yields one row, part 0, unless it has more than ``part_turns`` distinct turn numbers.
    In that case it is split into consecutive parts at multiples of ``part_turns``, so no task has to collect all
    of it. Text is never truncated or escaped.
    """
    df, turn = _normalise_turns(turns), F.col("turn")
    long_convs = (
        df.groupBy("conv_id")
        .agg((F.count_distinct(turn) > part_turns).alias("is_long"))
        .filter("is_long")
    )
    df = join_lookup(
        df, broadcast_if_small(long_convs, LOOKUP_BYTES), ["conv_id"], "left"
    )
    df = df.withColumn(
        "block", F.when(F.col("is_long"), F.floor(turn / part_turns)).otherwise(0)
    )
    maximal_blocks = (
        df.select("conv_id", "block")
        .distinct()
        .withColumn(
            "part",
            F.row_number().over(Window.partitionBy("conv_id").orderBy("block")) - 1,
        )
        .join(maximal_conversations(turns, part_turns), "conv_id")
    )
    messages = F.sort_array(
        F.collect_set(F.struct(turn, _turn_digest().alias("digest"), "role", "text"))
    )
    parts = (
        df.groupBy("conv_id", "block")
        .agg(messages.alias("said"))
        .join(maximal_blocks, ["conv_id", "block"])
    )

    before_role, before_text, after_text = map(F.lit, template)
    rendered = F.transform(
        "said",
        lambda msg: F.concat(
            before_role, msg["role"], before_text, msg["text"], after_text
        ),
    )
    spans = F.zip_with(
        "said",
        prefix_scan(
            F.transform(rendered, lambda turn_text: F.length(turn_text)), operator.add
        ),
        lambda msg, end: F.when(
            msg["role"] == trained_role,
            F.struct(
                (end - F.length(msg["text"]) - len(template.after_text)).alias("start"),
                end.alias("end"),
            ),
        ),
    )
    text = F.array_join(rendered, "").alias("text")
    trained_spans = F.array_compact(spans).alias("trained_spans")
    return parts.select("conv_id", "part", "n_turns", "n_copies", text, trained_spans)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _turn_digest() -> Column:
    """Return a 128-bit digest of a turn's role and text."""
    return F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)), 1, 16
    )


def _prefix_hash_term(position: Column, digest: Column) -> Column:
    """Return an 88-bit hash of a turn and its position. A prefix hash is the exact sum of these terms."""
    hex_hash = F.sha2(F.concat(digest, position.cast("string").cast("binary")), 256)
    high, low = (
        F.conv(F.substring(hex_hash, start, 11), 16, 10).cast("decimal(14)")
        for start in (1, 12)
    )
    return (high * F.lit(2**44).cast("decimal(14)") + low).cast("decimal(28)")
