"""Predefined jobs over a directory of corpus tables: documents, labels, benchmark, pages and conversations.

Each job applies one operator to a full table. When the operator's output is large, the job returns counts and
digests instead, which can be used to compare runs.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (
    archiving,
    bpe,
    chats,
    decontamination,
    near_duplicates,
    quality,
    secret_scan,
    toxicity,
)
from clickledger.llm.arrays import from_lists
from clickledger.llm.randomness import fit_margins
from clickledger.llm.tables import read_table, read_texts
from clickledger.llm.training import is_held_out
from clickledger.sources.workspace import create_scratch_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents, excluding the held-out set."""
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    assessment = quality.assess_quality("text", train_quality_model(spark, data_dir))
    return read_texts(spark, data_dir).select(
        *_prediction_columns(assessment["score"], MIN_QUALITY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label, held-out flag and toxic spans."""
    examples = toxicity.project_labels(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )
    assessment = toxicity.assess_toxicity("text", toxicity.fit_toxicity_model(examples))
    columns = *_prediction_columns(assessment["score"], MIN_TOXICITY), assessment[
        "spans"
    ].alias("spans")
    return read_texts(spark, data_dir).select(*columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.near_duplicate_groups(read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of matched items, and a contamination flag."""
    docs = decontamination.with_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of the pattern-matched spans, and all spans."""

    def serialise_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_texts(spark, data_dir)
    return docs.select(
        "doc_id", secret_scan.find_secrets("text", fit_margins(docs)).alias("secrets")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(serialise_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialise_spans("secrets").alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer_path)
    encoded = read_texts(spark, data_dir).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def page_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``target`` (a scratch folder by default) and list the archived pages."""
    target = target or create_scratch_folder(spark, "warc")
    archiving.archive_pages(read_table(spark, data_dir, "pages"), target)
    return archiving.list_archived_pages(spark, target)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping duplicates and snapshots of other conversations."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = from_lists(lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
