"""A five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the folder of the corpus tables. All but the
last return the same columns as their input. Each stage's output is written to Parquet before the next one reads
it, so losing an executor only reruns tasks of the current stage.

Every stage processes texts without truncation and returns empty output for empty input. Nulls in other columns
and extra columns of any name pass through, as do duplicate rows, except in the deduplication stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (
    bpe,
    decontamination,
    jobs,
    near_duplicates,
    quality,
    randomness,
    secret_scan,
)
from clickledger.llm.tables import read_table, read_texts
from clickledger.sources.tables import replace_table
from clickledger.sources.workspace import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score each text independently and drop rows below the quality threshold, including null and empty texts."""
    model = jobs.train_quality_model(spark, data_dir)
    return docs.filter(
        quality.assess_quality("text", model)["score"] >= jobs.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Texts with no words never match."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words are benchmark text. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping every row. ``n_chars`` is recomputed only for changed texts."""
    redacted_text = secret_scan.redact_secrets("text", randomness.fit_margins(docs))
    before_after_df = docs.withColumn(
        "text", F.struct(F.col("text").alias("before"), redacted_text.alias("after"))
    )
    column_updates = {"text": F.col("text.after")}
    if "n_chars" in docs.columns:
        is_changed = F.col("text.after") != F.col("text.before")
        column_updates["n_chars"] = F.when(
            is_changed, F.length("text.after")
        ).otherwise(F.col("n_chars"))
    return before_after_df.withColumns(column_updates)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into (doc_id, token_ids, n_tokens). A null or empty text has no tokens."""
    encoded_df = docs.select(
        "doc_id", bpe.encode("text", bpe.load_vocabulary()).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output under ``target`` or a scratch folder."""
    docs = read_texts(spark, data_dir)
    target = target or create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, data_dir), f"{target}/{name}")
    return docs
