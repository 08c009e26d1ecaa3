"""Corpus pipeline: toxicity filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm import queries
from shelfspark.llm.columns import filter_preserving_columns
from shelfspark.llm.decontamination import flag_contaminated
from shelfspark.llm.mixing import repeat_rows
from shelfspark.llm.near_duplicates import drop_near_duplicates
from shelfspark.llm.sharding import assign_shards
from shelfspark.operators.joins import unique_column_name
from shelfspark.scratch import materialize

_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    All documents are kept if there are no toxic labels. Null and empty texts are not exempt: they
    are scored as texts with no words.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    return filter_preserving_columns(
        docs,
        _INPUT_COLUMNS,
        lambda df: queries.classify_toxicity(df, labels).filter("NOT toxic"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs,
        _INPUT_COLUMNS,
        lambda df: flag_contaminated(df, benchmark).filter("NOT contaminated"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, emitting one row per sampled copy. Null is its own source."""
    return filter_preserving_columns(
        docs, _INPUT_COLUMNS, lambda df: repeat_rows(queries.mix_by_word_count(df))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Duplicate texts go to the same shard.

    The size of a null or empty text is just the per-record overhead. An existing ``size`` column
    is preserved, and the new one is then named ``_size``.
    """
    size_column = (
        unique_column_name("size", docs)
        if "size" in map(str.lower, docs.columns)
        else "size"
    )
    sized_docs = docs.withColumn(size_column, queries.record_bytes())
    return assign_shards(sized_docs, queries.SHARDS, size_column=size_column)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), columnar=True)
    return docs
