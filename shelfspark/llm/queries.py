"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.alignment import align_tokens
from shelfspark.llm.columns import join_lookup, document_key, null_to_empty, word_count
from shelfspark.llm.decontamination import flag_contaminated
from shelfspark.llm.encoding import Tokenizer
from shelfspark.llm.fill_in_middle import fill_in_middle, restore_text
from shelfspark.llm.line_rules import remove_frequent_lines, text_signals
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_duplicates import group_near_duplicates
from shelfspark.llm.packing import pack_documents, explode_pieces
from shelfspark.llm.pseudo_likelihood import fit_language_model, score_pseudo_likelihood
from shelfspark.llm.quality_classifier import fit_quality, score_quality
from shelfspark.llm.sharding import assign_shards
from shelfspark.llm.suffix_dedup import remove_repeated_passages
from shelfspark.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from shelfspark.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, build_host_graph
from shelfspark.operators.ordering import with_position
from shelfspark.scratch import materialize, materialize_counted

SCORE_CUTOFF = 0.3
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
REPEAT_BYTES = 50
MAX_EPOCHS = 3
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each one's best match."""
    docs = read_table(spark, data_dir, "documents")
    flagged = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and apply per-language thresholds, holding out a quarter of the labels."""
    held_out = _assign_fold(4) == 2
    docs = read_table(spark, data_dir, "documents")
    classified = classify_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    over_threshold = F.col("toxic").alias("over_threshold")
    return classified.select(
        *_prediction_columns(held_out), "threshold", over_threshold
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("digest"),
    )
    sharded = assign_shards(records, SHARDS, group_column="digest")
    policy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", policy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    mixed = mix_by_word_count(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation in the link graph."""
    pages = read_table(spark, data_dir, "pages")
    classified = filter_urls(pages, URL_RULES, build_host_graph(pages))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts and whether to keep it after boilerplate removal."""
    docs = read_table(spark, data_dir, "documents")
    n_words = F.col("signals.n_words")
    base_failed = (n_words < 10) | (
        100 * F.col("signals.n_repeat_words") > 20 * n_words
    )
    return remove_frequent_lines(
        docs.withColumn("signals", text_signals("text"))
    ).select(
        "doc_id",
        "signals.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_lines_removed",
        "n_words_left",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_pseudo_likelihood(docs, fit_language_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document, holding out a fifth of the labels."""
    held_out = _assign_fold(5) == 0
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(*_prediction_columns(held_out))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of output and restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and report how frequent the alignment links are."""
    a, b = (Tokenizer.load(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    aligned = align_tokens(read_table(spark, data_dir, "documents"), a, b)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    metric_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return aligned.select("doc_id", *metric_columns, digest.alias("groups_sha256"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, and return each piece's position and checksum."""
    tokenizer = Tokenizer.load(PACKING_TOKENIZER, tokenizer_dir, special_as_text=False)
    docs = read_table(spark, data_dir, "documents")
    pieces = explode_pieces(
        pack_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    )
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train and calibrate on ``labels``, and classify every document. Each text is scored once."""
    key = document_key("doc_id", "text")
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    scores = materialize(
        scores.select(key.alias("key"), "doc_id", "lang", "score"), columnar=True
    )
    doc_scores = scores.groupBy("key").agg(F.max("score").alias("score"))
    scored = join_lookup(docs, key, doc_scores, lambda match: {"score": match["score"]})
    return flag_toxic(scored, calibrate_thresholds(scores, labels))


def mix_by_word_count(docs: DataFrame) -> DataFrame:
    """Mix sources by word count, with weights cycling 1, 2, 3 in code point order, nulls last."""
    sort_keys = {"is_null": F.col("source").isNull(), "name": null_to_empty("source")}
    sources, count = materialize_counted(
        docs.select("source").distinct().withColumns(sort_keys)
    )
    numbered = with_position(sources, [*sort_keys], "number", count)
    weights = numbered.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight"))
    return mix_sources(
        docs.withColumn("size", word_count("text")), weights, max_epochs=MAX_EPOCHS
    )


def record_bytes() -> Column:
    return _text_bytes() + RECORD_OVERHEAD_BYTES


def _text_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(held_out: Column) -> list[Column]:
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= SCORE_CUTOFF).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out, F.col("score"), predicted]
