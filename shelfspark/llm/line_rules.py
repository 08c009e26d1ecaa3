"""Quality rules for per-host boilerplate lines and for repetition within a text.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.columns import (
    WORD_PATTERN,
    join_lookup,
    document_key,
    let,
    null_to_empty,
    shingles,
    total,
    words,
)
from shelfspark.operators.joins import join_dimension
from shelfspark.scratch import materialize, materialize_counted

# The characters that count as symbols.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Any whitespace within a line other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t\x0B\f\r](?:[ \t\x0B\f\r]+|(?<! ))"


def text_signals(text: Column | str, window_size: int = 5) -> Column:
    """Return a struct of quality signal counts for a text, all 0 if it is null or empty.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by any n-gram of ``window_size`` words that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                shingles(tokens, window_size),
                lambda ngrams: _count_words_in_duplicate_windows(ngrams, window_size),
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(words(text), compute_signals)


def remove_frequent_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_documents: int = 5,
    max_share: float = 0.002,
    hard_max_documents: int = 100,
    min_words: int = 10,
    min_word_share: float = 0.3,
) -> DataFrame:
    """Remove each host's boilerplate lines, and flag documents with too little remaining content.

    Lines are normalized for comparison by lowercasing, replacing numbers with 0 and collapsing
    whitespace. A line is removed if its document frequency within a host exceeds ``max_documents``,
    and also exceeds either ``max_share`` of the host's documents or ``hard_max_documents``. Blank
    lines are always kept. Adds ``clean_text``, ``n_lines_removed``, ``n_words_left`` and
    ``depleted``, which is true if fewer than ``min_words`` words or less than ``min_word_share`` of
    the original words remain.

    A null host is treated as a separate host. A null text stays null, and null and empty texts are
    marked ``depleted``. Rows with the same id and text count as one document and get the same
    result. Empty input gives empty output, and other columns pass through. Lines are shuffled as
    hashes, and the text is shuffled only if ``clean_text`` is used.
    """
    host = F.xxhash64(F.col(host_column).isNull(), host_column)
    key = F.struct(
        host.alias("host"), document_key(id_column, text_column).alias("document")
    )
    hashed = docs.select(key.alias("key"), _hash_lines(text_column).alias("lines"))
    hashed = materialize(hashed.dropDuplicates(["key"]), columnar=True)
    frequent, frequent_count = _find_frequent_lines(
        hashed, max_documents, max_share, hard_max_documents
    )

    lines = hashed.select("key", F.inline("lines"))
    lines = lines.withColumn("line", F.xxhash64("key.host", "hash"))
    removed = join_dimension(
        lines, frequent, "line", spread_by="key", at_most=frequent_count
    )
    removal_stats = removed.groupBy("key").agg(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("lost")
    )
    word_counts = hashed.select("key", total(F.col("lines.words")).alias("words"))

    def build_output_columns(match: Column) -> dict[str, Column]:
        remaining_words = match["words"] - F.coalesce(match["lost"], F.lit(0))
        return {
            "clean_text": _remove_lines(F.col(text_column), match["numbers"]),
            "n_lines_removed": F.coalesce(
                F.array_size(match["numbers"]), F.lit(0)
            ).cast("long"),
            "n_words_left": remaining_words,
            "depleted": (remaining_words < min_words)
            | (remaining_words < min_word_share * match["words"]),
        }

    return join_lookup(
        docs, key, word_counts.join(removal_stats, "key", "left"), build_output_columns
    )


def _find_frequent_lines(
    hashed: DataFrame, max_documents: int, max_share: float, hard_max_documents: int
) -> tuple[DataFrame, int]:
    """Return the (host, line) hashes above their host's frequency threshold, and their count."""
    host_lines = hashed.select(
        "key.host", F.explode(F.array_distinct("lines.hash")).alias("hash")
    )
    counts = (
        host_lines.groupBy("host", "hash")
        .count()
        .filter(F.col("count") > max_documents)
    )
    host_sizes = hashed.groupBy("key.host").agg(F.count("*").alias("documents"))
    host_sizes, host_count = materialize_counted(host_sizes)
    hosts = hashed.select("key.host")
    counts = join_dimension(
        counts,
        host_sizes,
        "host",
        spread_by="hash",
        key_source=hosts,
        at_most=host_count,
    )
    threshold = F.least(max_share * F.col("documents"), F.lit(hard_max_documents))
    frequent = counts.filter(F.col("count") > threshold)
    return materialize_counted(
        frequent.select(F.xxhash64("host", "hash").alias("line"))
    )


def _hash_lines(text_column: str) -> Column:
    """Return the line number, hash and word count of each normalized, non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        word_count = F.when(line == "", 0).otherwise(space_count + 1).alias("words")
        return F.struct(
            line_number.alias("number"), F.xxhash64(line).alias("hash"), word_count
        )

    text_column = F.regexp_replace(F.lower(null_to_empty(text_column)), "[0-9]+", "0")
    lines = F.split(
        F.regexp_replace(text_column, _IRREGULAR_WHITESPACE_PATTERN, " "), "\n"
    )
    line_structs = F.transform(
        F.transform(lines, lambda line: F.trim(line)), build_line_struct
    )
    return F.filter(line_structs, lambda line: line["words"] > 0)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_duplicate_windows(ngrams: Column, window_size: int) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            preceding = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == preceding["text"]) | (
                ngram["text"] == following["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The last start has no successor, and least() skips the resulting null.
        span_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(window_size)
            ),
        )
        return total(span_lengths)

    indexed = F.transform(
        ngrams, lambda text, index: F.struct(text.alias("text"), index.alias("start"))
    )
    covered_count = let(
        let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(covered_count)
