"""Read multiline CSV files into typed records, processing file splits in parallel.

Whether a line break ends a record depends on the number of quotes before it. The first pass counts
quotes per file split, so each task in the second pass knows whether it starts inside a quoted field
and can merge its lines locally. Only the *fragments* of records that cross a split boundary, or a
batch boundary within a split, are shuffled.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions.csv_fields import has_valid_quoting, with_typed_fields
from shelfspark.operators.joins import stack
from shelfspark.scratch import materialize_with_metrics, scratch_root
from shelfspark.session import task_count

_SPLIT_KEYS = ["file", "start"]
_FRAGMENT_SCHEMA = (
    "file long, start long, serial long, is_header boolean, "
    "record binary, toggled long, ends_quoted boolean"
)


def read_records(
    spark: SparkSession, paths: list[str], schema: StructType
) -> tuple[DataFrame, int]:
    """Return the parsed records, excluding each file's header, and a malformed record count.

    The count may be inexact, but is 0 only if no record is malformed. Record size is limited only
    by what Spark can hold in a single value.
    """
    lines_df = _read_lines(spark, paths)
    splits_df, split_metrics = materialize_with_metrics(
        _summarize_splits(lines_df),
        toggles=F.sum("own_toggles"),
        unclosed=F.count_if("is_unclosed"),
    )
    # Safe to broadcast: there is one row per split, and Spark already holds far more per split.
    lines_df = lines_df.join(F.broadcast(splits_df), _SPLIT_KEYS)
    lines_df = lines_df.withColumn(
        "is_header", F.col("serial").eqNullSafe(F.col("header"))
    )
    if not split_metrics["toggles"]:
        return _parse_records(lines_df.filter(~F.col("is_header")), schema)

    starts_quoted = F.col("toggled") % 2 == 1
    ends_quoted = F.col("ends_quoted")
    is_fragment = starts_quoted | ends_quoted
    merged_df = _merge_lines_within_splits(lines_df).filter(
        is_fragment | ~F.col("is_header")
    )
    # Stray quotes can enclose most of a file, so reject invalid fragments before reassembly.
    opening_quote, closing_quote = (
        F.when(is_quoted, '"').otherwise("")
        for is_quoted in (starts_quoted, ends_quoted)
    )
    balanced_fragment = _strip_carriage_return(
        F.concat(opening_quote, "fragment", closing_quote)
    )
    fragment = F.when(is_fragment, F.col("record"))
    complete_record = F.when(~is_fragment, _strip_carriage_return(F.col("record")))
    parsed_df, parse_metrics = materialize_with_metrics(
        with_typed_fields(
            merged_df.withColumns({"fragment": fragment, "record": complete_record}),
            schema,
        ),
        columnar=True,
        fragments=F.count("fragment"),
        bad=F.count_if(F.coalesce(~has_valid_quoting(balanced_fragment), "malformed")),
    )
    complete_df = parsed_df.filter(~is_fragment).select(*schema.fieldNames())
    malformed_count = parse_metrics["bad"] or split_metrics["unclosed"]
    if malformed_count or not parse_metrics["fragments"]:
        return complete_df, malformed_count
    reassembled_df, malformed_count = _parse_records(
        _merge_fragments_across_splits(parsed_df.filter(is_fragment)), schema
    )
    return stack(complete_df, reassembled_df), malformed_count


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line with its split, its position and whether it ``toggles`` the quote state.

    Uses a dedicated session so that both passes get the same splits even if executors are added or
    removed in between. The session also writes parsed rows compactly, with delta-encoded IDs.
    """
    scratch_root(spark)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.minPartitionNum", task_count(spark))
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    session.conf.set("parquet.writer.version", "v2")
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace(F.col("value"), F.lit('"'))
    )
    return session.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("record"),
        (quote_count % 2).alias("toggles"),
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's preceding quote toggle count (``toggled``) and any header's position."""
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum("toggles").alias("own_toggles"), F.min("serial")
    )
    file_window = Window.partitionBy("file").orderBy("start")
    cumulative_toggles = F.sum("own_toggles").over(file_window)
    return splits_df.select(
        *_SPLIT_KEYS,
        "own_toggles",
        (cumulative_toggles - F.col("own_toggles")).alias("toggled"),
        F.when(F.lag("start").over(file_window).isNull(), F.col("min(serial)")).alias(
            "header"
        ),
        (
            F.lead("start").over(file_window).isNull() & (cumulative_toggles % 2 == 1)
        ).alias("is_unclosed"),
    )


def _merge_lines_within_splits(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each split into complete records or fragments.

    Uses ``mapInArrow`` because no built-in Spark function computes a running count within a task
    without a shuffle. The helpers are nested so that they are serialized with the tasks and
    executors do not need the package installed.
    """

    def merge_lines(
        split_batch: pa.RecordBatch, cumulative_toggles: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.union1d(
            [0, len(split_batch)], np.flatnonzero(cumulative_toggles % 2 == 0)
        )
        lines = split_batch["record"].cast(pa.binary())
        records = pc.binary_join(pa.LargeListArray.from_arrays(offsets, lines), b"\n")
        merged = split_batch.select([*_SPLIT_KEYS, "serial", "is_header"]).take(
            offsets[:-1]
        )
        merged = merged.append_column("record", records)
        merged = merged.append_column(
            "toggled", pa.array(cumulative_toggles[offsets[:-1]])
        )
        return merged.append_column(
            "ends_quoted", pa.array(cumulative_toggles[offsets[1:]] % 2 == 1)
        )

    def process_batches(batches):
        toggles_by_split = {}
        for batch in batches:
            key_changed = [np.diff(batch[name].to_numpy()) != 0 for name in _SPLIT_KEYS]
            split_starts = np.flatnonzero(np.any(key_changed, axis=0)) + 1
            for start, end in pairwise([0, *split_starts, len(batch)]):
                split_batch = batch[start:end]
                split_key = tuple(batch[name][start].as_py() for name in _SPLIT_KEYS)
                prior_toggles = toggles_by_split.get(
                    split_key, split_batch["toggled"][0].as_py()
                )
                cumulative_toggles = np.cumsum(
                    np.append(prior_toggles, split_batch["toggles"])
                )
                toggles_by_split[split_key] = cumulative_toggles[-1]
                yield merge_lines(split_batch, cumulative_toggles)

    columns = [*_SPLIT_KEYS, "serial", "is_header", "toggled", "toggles"]
    merged_df = lines_df.select(*columns, F.col("record").cast("binary")).mapInArrow(
        process_batches, _FRAGMENT_SCHEMA
    )
    return merged_df.withColumn("record", F.col("record").cast("string"))


def _merge_fragments_across_splits(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records by grouping fragments between the same pair of quote toggles in a file."""
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", "serial", "fragment"))
    )
    records_df = fragments_df.groupBy("file", F.shiftright("toggled", 1)).agg(
        F.array_join(sorted_fragments["fragment"], "\n").alias("record"),
        F.bool_or("is_header").alias("is_header"),
    )
    return records_df.filter(~F.col("is_header"))


def _parse_records(records_df: DataFrame, schema: StructType) -> tuple[DataFrame, int]:
    stripped_df = records_df.select(
        _strip_carriage_return(F.col("record")).alias("record")
    )
    parsed_df, metrics = materialize_with_metrics(
        with_typed_fields(stripped_df, schema),
        columnar=True,
        malformed=F.count_if("malformed"),
    )
    return parsed_df.select(*schema.fieldNames()), metrics["malformed"]


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
