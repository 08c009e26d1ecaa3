"""Suffix-array deduplication: remove every passage that also occurs in an earlier document.

The corpus's suffix array is built blockwise. Spark partitions the suffixes into buckets, each task
sorts one bucket at a time (see ``suffix_sort``), and adjacent suffixes that share their first
``min_bytes`` bytes are duplicates. Bytes are compared, never hashes, so the result is exact.

A suffix is bucketed by its minimizer, or *anchor*: the short substring with the smallest hash in
its first ``min_bytes`` bytes. Suffixes that share those bytes are therefore co-located, as with
prefix bucketing. However, about twenty consecutive suffixes share an anchor, so they are shuffled
as one *run* of text instead of twenty.

Runs are shuffled in compressed *packets*, one per bin of buckets. With very many bins, packets
would be too small to compress, so each packet then holds all of a task's bins, and the task repacks
them by bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    changes,
    ragged_range,
    find_runs,
    mix_bits,
    find_tied_positions,
)
from shelfspark.llm.columns import join_lookup, null_to_empty
from shelfspark.llm.suffix_sort import uint64_prefix_keys, sort_suffixes
from shelfspark.scratch import materialize_and_release
from shelfspark.session import task_count

BIN_SUFFIXES = 6 << 20
BUCKET_SUFFIXES = 1 << 15
FAN_OUT = 1 << 13

_BINS_PER_TASK = 128
_UNPACKED_BYTES_PER_SUFFIX = 4
_ANCHOR_BYTES = 12
_MAX_RUN_LENGTH = 255
_SLICE_BYTES = 1 << 16
_SLICES_PER_FLUSH = 96
# The sample used to detect hot anchors is sized to contain this many suffixes per hot anchor.
_SAMPLED_SUFFIXES = 8000
_MAX_HOT_ANCHORS = 1 << 20

_RUN_DTYPE = np.dtype(
    {
        "names": ["id", "digest", "offset", "bin_in_packet", "suffixes", "bucket"],
        "formats": ["i8", "i4", "i4", "u2", "u1", "u1"],
    }
)
# A shuffled row is either a packet of runs for one bin, or a span already known to be a duplicate.
_SPANS_DDL = "id long, digest int, start int, end int"
_SHUFFLE_DDL = f"{_SPANS_DDL}, bin long, packet binary"
_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64()}
    | dict.fromkeys(("digest", "start", "end"), pa.int32())
    | {"bin": pa.int64(), "packet": pa.binary()}
)


def remove_repeated_passages(
    docs_df: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bin_suffixes: int = BIN_SUFFIXES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as byte offsets (``start``, ``end``), and ``kept``,
    the remaining bytes. ``kept`` is binary, since a span boundary may fall inside a character.
    Matches are found in the original input and never cross document boundaries. Repeats within a
    single document are ignored.

    Ids must be integers. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Empty input gives empty
    output, and other columns pass through.

    Each task holds one bin of about ``bin_suffixes`` suffixes at a time and sorts it in buckets of
    about ``bucket_suffixes``. To avoid skew, identical runs are deduplicated before the shuffle,
    and the suffixes of a hot anchor are distributed across all bins. The task count scales with the
    input size up to ``fan_out``, which is also the approximate limit on packets produced per few
    megabytes of text. None of these settings affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    text = null_to_empty(text_column).cast("binary")
    join_key = F.struct(
        F.col(id_column).cast("long").alias("id"), F.hash(text).alias("digest")
    )
    texts_df = docs_df.select(join_key["id"], join_key["digest"], text).toDF(
        "id", "digest", "text"
    )
    texts_df = texts_df.filter(
        F.col("id").isNotNull() & (F.length("text") >= min_bytes)
    )

    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    layout = _ShuffleLayout.of(
        total_bytes / bin_suffixes, task_count(docs_df.sparkSession), fan_out
    )
    hot_anchors = _find_hot_anchors(texts_df, min_bytes, bin_suffixes // 4)
    routed_df = texts_df.mapInArrow(
        partial(_route_runs_to_bins, width=min_bytes, hot=hot_anchors, spread=layout),
        _SHUFFLE_DDL,
    )
    binned_df = routed_df.repartitionById(
        layout.tasks, F.pmod("bin", F.lit(layout.tasks)).cast("int")
    )
    if layout.bins_per_packet > 1:
        binned_df = binned_df.mapInArrow(
            partial(_repack_by_bin, width=min_bytes, lot=bin_suffixes), _SHUFFLE_DDL
        )
    find_spans = partial(
        _find_repeated_spans,
        width=min_bytes,
        bin_size=bin_suffixes,
        bucket_size=bucket_suffixes,
    )
    spans_df = binned_df.sortWithinPartitions("bin").mapInArrow(find_spans, _SPANS_DDL)
    doc_spans_df = spans_df.groupBy(F.struct("id", "digest").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    merge_udf = F.arrow_udf(_merge_spans, "array<struct<start: int, end: int>>")
    merged_spans = merge_udf("spans.start", "spans.end")
    removals_df = materialize_and_release(
        doc_spans_df.select("key", merged_spans.alias("removed"))
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        removed = F.coalesce(matched["removed"], F.array())
        return {
            "removed": removed,
            "kept": F.arrow_udf(_remove_spans, "binary")(text, removed),
        }

    return join_lookup(docs_df, join_key, removals_df, build_output_columns)


class _ShuffleLayout(NamedTuple):
    """The number of sort tasks, packet addresses, and bins per address."""

    tasks: int
    addresses: int
    bins_per_packet: int

    @classmethod
    def of(cls, num_bins: float, min_tasks: int, fan_out: int) -> _ShuffleLayout:
        num_tasks = max(min_tasks, min(fan_out, math.ceil(num_bins / _BINS_PER_TASK)))
        bins_per_task = max(1, math.ceil(num_bins / num_tasks))
        if num_bins <= fan_out:
            return cls(num_tasks, num_tasks * bins_per_task, 1)
        return cls(
            num_tasks,
            num_tasks,
            min(bins_per_task, np.iinfo(_RUN_DTYPE["bin_in_packet"]).max),
        )


class _SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes.

    ``places`` holds each run's metadata, and ``texts`` holds its text through the first ``width``
    bytes of its last suffix.
    """

    places: np.ndarray
    texts: pa.Array

    @classmethod
    def of(
        cls, metadata: np.ndarray, data: bytes | np.ndarray, width: int
    ) -> _SuffixRuns:
        offsets = np.append(
            0, np.cumsum(metadata["suffixes"].astype(int) + (width - 1))
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return cls(
            metadata, pa.Array.from_buffers(pa.large_binary(), len(metadata), buffers)
        )

    @classmethod
    def joined(cls, parts: list[_SuffixRuns]) -> _SuffixRuns:
        metadata, texts = zip(*parts)
        # Arrow's memory pool would otherwise retain the memory used by earlier runs.
        pa.default_memory_pool().release_unused()
        return cls(np.concatenate(metadata, dtype=_RUN_DTYPE), pa.concat_arrays(texts))

    @classmethod
    def unpacked(cls, packets: list[bytes], width: int) -> _SuffixRuns:
        byte_planes, texts = [], []
        for data in map(zstandard.ZstdDecompressor().decompress, packets):
            count = int.from_bytes(data[:4], "big")
            byte_planes.append(
                np.ndarray((_RUN_DTYPE.itemsize, count), np.uint8, data, offset=4)
            )
            texts.append(data[4 + count * _RUN_DTYPE.itemsize :])
        metadata = np.concatenate(byte_planes, axis=1).T.copy().view(_RUN_DTYPE).ravel()
        return cls.of(metadata, b"".join(texts), width)

    def packed(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Serialize to a packet. Metadata uses byte planes, which compress far better than rows."""
        byte_planes = (
            self.places.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize).T.tobytes()
        )
        header = len(self.places).to_bytes(4, "big")
        return compressor.compress(b"".join([header, byte_planes, self.layout()[0]]))

    def layout(self) -> tuple[memoryview, np.ndarray]:
        """Return the concatenated texts and the start offset of each."""
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[self.texts.offset :][
            : len(self.texts) + 1
        ]
        return memoryview(data)[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0]

    def take(self, indices: np.ndarray) -> _SuffixRuns:
        return _SuffixRuns(self.places.take(indices), self.texts.take(indices))

    def split(self, is_group_start: np.ndarray) -> Iterator[_SuffixRuns]:
        for start, count in zip(*find_runs(is_group_start)):
            yield _SuffixRuns(
                self.places[start : start + count], self.texts.slice(start, count)
            )

    def sifted(self, width: int) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the indices of the runs that still need sorting, and the spans of duplicate runs.

        A run that also occurs in a document with a smaller id is a duplicate in full, so only the
        earlier occurrence is sorted. Runs from duplicate input rows are kept only once.
        """
        encoded = self.texts.dictionary_encode()
        text_codes = encoded.indices.to_numpy()
        doc_ids = self.places["id"].copy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_codes, doc_ids.view(np.int64))
        keep_mask = doc_ids == min_doc_ids[text_codes]
        duplicates = self.places[~keep_mask]

        tied_idx = np.flatnonzero(
            keep_mask & (np.bincount(text_codes, keep_mask)[text_codes] > 1)
        )
        _, unique_idx = np.unique(
            self.places[tied_idx].view(f"V{_RUN_DTYPE.itemsize}"), return_index=True
        )
        keep_mask[np.delete(tied_idx, unique_idx)] = False
        lengths = duplicates["suffixes"].astype(int) + (width - 1)
        return np.flatnonzero(keep_mask), _build_span_batch(
            duplicates, duplicates["offset"], lengths
        )


def _iter_text_slices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield text slices and their metadata in batches of about ``_SLICE_BYTES``.

    Long texts are split into overlapping slices so that no ``width``-byte substring is lost.
    """
    metadata, slices, size = [], [], 0
    for batch in batches:
        for doc_id, digest, text in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            text = text.as_py()
            for offset in range(0, len(text) - width + 1, _SLICE_BYTES):
                metadata.append((doc_id, digest, offset, 0, 0, 0))
                slices.append(text[offset : offset + _SLICE_BYTES + width - 1])
                size += len(slices[-1])
                if size >= _SLICE_BYTES:
                    yield np.array(metadata, _RUN_DTYPE), slices
                    metadata, slices, size = [], [], 0
    if slices:
        yield np.array(metadata, _RUN_DTYPE), slices


def _hash_substrings(
    prefix_keys: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return 32-bit hashes of the substrings at ``positions``. ``length`` must be at least 8."""
    hashes = prefix_keys[length - 8 :][positions] + GOLDEN_RATIO_64
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += prefix_keys[offset:][positions]
    return (mix_bits(hashes) >> 32).astype(np.uint32)


def _split_into_runs(
    slice_metadata: np.ndarray, slices: list[bytes], width: int, hot: HashIndex
) -> tuple[_SuffixRuns, np.ndarray]:
    """Split text slices into runs and return them with their partition keys.

    The key is the anchor's hash or, for a hot anchor, a hash of the suffix's first ``width`` bytes.
    """
    data = b"".join(slices)
    sizes = np.array([len(text_slice) for text_slice in slices])
    prefix_keys = uint64_prefix_keys(data, 2 * width)
    window_bytes = anchor_bytes = min(_ANCHOR_BYTES, width)
    minimizers = _hash_substrings(prefix_keys, slice(len(data) + width), anchor_bytes)
    while window_bytes < width:
        step = min(window_bytes - anchor_bytes + 1, width - window_bytes)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_bytes = window_bytes + step

    slice_starts = np.cumsum(sizes) - sizes
    suffix_counts = sizes - (width - 1)
    positions = ragged_range(slice_starts, suffix_counts)
    partition_keys = minimizers.take(positions)
    if len(hot):
        first_idx, counts = find_runs(changes(partition_keys))
        hot_idx = ragged_range(
            first_idx, counts * (hot.find(partition_keys[first_idx]) < len(hot))
        )
        partition_keys[hot_idx] = _hash_substrings(
            prefix_keys, positions[hot_idx], width
        )

    is_run_start = changes(partition_keys)
    is_run_start[np.cumsum(suffix_counts) - suffix_counts] = is_run_start[
        ::_MAX_RUN_LENGTH
    ] = True
    first_idx, counts = find_runs(is_run_start)
    starts = positions[first_idx]
    slice_idx = np.searchsorted(slice_starts, starts, side="right") - 1
    metadata = slice_metadata.take(slice_idx)
    metadata["offset"] += starts - slice_starts[slice_idx]
    metadata["suffixes"] = counts
    texts = np.frombuffer(data, np.uint8).take(
        ragged_range(starts, counts + (width - 1))
    )
    return _SuffixRuns.of(metadata, texts, width), partition_keys[first_idx]


def _iter_run_batches(
    batches: Iterable[pa.RecordBatch], width: int, hot: HashIndex
) -> Iterator[tuple[_SuffixRuns, np.ndarray]]:
    """Yield runs and their partition keys in batches of a few megabytes."""
    run_parts = (
        _split_into_runs(*slice_batch, width, hot)
        for slice_batch in _iter_text_slices(batches, width)
    )
    while buffer := list(islice(run_parts, _SLICES_PER_FLUSH)):
        runs = _SuffixRuns.joined([part for part, _ in buffer])
        partition_keys = np.concatenate([part for _, part in buffer])
        buffer.clear()
        yield runs, partition_keys


def _find_hot_anchors(texts: DataFrame, width: int, threshold: int) -> HashIndex:
    """Estimate from a sample which anchors have more than ``threshold`` suffixes.

    Sampling affects only partitioning, not the result.
    """

    def count_anchor_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_index = HashIndex(np.empty(0, np.uint32))
        for runs, partition_keys in _iter_run_batches(batches, width, empty_index):
            keep_idx, _ = runs.sifted(width)
            anchors, anchor_idx = np.unique(
                partition_keys[keep_idx], return_inverse=True
            )
            suffix_counts = np.bincount(anchor_idx, runs.places["suffixes"][keep_idx])
            yield pa.record_batch(
                {"anchor": anchors.astype(np.int64), "suffixes": suffix_counts}
            )

    sample_df = texts.sample(
        fraction=min(1.0, _SAMPLED_SUFFIXES / max(threshold, 1)), seed=0
    )
    anchor_counts = sample_df.mapInArrow(
        count_anchor_suffixes, "anchor long, suffixes double"
    ).groupBy("anchor")
    anchor_counts = anchor_counts.agg(F.sum("suffixes").alias("suffixes"))
    hot_df = anchor_counts.filter(F.col("suffixes") > min(threshold, _SAMPLED_SUFFIXES))
    top_anchors = hot_df.orderBy(F.desc("suffixes"), "anchor").take(_MAX_HOT_ANCHORS)
    return HashIndex(np.array([row["anchor"] for row in top_anchors], np.uint32))


def _route_runs_to_bins(
    batches: Iterable[pa.RecordBatch],
    width: int,
    hot: HashIndex,
    spread: _ShuffleLayout,
) -> Iterator[pa.RecordBatch]:
    """Route each run to a bin by its partition key. For duplicate runs, emit only the span."""
    for runs, partition_keys in _iter_run_batches(batches, width, hot):
        keep_idx, spans = runs.sifted(width)
        span_addresses = (
            mix_bits(spans["id"].to_numpy().view(np.uint64)) >> 16
        ) % spread.addresses
        spans = spans.append_column("bin", pa.array(span_addresses, pa.int64()))
        yield spans.append_column("packet", pa.nulls(len(spans), pa.binary()))

        hashes = mix_bits(partition_keys.astype(np.uint64))
        quotients, addresses = np.divmod(
            (hashes >> 16).astype(np.int64), spread.addresses
        )
        runs.places["bucket"] = hashes >> 56
        runs.places["bin_in_packet"] = quotients % spread.bins_per_packet
        yield _build_packets(runs, keep_idx, addresses)


def _repack_by_bin(
    batches: Iterable[pa.RecordBatch], width: int, lot: int
) -> Iterator[pa.RecordBatch]:
    """Repack a task's packets by bin, about ``lot`` suffixes at a time. Spans pass through."""

    def repack(packets: list[bytes]) -> pa.RecordBatch:
        runs = _SuffixRuns.unpacked(packets, width)
        return _build_packets(
            runs, np.arange(len(runs.places)), runs.places["bin_in_packet"]
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        yield batch.filter(batch["packet"].is_null()).cast(_SHUFFLE_ARROW_SCHEMA)
        for packet in batch["packet"].drop_null().to_pylist():
            buffer.append(packet)
            buffered_bytes += zstandard.frame_content_size(packet)
            if buffered_bytes > lot * _UNPACKED_BYTES_PER_SUFFIX:
                yield repack(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield repack(buffer)


def _build_packets(
    runs: _SuffixRuns, indices: np.ndarray, bins: np.ndarray
) -> pa.RecordBatch:
    """Compress the runs at ``indices`` into one packet row per bin."""
    compressor = zstandard.ZstdCompressor(level=1)
    indices = indices[np.argsort(bins[indices], kind="stable")]
    is_bin_start = changes(bins[indices])
    packets = [
        part.packed(compressor) for part in runs.take(indices).split(is_bin_start)
    ]
    columns = {
        field.name: pa.nulls(len(packets), field.type)
        for field in _SHUFFLE_ARROW_SCHEMA
    }
    columns |= {
        "bin": bins[indices][is_bin_start].astype(np.int64),
        "packet": pa.array(packets, pa.binary()),
    }
    return pa.record_batch(columns)


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], width: int, bin_size: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of each bin. Oversized bins are deduplicated while being read."""
    parts: list[_SuffixRuns] = []
    current_bin = None
    buffered_suffixes = 0
    limit = 2 * bin_size
    for batch in batches:
        yield batch.select(range(4)).drop_null()
        packets = batch.select(["bin", "packet"]).drop_null()
        for bin_id, packet in zip(packets["bin"].to_pylist(), packets["packet"]):
            if bin_id != current_bin:
                yield from _find_repeats_in_bin(parts, width, bucket_size)
                current_bin = bin_id
                buffered_suffixes = 0
                limit = 2 * bin_size
            parts.append(_SuffixRuns.unpacked([packet.as_py()], width))
            buffered_suffixes += int(parts[-1].places["suffixes"].sum())
            if buffered_suffixes > limit:
                yield _deduplicate_runs(parts, width)
                buffered_suffixes = int(parts[0].places["suffixes"].sum())
                limit = max(limit, 2 * buffered_suffixes)
    yield from _find_repeats_in_bin(parts, width, bucket_size)


def _deduplicate_runs(parts: list[_SuffixRuns], width: int) -> pa.RecordBatch:
    """Merge ``parts`` in place into one deduplicated part, sorted by bucket.

    Returns the spans of the duplicate runs.
    """
    runs = _SuffixRuns.joined(parts)
    parts.clear()
    keep_idx, spans = runs.sifted(width)
    parts.append(
        runs.take(keep_idx[np.argsort(runs.places["bucket"][keep_idx], kind="stable")])
    )
    return spans


def _find_repeats_in_bin(
    parts: list[_SuffixRuns], width: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Consume a bin's ``parts`` and yield its repeated spans.

    Buckets are sorted one at a time, and small buckets are coalesced.
    """
    if not parts:
        return
    span_batches = [_deduplicate_runs(parts, width)]
    runs = parts.pop()
    sizes = np.bincount(runs.places["bucket"], runs.places["suffixes"])
    bucket_groups = (np.cumsum(sizes) - sizes) // bucket_size
    for bucket in runs.split(changes(bucket_groups[runs.places["bucket"]])):
        span_batches.append(_find_repeats_in_bucket(bucket, width))
    yield pa.concat_batches(span_batches)


def _find_repeats_in_bucket(bucket: _SuffixRuns, width: int) -> pa.RecordBatch:
    text, run_starts = bucket.layout()
    counts = bucket.places["suffixes"].astype(int)
    order, is_group_start = sort_suffixes(text, ragged_range(run_starts, counts), width)
    tied_idx = find_tied_positions(is_group_start)
    order, (first_idx, sizes) = order[tied_idx], find_runs(is_group_start[tied_idx])
    doc_ids = bucket.places["id"][np.searchsorted(run_starts, order, side="right") - 1]
    repeats = np.sort(
        order[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, first_idx), sizes)]
    )

    first_idx, lengths = find_runs(changes(repeats - np.arange(len(repeats))))
    run_idx = np.searchsorted(run_starts, repeats[first_idx], side="right") - 1
    metadata = bucket.places[run_idx]
    starts = metadata["offset"] + repeats[first_idx] - run_starts[run_idx]
    return _build_span_batch(metadata, starts, lengths + (width - 1))


def _build_span_batch(
    metadata: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch of spans, merging each span that continues the previous one."""
    ends = starts + lengths
    is_span_start = changes(metadata["id"], metadata["digest"])
    is_span_start[1:] |= (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1])
    first_idx = np.flatnonzero(is_span_start)
    return pa.record_batch(
        {
            "id": metadata["id"][first_idx],
            "digest": metadata["digest"][first_idx],
            "start": starts[first_idx].astype(np.int32),
            "end": np.maximum.reduceat(ends, first_idx).astype(np.int32),
        }
    )


def _merge_spans(starts, ends):
    """Return the union of each row's spans. Sorting starts and ends separately preserves it."""
    row_keys = (
        np.repeat(np.arange(len(starts)), starts.value_lengths().to_numpy()) << 32
    )
    start_keys, end_keys = (
        np.sort(row_keys | endpoints.flatten().to_numpy())
        for endpoints in (starts, ends)
    )
    first_idx, counts = find_runs(start_keys > np.append(-1, end_keys[:-1]))
    bounds = [
        endpoints.astype(np.int32)
        for endpoints in (start_keys[first_idx], end_keys[first_idx + counts - 1])
    ]
    offsets = np.searchsorted(
        row_keys[first_idx], np.arange(len(starts) + 1) << 32
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _remove_spans(texts, removed):
    starts, ends = (
        iter(endpoints.to_pylist()) for endpoints in removed.flatten().flatten()
    )
    cleaned_texts = []
    for text, count in zip(texts, removed.value_lengths().to_pylist()):
        text = text.as_py()
        keep_ranges = zip(
            [0, *islice(ends, count)], [*islice(starts, count), len(text)]
        )
        cleaned_texts.append(b"".join(text[start:end] for start, end in keep_ranges))
    return pa.array(cleaned_texts, pa.binary())
