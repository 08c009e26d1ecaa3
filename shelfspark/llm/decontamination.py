"""Benchmark decontamination: find documents containing exact or near copies of benchmark items.

1. Compute a 63-bit SimHash for each item-sized sliding window of every document.
2. Split each fingerprint into blocks, and index each item under every value within
   ``radius // blocks`` bits of each of its blocks. Two fingerprints within the Hamming radius are
   that close in at least one block, so no pair is missed (Norouzi et al., 2012).
3. Verify each candidate using the exact weighted Jaccard similarity of five-word shingles.

Windows advance by a stride of a few words, and their sizes are rounded down to whole strides. To
compensate, each item is indexed at every offset within a stride, so a document window aligns with
an item window wherever a copy starts. Only built-in Spark functions are used, and the search runs
in the scan stage, so only candidates are shuffled.

For large benchmark suites, the index is kept small by enumerating some bit flips at index time and
the rest at probe time. This finds the same pairs and avoids extra scans of the documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfspark.llm.columns import (
    join_lookup,
    document_key,
    let,
    shingles,
    extract_terms,
)
from shelfspark.operators.distinct import WORD_BITS, bitmap_bit_mask, bitmap_word_index
from shelfspark.operators.joins import join_dimension, stack
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.scratch import materialize, materialize_counted

FINGERPRINT_BITS = 63

_BLOCK_BITS = 16
_BLOCKS = 4
_BITMAP_FILTER_BITS = 1 << 23
_STRIDES_PER_TILE = 256
_STRIDES_PER_SEGMENT = 10
_INDEX_ROW_BYTES = 24
_WINDOW_ROW_BYTES = 48
_SHINGLE_ROW_BYTES = 56


class _SearchScale(NamedTuple):
    """Search parameters for items with at least ``min_words`` words.

    A feature is ``feature_words`` consecutive words. A SimHash's 63 bit counters are packed into
    ``lane_bits`` longs, in lanes of that many bits. Each lane's top bit guards against carries.
    """

    min_words: int
    feature_words: int
    stride: int
    lane_bits: int

    @property
    def ones(self) -> int:
        return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, self.lane_bits))

    @property
    def guards(self) -> int:
        return self.ones << (self.lane_bits - 1)


_SEARCH_SCALES = (
    _SearchScale(min_words=1, feature_words=1, stride=1, lane_bits=7),
    _SearchScale(min_words=12, feature_words=2, stride=4, lane_bits=7),
    _SearchScale(min_words=68, feature_words=2, stride=8, lane_bits=9),
    _SearchScale(min_words=264, feature_words=2, stride=32, lane_bits=21),
    _SearchScale(min_words=1 << 20, feature_words=2, stride=32, lane_bits=63),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    radius: int = 11,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    index_bytes: int = 256 << 20,
) -> DataFrame:
    """Return one row per matching document-item pair: ``key``, ``item_id``, ``similarity``, and
    ``start``, the zero-based word offset of the best window. ``key.id`` is the document id.

    Matching ignores case and punctuation. Exact copies are always found, and edited copies are
    found if their fingerprint is within ``radius``. Each shingle is weighted by the inverse of the
    number of items containing it, which down-weights shared templates. Items shorter than a shingle
    must match in full. Null texts and texts without words never match. Items with identical words
    are deduplicated, keeping the smallest id. In scripts without spaces, each character is a word.

    Each item size class takes one scan of the documents and broadcasts at most about
    ``index_bytes``. At radius 11, a short item uses 50 kB in the fastest index and 0.6 kB in the
    smallest. A class is split into batches only if even the smallest index exceeds the limit. Each
    candidate alignment is verified in full, so a match's worst-case cost is quadratic in item length.
    """
    texts = docs.select(document_key(id_column, text_column).alias("key"), text_column)
    texts = texts.toDF("key", "text")
    items = benchmark.select(item_id_column, extract_terms(item_text_column)).toDF(
        "item_id", "words"
    )
    items = _assign_item_batches(items, shingle_words, index_bytes)
    weights = _shingle_weights(items, shingle_words)

    def search_batch(batch: Row) -> DataFrame:
        in_batch = (F.col("scale") == batch["scale"]) & (
            F.col("batch") == batch["batch"]
        )
        scale = _SEARCH_SCALES[batch["scale"]]
        doc_windows = _document_windows(
            texts, scale, batch["sizes"], batch["most_words"]
        )
        item_windows = materialize(_item_windows(items.filter(in_batch), scale))
        indexed_bits, used_bytes = _choose_index_size(
            batch["items"] * scale.stride, radius, index_bytes
        )
        candidates = _find_candidates(doc_windows, item_windows, radius, indexed_bits)
        broadcast_weights = used_bytes + batch["shingle_bytes"] <= index_bytes
        scored = _compute_weighted_jaccard(
            candidates, weights.filter(in_batch), shingle_words, broadcast_weights
        )
        return materialize(scored.filter(F.col("similarity") >= min_similarity))

    batches = items.groupBy("scale", "batch").agg(
        F.sort_array(F.collect_set("strides")).alias("sizes"),
        F.max("n_words").alias("most_words"),
        F.count("*").alias("items"),
        F.sum("shingle_bytes").alias("shingle_bytes"),
    )
    empty_matches = texts.limit(0).select(
        "key", F.lit(0).cast("long"), F.lit(0), F.lit(0.0)
    )
    matches = stack(
        empty_matches.toDF("key", "item", "start", "similarity"),
        *map(search_batch, batches.collect()),
    )
    best_matches = matches.groupBy("key", "item").agg(
        F.max("similarity").alias("similarity"),
        F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
    )
    with_item_ids = join_dimension(
        best_matches, items.select("item", "item_id"), "item", spread_by="key"
    )
    start = F.greatest("start", F.lit(0)).alias("start")
    return with_item_ids.select("key", "item_id", "similarity", start)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **search_options,
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of the best match.

    Clean documents, including null or empty ones, get 0 items and null match columns. Ties are
    broken by the smallest item id. Each row is evaluated on its own text, even if its id is null or
    duplicated. An empty benchmark flags nothing. Other columns pass through. ``search_options`` are
    forwarded to ``find_contamination``.
    """
    matches = find_contamination(
        docs, benchmark, id_column=id_column, text_column=text_column, **search_options
    )
    summaries = matches.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    summaries, row_count = materialize_counted(summaries)

    def build_columns(summary: Column) -> dict[str, Column]:
        return {
            "contaminated": summary.isNotNull(),
            "n_items": F.coalesce(summary["n_items"], F.lit(0)),
            "item_id": summary["item_id"],
            "similarity": summary["similarity"],
        }

    return join_lookup(
        docs,
        document_key(id_column, text_column),
        summaries,
        build_columns,
        at_most=row_count,
    )


def join_within_radius(
    probes: DataFrame, indexed: DataFrame, radius: int, indexed_bits: int | None = None
) -> DataFrame:
    """Join ``probes`` to each fingerprint in ``indexed`` with the same ``strides`` and a Hamming
    distance of at most ``radius``, returned as ``match``. Pairs are repeated once per index hit.

    Of the bits allowed to differ in a block, ``indexed_bits`` (all by default) are enumerated on
    the index side and the rest on the probe side.
    """
    indexed_bits = radius // _BLOCKS if indexed_bits is None else indexed_bits
    entries = indexed.select("strides", "fingerprint").distinct()
    entries = _explode_blocks(entries).select(
        F.col("fingerprint").alias("match"), "block"
    )
    entries = entries.withColumn(
        "flip", F.explode(F.lit(_bit_flip_masks(indexed_bits)))
    )
    index = entries.select(
        "match", F.col("block").bitwiseXOR(F.col("flip")).alias("entry")
    )
    within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match"))) <= radius
    )
    # Most probes miss. A bitmap that fits in the CPU cache rejects them faster than the join.
    bitmap_word = F.get(
        _build_bitmap_filter(index, "entry"), _bitmap_word_index("block").cast("int")
    )
    might_match = bitmap_word.bitwiseAND(bitmap_bit_mask("block")) != 0
    probe_blocks = _explode_blocks(probes)
    if probed_bits := radius // _BLOCKS - indexed_bits:
        probe_blocks = probe_blocks.withColumn(
            "flip", F.explode(F.lit(_bit_flip_masks(probed_bits)))
        )
        probe_blocks = probe_blocks.withColumn(
            "block", F.col("block").bitwiseXOR(F.col("flip"))
        ).drop("flip")
    probe_blocks = probe_blocks.filter(might_match)
    return probe_blocks.join(
        F.broadcast(index), (F.col("block") == F.col("entry")) & within_radius
    )


def _build_bitmap_filter(df: DataFrame, column: str) -> Column:
    """Build a bitmap of ``column`` modulo ``_BITMAP_FILTER_BITS``, as an array<long> scalar subquery."""
    words = df.groupBy(_bitmap_word_index(column).alias("word"))
    words = words.agg(F.bit_or(bitmap_bit_mask(column)).alias("bits"))
    word_indices = words.agg(
        F.explode(F.sequence(F.lit(0), F.max("word"))).alias("word")
    )
    dense_words = (
        stack(words, word_indices)
        .fillna(0)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return dense_words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()


def _bitmap_word_index(column: str) -> Column:
    return bitmap_word_index(column).bitwiseAND(_BITMAP_FILTER_BITS // WORD_BITS - 1)


def _bit_flip_masks(max_bits: int) -> list[int]:
    """Return every XOR mask that flips at most ``max_bits`` bits of a block."""
    counts = range(max_bits + 1)
    bit_combinations = (
        bits for count in counts for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _window_bytes(indexed_bits: int) -> int:
    """Estimate the broadcast size of one item window, in bytes."""
    return (
        _WINDOW_ROW_BYTES
        + _BLOCKS * len(_bit_flip_masks(indexed_bits)) * _INDEX_ROW_BYTES
    )


def _choose_index_size(window_count: int, radius: int, limit: int) -> tuple[int, int]:
    """Return the maximum bit flips that can be indexed in ``limit`` bytes, and that index's size."""
    sizes = [
        window_count * _window_bytes(bits) for bits in range(radius // _BLOCKS + 1)
    ]
    bits = sum(size <= limit for size in sizes[1:])
    return bits, sizes[bits]


def _explode_blocks(df: DataFrame) -> DataFrame:
    """Explode fingerprints into ``block`` join keys: window size, block number and bits in one long."""
    block_number = F.col("block_number")
    table_id = F.shiftleft(
        F.col("strides").cast("long"), _BLOCKS.bit_length() - 1
    ).bitwiseOR(block_number)
    bits = F.call_function("shiftright", "fingerprint", block_number * _BLOCK_BITS)
    block_key = F.shiftleft(table_id, _BLOCK_BITS).bitwiseOR(
        bits.bitwiseAND((1 << _BLOCK_BITS) - 1)
    )
    exploded = df.withColumn("block_number", F.explode(F.lit([*range(_BLOCKS)])))
    return exploded.withColumn("block", block_key)


def _assign_item_batches(items: DataFrame, shingle_words: int, limit: int) -> DataFrame:
    """Deduplicate items and assign each a scale, window size in strides, and broadcast batch."""
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    n_words = F.size("words")
    scale = sum((n_words >= s.min_words).cast("int") for s in _SEARCH_SCALES[1:])
    stride = F.lit([s.stride for s in _SEARCH_SCALES])[scale]
    n_features = n_words - F.lit([s.feature_words - 1 for s in _SEARCH_SCALES])[scale]
    text_bytes = F.octet_length(F.array_join("words", " ")).cast("long")
    shingle_bytes = (
        n_words.cast("long") * _SHINGLE_ROW_BYTES + shingle_words * text_bytes
    )
    item_columns = {
        "item": F.xxhash64("words"),
        "n_words": n_words,
        "scale": scale,
        "strides": F.floor((n_features - stride + 1) / stride).cast("int"),
        "shingle_bytes": shingle_bytes,
        "bytes": stride.cast("long") * _window_bytes(0),
    }
    items, item_count = materialize_counted(
        items.filter(n_words > 0).withColumns(item_columns)
    )
    cumulative_bytes = RunningTotal("end", "bytes", within=["scale"])
    items = with_running_totals(
        items, ["scale", "item"], cumulative_bytes, row_count=item_count
    )
    batch = F.floor((F.col("end") - F.col("bytes")) / limit)
    return materialize(items.withColumn("batch", batch), columnar=True)


def _cumulative_bit_counts(
    words: Column, first: Column, strides: Column, scale: _SearchScale
) -> Column:
    """Return per-bit prefix sums of the feature hashes from ``first`` on, after 0, 1, 2... strides.

    Guard bits are cleared after each segment, which preserves the difference between two counts.
    """
    lanes = [f"lane{lane_index}" for lane_index in range(scale.lane_bits)]

    def pack_lanes(values: Iterable[Column]) -> Column:
        return F.struct(*(value.alias(lane) for lane, value in zip(lanes, values)))

    def hash_features(start: Column) -> Column:
        stride_words = [
            words[start + i] for i in range(scale.stride + scale.feature_words - 1)
        ]
        hashes = (
            F.xxhash64(*stride_words[i : i + scale.feature_words])
            for i in range(scale.stride)
        )
        return F.struct(
            *(feature_hash.alias(f"hash{i}") for i, feature_hash in enumerate(hashes))
        )

    def update_lane(counts: Column, hashes: Column, lane_index: int) -> Column:
        # Spark interprets lambdas, so sum the bits in place and shift only once.
        # Bits near the top of a lane are shifted first to leave room for carries.
        pre_shift = (
            lane_index
            if lane_index + scale.stride.bit_length() > scale.lane_bits
            else 0
        )
        shifted = (
            _shift_right(hashes[f"hash{i}"], pre_shift) for i in range(scale.stride)
        )
        bit_sums = reduce(
            add, (h.bitwiseAND(scale.ones << lane_index - pre_shift) for h in shifted)
        )
        return counts[lanes[lane_index]] + _shift_right(
            bit_sums, lane_index - pre_shift
        )

    def clear_guard_bits(counts: Column) -> Column:
        return pack_lanes(
            counts[lane].bitwiseAND(scale.guards - scale.ones) for lane in lanes
        )

    def update_counts(counts: Column, hashes: Column) -> Column:
        return pack_lanes(
            update_lane(counts, hashes, i) for i in range(scale.lane_bits)
        )

    def append_stride(acc: Column, start: Column) -> Column:
        last_counts = acc[F.size(acc) - 1]
        counts = let(
            last_counts,
            lambda prev: let(hash_features(start), partial(update_counts, prev)),
        )
        return F.array_append(acc, counts)

    # array_append copies the array, so build the counts in short segments and flatten at the end.
    def append_segment(segments: Column, start: Column) -> Column:
        end = F.least(start + (_STRIDES_PER_SEGMENT - 1) * scale.stride, last_start)
        stride_starts = F.sequence(start, end, F.lit(scale.stride))
        initial = F.transform(
            F.array(F.element_at(F.element_at(segments, -1), -1)), clear_guard_bits
        )
        segment = F.slice(
            F.aggregate(stride_starts, initial, append_stride), 2, _STRIDES_PER_SEGMENT
        )
        return F.array_append(segments, segment)

    last_start = first + (strides - 1) * scale.stride
    segment_starts = F.sequence(
        first, last_start, F.lit(_STRIDES_PER_SEGMENT * scale.stride)
    )
    zeros = pack_lanes(F.lit(0).cast("long") for _ in lanes)
    return F.flatten(
        F.aggregate(segment_starts, F.array(F.array(zeros)), append_segment)
    )


def _shift_right(value: Column, bits: int) -> Column:
    return F.shiftright(value, bits) if bits else value


def _with_fingerprint(
    windows: DataFrame, first_stride: Column, scale: _SearchScale
) -> DataFrame:
    """Add the SimHash of ``strides`` strides: the bits set in over half of their feature hashes."""
    counts = F.col("counts")
    boundary_counts = {
        "before": counts[first_stride],
        "after": counts[first_stride + F.col("strides")],
    }
    threshold = F.shiftright(F.col("strides").cast("long") * scale.stride, 1)
    count_mask = scale.guards - scale.ones
    windows = windows.withColumns(
        {**boundary_counts, "headroom": count_mask - threshold * scale.ones}
    )

    def majority_bits(lane_index: int) -> Column:
        before = F.col(f"before.lane{lane_index}")
        after = F.col(f"after.lane{lane_index}")
        window_counts = (
            after.bitwiseOR(scale.guards) - before.bitwiseAND(count_mask)
        ).bitwiseAND(count_mask)
        overflows = (window_counts + F.col("headroom")).bitwiseAND(scale.guards)
        return F.shiftright(overflows, scale.lane_bits - 1 - lane_index)

    fingerprint = reduce(
        lambda a, b: a.bitwiseOR(b), map(majority_bits, range(scale.lane_bits))
    )
    # The fingerprint is never null. Marking it non-nullable avoids recomputing it in the join's null check.
    return windows.withColumn("fingerprint", F.coalesce(fingerprint, F.lit(0)))


def _item_windows(items: DataFrame, scale: _SearchScale) -> DataFrame:
    with_offsets = items.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(scale.stride - 1)))
    )
    counts = _cumulative_bit_counts(
        F.col("words"), F.col("offset"), F.col("strides"), scale
    )
    windows = _with_fingerprint(
        with_offsets.withColumn("counts", counts), F.lit(0), scale
    )
    return windows.select("item", "n_words", "offset", "strides", "fingerprint")


def _document_windows(
    texts: DataFrame, scale: _SearchScale, sizes: list[int], most_words: int
) -> DataFrame:
    """Fingerprint every window of each size, splitting texts into overlapping tiles to bound row size."""

    def split_into_tiles(words: Column) -> Column:
        strides = F.floor(
            (F.size(words) - (scale.feature_words - 1)) / scale.stride
        ).cast("int")

        def build_tile(first_stride: Column) -> Column:
            first_word = first_stride * scale.stride
            tile_strides = F.least(
                strides - first_stride, F.lit(_STRIDES_PER_TILE + sizes[-1] - 1)
            )
            origin = F.greatest(first_word - scale.stride, F.lit(0))
            end = F.least(
                first_word + (_STRIDES_PER_TILE * scale.stride + most_words),
                F.size(words),
            )
            # Avoid slice(), which copies the entire word array for each tile.
            tile_words = F.transform(F.sequence(origin, end - 1), lambda i: words[i])
            return F.struct(
                first_word.alias("first"),
                _cumulative_bit_counts(words, first_word, tile_strides, scale).alias(
                    "counts"
                ),
                origin.alias("origin"),
                F.when(end - origin < F.size(words), tile_words)
                .otherwise(words)
                .alias("words"),
            )

        tile_starts = F.sequence(F.lit(0), strides - sizes[0], F.lit(_STRIDES_PER_TILE))
        return F.when(strides >= sizes[0], F.transform(tile_starts, build_tile))

    tiles = texts.select("key", F.inline(let(extract_terms("text"), split_into_tiles)))
    with_sizes = tiles.withColumn("strides", F.explode(F.lit(sizes)))
    window_count = F.least(
        F.size("counts") - F.col("strides"), F.lit(_STRIDES_PER_TILE)
    )
    steps = F.explode(F.sequence(F.lit(0), window_count - 1))
    windows = with_sizes.filter(window_count > 0).withColumn("step", steps)
    windows = windows.withColumn(
        "position", F.col("first") + F.col("step") * scale.stride
    )
    return _with_fingerprint(windows, F.col("step"), scale)


def _find_candidates(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int, indexed_bits: int
) -> DataFrame:
    """Return the item-length passages aligned to an item by a fingerprint match within ``radius``.

    ``start`` may be negative, in which case the passage is clipped to the text.
    """
    item_lookup = F.broadcast(item_windows.withColumnRenamed("fingerprint", "match"))
    matches = join_within_radius(doc_windows, item_windows, radius, indexed_bits)
    matches = matches.join(item_lookup, ["strides", "match"])
    aligned_start = F.col("position") - F.col("offset")
    start = F.greatest(aligned_start, F.lit(0))
    passage = F.slice(
        "words", start - F.col("origin") + 1, aligned_start + F.col("n_words") - start
    )
    candidates = matches.withColumns(
        {"start": aligned_start, "text": F.array_join(passage, " ")}
    )
    return candidates.groupBy("key", "item", "start").agg(
        F.min("text").alias("passage")
    )


def _shingles_or_whole(words: Column, length: int) -> Column:
    single_shingle = F.array(F.array_join(words, " "))
    return F.when(F.size(words) < length, single_shingle).otherwise(
        shingles(words, length)
    )


def _shingle_weights(items: DataFrame, length: int) -> DataFrame:
    """Return each item's shingles with their counts and weights, and the item's total weight."""
    item_shingles = items.withColumn(
        "shingle", F.explode(_shingles_or_whole(F.col("words"), length))
    )
    item_shingles = item_shingles.groupBy("scale", "batch", "item", "shingle").agg(
        F.count("*").alias("in_item")
    )
    item_shingles, row_count = materialize_counted(item_shingles, columnar=True)
    weights = item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = join_dimension(
        item_shingles, weights, "shingle", spread_by="item", at_most=row_count
    )
    item_weight = F.sum(F.col("in_item") * F.col("weight")).over(
        Window.partitionBy("item")
    )
    return weighted.withColumn("item_weight", item_weight)


def _compute_weighted_jaccard(
    candidates: DataFrame, weights: DataFrame, length: int, broadcast_weights: bool
) -> DataFrame:
    """Compute weighted Jaccard similarity of shingle multisets. Shingles not in the item have weight 1."""
    candidate_keys = ["key", "item", "start"]
    shingle = F.explode(_shingles_or_whole(F.split("passage", " "), length))
    counts = (
        candidates.withColumn("shingle", shingle)
        .groupBy(*candidate_keys, "shingle")
        .count()
    )
    if broadcast_weights:
        joined = counts.join(F.broadcast(weights), ["item", "shingle"], "left")
    else:
        join_key = F.struct("item", "shingle").alias("held")
        counts = materialize(
            counts.select(*candidate_keys, join_key, "count"), columnar=True
        )
        weights = weights.select(join_key, "in_item", "weight", "item_weight")
        joined = join_dimension(counts, weights, "held", "left", spread_by="key")
    joined = joined.fillna({"in_item": 0, "weight": 1})
    intersection = F.sum(F.least("count", "in_item") * F.col("weight"))
    union = (
        F.sum(F.col("count") * F.col("weight")) + F.max("item_weight") - intersection
    )
    return joined.groupBy(*candidate_keys).agg(
        F.round(intersection / union, 9).alias("similarity")
    )
