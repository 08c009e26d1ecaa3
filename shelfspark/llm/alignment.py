"""Byte-level token alignment between two tokenizers, for cross-vocabulary distillation.

A text is split into *groups* at the token boundaries shared by tokenizers A and B. An A token and a
B token whose byte ranges overlap form a *link*. An id pair's *count* is the number of documents in
which it is linked, and a link is *best* if no pair with the same A id has a higher count.

The implementation is fully columnar. Id lists are flattened with their parent indices, a cumulative
sum per document gives each token's end offset, and an Acero hash join on document and end offset
finds the groups. Each task counts pairs with ``Table.group_by``, and Spark sums the partial counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.columns import join_lookup
from shelfspark.llm.encoding import (
    Encoder,
    Tokenizer,
    binary_array,
    bytes_and_offsets,
    iter_chunk_slices,
    broadcast_encoder,
    utf8_bytes,
)
from shelfspark.operators.joins import unique_column_name
from shelfspark.scratch import materialize, materialize_with_metrics
from shelfspark.session import task_count

MAX_BROADCAST_PAIRS = 1 << 22

_METRIC_FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_RESULT_FIELDS = (*_METRIC_FIELDS, "groups")
_RESULT_SCHEMA = (
    ", ".join(f"{name} long" for name in _METRIC_FIELDS) + ", groups string"
)
# Align texts in chunks small enough for their hash tables to fit in the CPU cache.
_LOT_BYTES = 1 << 17
_PARTIAL_COUNTS = 1 << 20
_BLOCK_BYTES = 32 << 20
# Separator after an id: within a group's side, after side A, after side B, and at end of text.
_SEPARATORS = (",", "|", ";", "")


def count_links(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Return the ``documents`` count and ``is_best`` flag for each linked ``a_id`` and ``b_id``.

    This table maps one vocabulary onto the other. Every row of ``docs`` counts as a document,
    including duplicates, and all pairs tied for an A id's highest count are marked best. The result
    is materialized, and is empty if no text has tokens.
    """
    aligner = _broadcast_aligner(docs, a, b)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in aligner().partial_counts(batch["text"] for batch in batches):
            yield from counts.to_batches()

    texts = docs.select(utf8_bytes(text_column, leading_space=True).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "pair long, documents long")
    counts = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    ids = {
        "a_id": F.shiftright("pair", 32),
        "b_id": F.col("pair").bitwiseAND(0xFFFFFFFF),
    }
    unpacked_df = counts.select(
        *(col.cast("int").alias(n) for n, col in ids.items()), "documents"
    )
    # Each window partition has at most one row per B id.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(
        unpacked_df.withColumn("is_best", F.col("documents") == max_count),
        columnar=True,
    )


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    counts: DataFrame | None = None,
    text_column: str = "text",
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add each text's aligned token id ``groups`` and metrics scoring its links against ``counts``.

    Both tokenizers encode the text with a leading space. ``groups`` is serialized as
    ``a1,a2|b1;a3|b2,b3``, and ``parse_groups`` converts it to arrays. ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` and ``n_best`` count tokens, groups, links and best links, and
    ``count_sum`` is the sum of the links' counts. ``counts`` is the output of ``count_links``,
    computed from ``docs`` by default; missing pairs count as 0.

    A text yields no tokens (zero metrics and empty ``groups``) if it is null or empty or doesn't
    round-trip through both tokenizers. Invalid UTF-8 is replaced with U+FFFD. Texts are never
    truncated, duplicate rows each get a result, and empty input gives empty output. Other columns
    pass through unless an output column has the same name.

    Up to ``broadcast_pairs`` counts are broadcast, at 17 bytes each, and no text is shuffled.
    Above that, each block of texts receives only the counts it needs, with the same result.
    """
    counts = count_links(docs, a, b, text_column) if counts is None else counts
    pair = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    counts = counts.select(pair.alias("pair"), "documents", "is_best")
    align = (
        _align_with_broadcast
        if counts.count() <= broadcast_pairs
        else _align_with_block_join
    )
    return align(docs, text_column, counts, _broadcast_aligner(docs, a, b))


def parse_groups(groups_column: str = "groups") -> Column:
    """Parse serialized groups into an array of structs with ``a_ids`` and ``b_ids`` arrays."""

    def parse_group(group: Column) -> Column:
        sides = (F.split(F.substring_index(group, "|", side), ",") for side in (1, -1))
        return F.struct(
            *(s.cast("array<int>").alias(n) for s, n in zip(sides, ("a_ids", "b_ids")))
        )

    return F.transform(F.array_remove(F.split(groups_column, ";"), ""), parse_group)


def _align_with_broadcast(
    docs: DataFrame,
    text_column: str,
    counts: DataFrame,
    aligner: Callable[[], _Aligner],
) -> DataFrame:
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _build_lookup_arrays(counts.toArrow())
    )

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from aligner().findings(batches, broadcast_counts.value)

    align_udf = F.arrow_udf(align_batches, _RESULT_SCHEMA)
    result_column = unique_column_name("found", docs)
    aligned_df = docs.withColumn(
        result_column, align_udf(utf8_bytes(text_column, leading_space=True))
    )
    return aligned_df.withColumns(_unpack_result(F.col(result_column))).drop(
        result_column
    )


def _align_with_block_join(
    docs: DataFrame,
    text_column: str,
    counts: DataFrame,
    aligner: Callable[[], _Aligner],
) -> DataFrame:
    """Align distinct texts in hashed blocks. Each block requests a pair once, avoiding hot keys."""
    text = utf8_bytes(text_column, leading_space=True)
    key = F.sha2(text, 256)
    distinct_texts = docs.select(key.alias("key"), text.alias("text")).dropDuplicates(
        ["key"]
    )
    texts, metrics = materialize_with_metrics(
        distinct_texts, True, size=F.sum(F.length("text"))
    )
    num_blocks = max(
        task_count(docs.sparkSession), (metrics["size"] or 0) // _BLOCK_BYTES
    )

    def group_by_block():
        return texts.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
        ).groupBy("block")

    def get_required_pairs(block_key, rows):
        pair_chunks = [
            part["pair"] for part in aligner().partial_counts(rows["text"].chunks)
        ]
        pairs = np.unique(np.concatenate([np.empty(0, np.int64), *pair_chunks]))
        return pa.table({"block": pa.repeat(block_key[0], len(pairs)), "pair": pairs})

    def align_block(rows, block_counts):
        results = aligner().findings(
            rows["text"].chunks, _build_lookup_arrays(block_counts)
        )
        return pa.Table.from_struct_array(pa.chunked_array(results)).append_column(
            "key", rows["key"]
        )

    block_counts = (
        group_by_block()
        .applyInArrow(get_required_pairs, "block long, pair long")
        .join(counts, "pair")
    )
    cogrouped = group_by_block().cogroup(block_counts.groupBy("block"))
    results_df = materialize(
        cogrouped.applyInArrow(align_block, f"{_RESULT_SCHEMA}, key string"), True
    )
    return join_lookup(
        docs, key, results_df, _unpack_result, spread_by=F.struct("*").cast("string")
    )


def _unpack_result(found: Column) -> dict[str, Column]:
    return {name: found[name] for name in _RESULT_FIELDS}


def _build_lookup_arrays(counts: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert ``counts`` to arrays sorted by pair, ending in a sentinel row for missing pairs."""
    sentinel = {"pair": np.iinfo(np.int64).max, "documents": 0, "is_best": False}
    sorted_counts = counts.sort_by("pair")
    return tuple(
        np.append(sorted_counts[name].to_numpy(), value)
        for name, value in sentinel.items()
    )


def _broadcast_aligner(
    docs: DataFrame, a: Tokenizer, b: Tokenizer
) -> Callable[[], _Aligner]:
    encoder = broadcast_encoder(docs.sparkSession, a, b)
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        [a.token_bytes(), b.token_bytes()]
    )
    return lambda: _Aligner(encoder(), vocabularies.value)


class _TokenBatch:
    """One tokenizer's output for a batch of documents, stored as flat arrays."""

    def __init__(self, ids: pa.ListArray, vocabulary: pa.Array):
        flat_ids = pc.list_flatten(ids)
        self.ids = flat_ids.to_numpy()
        self.document = pc.list_parent_indices(ids).to_numpy()
        self.firsts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        self.spelled = vocabulary.take(flat_ids)
        self.borders = np.append(
            np.int32(0), pc.cumulative_sum(pc.binary_length(self.spelled))
        )

    def give_back(self, texts: pa.Array) -> pa.BooleanArray:
        decoded = binary_array(
            bytes_and_offsets(self.spelled)[0], self.borders[self.firsts]
        )
        return pc.equal(decoded, texts)

    def ends(self, name: str) -> pa.Table:
        """Return each token's index and a join key packing its document and end offset in it."""
        end_offsets = self.borders[1:] - self.borders[self.firsts][self.document]
        return pa.table(
            {"end": self.document << 32 | end_offsets, name: np.arange(len(self.ids))}
        )

    def ids_before(self, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the token containing the byte before each offset."""
        token_bytes = pa.ListArray.from_arrays(self.borders, pa.nulls(self.borders[-1]))
        return self.ids[
            pc.list_parent_indices(token_bytes).to_numpy().take(offsets - 1)
        ]


class _Alignment:
    """Two tokenizations of the same bytes, with masks marking the tokens that end a group."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch):
        self.a, self.b = a, b
        shared_ends = a.ends("a").join(
            b.ends("b"), "end", join_type="inner", use_threads=False
        )
        self.a_closes = np.zeros(len(a.ids), bool)
        self.b_closes = np.zeros(len(b.ids), bool)
        self.a_closes[shared_ends["a"].to_numpy()] = True
        self.b_closes[shared_ends["b"].to_numpy()] = True

    def links(self) -> pa.Table:
        """Return each link's ``document`` and ``pair``. Exactly one link ends at each token end."""
        a = self.a
        b = self.b
        b_only = np.flatnonzero(~self.b_closes)
        a_ids = np.concatenate(
            [a.ids, a.ids_before(b.borders[b_only + 1])], dtype=np.int64
        )
        b_ids = np.concatenate([b.ids_before(a.borders[1:]), b.ids[b_only]])
        doc_indexes = np.concatenate([a.document, b.document[b_only]])
        return pa.table({"document": doc_indexes, "pair": a_ids << 32 | b_ids})

    def numbers(self, counts: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Compute the ``_METRIC_FIELDS`` columns, with one value per document."""
        pairs, doc_counts, is_best = counts
        links = self.links()
        encoded_pairs = links["pair"].combine_chunks().dictionary_encode()
        idx = pairs.searchsorted(encoded_pairs.dictionary)
        idx = np.where(pairs[idx] == encoded_pairs.dictionary.to_numpy(), idx, -1).take(
            encoded_pairs.indices
        )
        n_a, n_b = (np.diff(side.firsts).astype(np.int64) for side in (self.a, self.b))
        n_links, n_best, count_sum = totals = np.zeros((3, len(n_a)), np.int64)
        for total, increments in zip(
            totals, (1, is_best[idx].astype(np.int64), doc_counts[idx])
        ):
            np.add.at(total, links["document"].to_numpy(), increments)
        return [n_a, n_b, n_a + n_b - n_links, n_links, n_best, count_sum]

    def spelled(self, id_strings: pa.Array) -> pa.StringArray:
        """Serialize each document's groups.

        ``id_strings`` contains every id suffixed with each of ``_SEPARATORS``.
        """
        a_codes = len(_SEPARATORS) * self.a.ids + self.a_closes
        b_codes = len(_SEPARATORS) * self.b.ids + np.int32(2) * self.b_closes
        b_codes[self.b.firsts[1:][np.diff(self.b.firsts) > 0] - 1] += 1
        # A token's output position is its index plus the other side's tokens up to a group boundary.
        a_group_ends = np.flatnonzero(self.a_closes) + 1
        b_group_ends = np.flatnonzero(self.b_closes) + 1
        b_preceding = np.append(0, b_group_ends)[
            np.cumsum(self.a_closes) - self.a_closes
        ]
        a_preceding = a_group_ends[np.cumsum(self.b_closes) - self.b_closes]
        codes = np.empty(len(a_codes) + len(b_codes), np.int32)
        codes[np.arange(len(a_codes)) + b_preceding] = a_codes
        codes[np.arange(len(b_codes)) + a_preceding] = b_codes
        data, offsets = bytes_and_offsets(id_strings.take(codes))
        return binary_array(data, offsets[self.a.firsts + self.b.firsts]).view(
            pa.string()
        )


class _Aligner:
    """Tokenizes and aligns batches of texts within a Spark task."""

    def __init__(self, encoder: Encoder, vocabularies: list[pa.Array]):
        self._encoder = encoder
        self._vocabularies = vocabularies

    def partial_counts(self, batches: Iterable[pa.Array]) -> Iterator[pa.Table]:
        """Yield tables of ``pair`` and ``documents``, pre-aggregated in a bounded buffer."""
        buffer, buffered_rows = [], 0
        for alignment in self._alignments(batches):
            links = alignment.links()
            distinct_links = links.group_by(
                links.column_names, use_threads=False
            ).aggregate([])
            pair_counts = distinct_links.group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]
            )
            buffer.append(pair_counts.rename_columns({"count_all": "documents"}))
            buffered_rows += len(pair_counts)
            if buffered_rows > _PARTIAL_COUNTS:
                buffer = [_sum_pair_counts(buffer)]
                if len(buffer[0]) > _PARTIAL_COUNTS // 2:
                    yield buffer.pop()
                buffered_rows = sum(map(len, buffer))
        if buffer:
            yield _sum_pair_counts(buffer)

    def findings(
        self, batches: Iterable[pa.Array], counts: tuple[np.ndarray, ...]
    ) -> Iterator[pa.StructArray]:
        ids = np.arange(max(map(len, self._vocabularies))).repeat(len(_SEPARATORS))
        suffixes = pa.array(_SEPARATORS).take(np.arange(len(ids)) % len(_SEPARATORS))
        id_strings = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()), suffixes, ""
        )
        for alignment in self._alignments(batches):
            result_arrays = [*alignment.numbers(counts), alignment.spelled(id_strings)]
            yield pa.StructArray.from_arrays(result_arrays, _RESULT_FIELDS)

    def _alignments(self, batches: Iterable[pa.Array]) -> Iterator[_Alignment]:
        for texts in (
            batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch)
        ):
            encoded = self._encoder.encode(texts)
            for chunk in iter_chunk_slices(texts, _LOT_BYTES):
                yield self._align(texts[chunk], [ids[chunk] for ids in encoded])

    def _align(self, texts: pa.Array, encoded: list[pa.ListArray]) -> _Alignment:
        a, b = map(_TokenBatch, encoded, self._vocabularies)
        is_lossless = pc.and_(a.give_back(texts), b.give_back(texts))
        if is_lossless.false_count:
            valid_ids = [
                pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encoded
            ]
            a, b = map(_TokenBatch, valid_ids, self._vocabularies)
        return _Alignment(a, b)


def _sum_pair_counts(counts: list[pa.Table]) -> pa.Table:
    by_pair = pa.concat_tables(counts).group_by("pair", use_threads=False)
    return by_pair.aggregate([("documents", "sum")]).rename_columns(
        {"documents_sum": "documents"}
    )
