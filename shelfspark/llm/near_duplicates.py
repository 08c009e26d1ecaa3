"""SimHash near-deduplication: group documents whose fingerprints differ in only a few bits."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.arrays import apply_text_udf
from shelfspark.llm.columns import join_lookup, document_key
from shelfspark.llm.components import LINKS_PER_BLOCK, connected_components
from shelfspark.llm.hamming_search import TILE_ROWS, find_neighbor_links
from shelfspark.llm.tokens import pieces
from shelfspark.operators.joins import join_dimension, unique_column_name
from shelfspark.scratch import materialize, materialize_counted

_HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by spaces. A text with fewer than
    ``shingle_words`` words is a single shingle, and one without words has the fingerprint 0.
    """
    set_bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    words: list[bytes] = []
    for chunk in pieces(text, whole_words=True):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        set_bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += len(hashes)
    if words and not shingle_count:
        fingerprint = xxhash.xxh64_digest(b" ".join(words), _HASH_SEED)
    else:
        fingerprint = np.packbits(2 * set_bit_counts > shingle_count).tobytes()
    return int.from_bytes(fingerprint, "big", signed=True)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` (the group's minimum id) and ``is_first`` columns.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a group. Only distinct fingerprints are searched, so exact duplicates are
    cheap. ``is_first`` marks the document with the minimum id in each group, along with any rows
    that duplicate both its id and its text. If different texts share that id, their hash breaks the
    tie.

    Null, empty and blank texts have the fingerprint 0, and are linked like any other. A document
    with a null id still links its neighbours but sorts last, and a group of only such rows has a
    null ``component_id``. Empty input gives empty output, and other columns pass through.
    ``partitions``, ``tile_rows`` and ``links_per_block`` bound memory without affecting the result.
    """
    key = document_key(id_column, text_column)
    groups = _groups(
        docs,
        key,
        text_column,
        shingle_words,
        max_distance,
        partitions,
        tile_rows,
        links_per_block,
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "fingerprint": match["fingerprint"],
            "component_id": match["first"]["id"],
            "is_first": match["is_first"],
        }

    return join_lookup(docs, key, groups, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each group, preserving the input schema.

    Ties between rows with the same id and text are broken by a hash of the whole row.
    """
    key = document_key(id_column, text_column)
    key_column = unique_column_name("key", docs)
    rank_column = unique_column_name("number", docs)
    representatives = _groups(
        docs, key, text_column, shingle_words, max_distance
    ).filter("is_first")
    # The window and the join share one shuffle of the texts, and duplicates are dropped before it.
    dedup_window = Window.partitionBy(key_column).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked = docs.withColumn(key_column, key).withColumn(
        rank_column, F.row_number().over(dedup_window)
    )
    distinct_docs = ranked.filter(F.col(rank_column) == 1)
    deduplicated = distinct_docs.join(
        representatives.select(F.col("key").alias(key_column)), key_column
    )
    return deduplicated.drop(key_column, rank_column)


def _groups(
    docs: DataFrame,
    key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return each distinct ``key`` with its ``fingerprint`` and group representative, ``first``."""
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), text_column, pa.int64()
    )
    hashed = docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    hashed = materialize(hashed, columnar=True)

    nulls_last_key = F.struct(F.col("key.id").isNull().alias("is_nameless"), "key")
    nodes = hashed.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    nodes, node_count = materialize_counted(nodes, columnar=True)
    links = find_neighbor_links(
        nodes.select("fingerprint"), node_count, max_distance, partitions, tile_rows
    )
    roots = connected_components(links, links_per_block).toDF("fingerprint", "root")

    components = nodes.join(roots, "fingerprint", "left")
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    components = materialize(components, columnar=True)
    representatives = components.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    labels = join_dimension(
        components.drop("first"), representatives, "root", spread_by="fingerprint"
    )
    labelled = join_dimension(
        hashed.distinct(), labels, "fingerprint", spread_by="key", key_source=hashed
    )
    return labelled.withColumn("is_first", F.col("first") == F.col("key"))
