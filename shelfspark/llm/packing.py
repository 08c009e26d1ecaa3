"""Pack tokenized documents into training sequences, with little padding and few splits.

Each task runs online best-fit bin packing with a fixed number of open windows. A piece goes into
the fullest window that can hold it. If it fits none, the fullest is emitted to make room for a new
one. Windows still open when the tasks end are merged by the same algorithm, about a thousand per
task, with each task leaving at most one for the next merge. Only these open windows are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from shelfspark.llm.encoding import (
    Encoder,
    Tokenizer,
    iter_chunk_slices,
    broadcast_encoder,
    utf8_bytes,
)
from shelfspark.operators.joins import stack
from shelfspark.scratch import materialize_with_metrics

ID_BYTES = 4

_WINDOWS_PER_MERGE = 1024
_SEQUENCES_PER_BATCH = 256
# From high to low bits, a sequence id encodes the merge level, partition id and index in that task.
_LEVEL_SHIFT, _TASK_SHIFT = 58, 32
_get_free_space = attrgetter("room")


@dataclass
class DocumentPiece:
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: object
    start: int
    doc_tokens: int
    token_ids: bytes

    def __len__(self) -> int:
        return len(self.token_ids) // ID_BYTES

    def part(self, first: int, end: int) -> DocumentPiece:
        token_ids = self.token_ids[first * ID_BYTES : end * ID_BYTES]
        return DocumentPiece(
            self.doc_id, self.start + first, self.doc_tokens, token_ids
        )


@dataclass
class PackingWindow:
    """A bin that accumulates the pieces of one training sequence."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def take(self, piece: DocumentPiece) -> DocumentPiece:
        """Add as much of the piece as fits, and return the remainder."""
        token_count = min(self.room, len(piece))
        self.pieces.append(piece.part(0, token_count))
        self.room -= token_count
        return piece.part(token_count, len(piece))


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_windows`` windows, sorted fullest first."""

    def __init__(self, capacity: int, open_windows: int, max_padding: int):
        self.capacity = capacity
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.windows: list[PackingWindow] = []

    def add(self, document: DocumentPiece) -> Iterator[PackingWindow]:
        """Pack a document in pieces of at most ``capacity`` tokens, and yield any closed windows."""
        for start in range(0, len(document), self.capacity):
            yield from self._place(document.part(start, start + self.capacity))

    def close_all(self) -> Iterator[PackingWindow]:
        """Flush all windows, filling any that exceed ``max_padding`` from the emptiest window."""
        while self.windows:
            window = self.windows.pop(0)
            while self.windows and window.room > self.max_padding:
                emptiest = self.windows.pop()
                piece = emptiest.pieces.pop()
                emptiest.room += len(piece)
                if remainder := window.take(piece):
                    emptiest.take(remainder)
                if emptiest.pieces:
                    self.windows.append(emptiest)
            yield window

    def _place(self, piece: DocumentPiece) -> Iterator[PackingWindow]:
        needs_new_window = not self.windows or self.windows[-1].room < len(piece)
        if (
            needs_new_window
            and len(self.windows) == self.open_windows
            and len(piece) < self.capacity
        ):
            fullest = self.windows.pop(0)
            if fullest.room > self.max_padding:
                piece = fullest.take(piece)
            yield fullest
        best_index = bisect_left(self.windows, len(piece), key=_get_free_space)
        window = (
            self.windows.pop(best_index)
            if best_index < len(self.windows)
            else PackingWindow(self.capacity)
        )
        window.take(piece)
        if window.room:
            insort(self.windows, window, key=_get_free_space)
        else:
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    pad_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. ``token_ids`` holds little-endian
    unsigned 32-bit ids, padded with ``pad_id`` to ``capacity`` unless ``n_tokens`` is a power of
    two. ``pieces`` lists the ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset`` of
    each span, for attention masks. Sequence ids are unique but not consecutive.

    A document is split if it is longer than a sequence, or to fill a window that would otherwise be
    emitted with more than ``max_padding`` free tokens. At most one sequence therefore exceeds
    ``max_padding``. Ties between equally full windows go to the one that reached that size first.

    A null or empty text produces only ``eos_id``, and invalid UTF-8 becomes U+FFFD. Every row is
    packed without truncation, including duplicates and rows with a null id. Empty input gives empty
    output, and other columns are ignored. The output is deterministic for the same rows and
    partitioning. Sequences are materialized as they are produced, so executor loss cannot drop or
    duplicate tokens.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding 0 or more"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    text = utf8_bytes(text_column, tokenizer.adds_space())
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    schema = _sequence_schema(to_arrow_type(texts.schema["doc_id"].dataType))
    is_open = F.col("is_open")

    def pack_level(
        df: DataFrame, read_pieces: Callable, level: int, is_final_merge: bool
    ) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_id = (
                level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT
            )
            packer = BestFitPacker(capacity, open_windows, max_padding)
            windows = _pack_windows(
                packer, read_pieces(batches), level > 0, is_final_merge
            )
            sequences = (
                _window_to_row(sequence_id, *window)
                for sequence_id, window in enumerate(windows, first_id)
            )
            while batch_rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, schema)

        return df.mapInArrow(pack_partition, from_arrow_schema(schema))

    sequences = pack_level(
        texts, lambda batches: _tokenize_documents(batches, encoder(), eos_id), 0, False
    )
    closed_by_level = []
    while True:
        materialized, metrics = materialize_with_metrics(
            sequences, columnar=True, open=F.count_if(is_open)
        )
        closed_by_level.append(materialized.where(~is_open))
        num_tasks = math.ceil(metrics["open"] / _WINDOWS_PER_MERGE)
        if not num_tasks:
            break
        pieces = explode_pieces(materialized.where(is_open))
        pieces = (
            pieces.repartition(num_tasks, "sequence_id")
            if num_tasks > 1
            else pieces.repartition(1)
        )
        # Sort by hash to interleave sizes, so small pieces can fill the gaps left by large ones.
        pieces = pieces.sortWithinPartitions(F.xxhash64("sequence_id", "offset"))
        pieces = pieces.select("doc_id", "start", "doc_tokens", "token_ids")
        sequences = pack_level(pieces, _pieces, len(closed_by_level), num_tasks == 1)
    return stack(*closed_by_level).select(
        "sequence_id", "n_tokens", _pad_token_ids(capacity, pad_id), "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_start = F.col("offset") * ID_BYTES + 1
    byte_length = F.col("length") * ID_BYTES
    return pieces.withColumn(
        "token_ids", F.substr(F.col("token_ids"), byte_start, byte_length)
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[DocumentPiece]:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        (ids,) = encoder.encode(chunk["text"])
        tokens_per_doc = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        for doc_id, tokens in zip(chunk["doc_id"].to_pylist(), tokens_per_doc):
            yield DocumentPiece(
                doc_id, 0, len(tokens) + 1, tokens.tobytes() + eos_bytes
            )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentPiece]:
    return (DocumentPiece(**row) for batch in batches for row in batch.to_pylist())


def _pack_windows(
    packer: BestFitPacker,
    pieces: Iterable[DocumentPiece],
    is_merge: bool,
    is_final_merge: bool,
) -> Iterator[tuple[PackingWindow, bool]]:
    """Pack a task's pieces and yield ``(window, is_open)``. Open windows go to the next merge."""
    for piece in pieces:
        yield from ((window, False) for window in packer.add(piece))
    for window in packer.close_all() if is_merge else ():
        yield window, window.room > packer.max_padding and not is_final_merge
    yield from ((window, True) for window in packer.windows)


def _window_to_row(sequence_id: int, window: PackingWindow, is_open: bool) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append((piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset))
        offset += len(piece)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "token_ids": b"".join(piece.token_ids for piece in window.pieces),
        "pieces": pieces,
        "is_open": is_open,
    }


def _sequence_schema(id_type: pa.DataType) -> pa.Schema:
    numeric_fields = dict.fromkeys(
        ("start", "length", "doc_tokens", "offset"), pa.int64()
    )
    columns = {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct({"doc_id": id_type, **numeric_fields})),
        "is_open": pa.bool_(),
    }
    return pa.schema(columns)


def _pad_token_ids(capacity: int, pad_id: int) -> Column:
    padded = F.rpad(
        "token_ids", capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    return (
        F.when(is_power_of_two, F.col("token_ids")).otherwise(padded).alias("token_ids")
    )
