"""Encode texts as token ids, using a cache so each distinct word is tokenized only once.

Subword tokenizers pre-tokenize a text into words before applying merges, so a text's ids are the
concatenation of its words' ids. This module splits texts only at guaranteed word boundaries, and
each Python worker keeps an LRU cache of token ids by word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.arrays import changes
from shelfspark.llm.columns import null_to_empty

CHUNK_BYTES = 4 << 20
MAX_CACHED_WORDS = 1 << 20

_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_CALL = 1 << 16
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Covers every kind of split point, in contexts where incompatible tokenizers would merge across it.
_PROBE_TEXT = " It's one of the\nbest, e.g. in\n\nthe  U.S.: a.com;\n b?\r\n\tc! 12 3\n\n\nx (y).\n- z"


def _byte_set(*byte_groups: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_WHITESPACE = _byte_set(b" \n")
_WHITESPACE_AND_PUNCTUATION = _byte_set(b" \n.,;:!?")
_LETTERS = _byte_set(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1))
# Leading bytes of Unicode whitespace and of special tokens, which end a text segment.
_MAY_START_GAP = _byte_set(range(0x21), b"\xc2\xe1\xe2\xe3", b"<[")
# Final bytes of a space and of U+2581, which SentencePiece treats as a space.
_MAY_END_SPACE = _byte_set(b" \x81")


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer: the content of a ``tokenizers`` JSON file or a SentencePiece model."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool
    special_as_text: bool = True

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, special_as_text: bool = True
    ) -> Tokenizer:
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``). Executors need no local copy.

        If ``special_as_text`` is false, JSON tokenizers map special token strings to special ids.
        """
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        return cls(path.read_bytes(), path.suffix != ".json", special_as_text)

    def adds_space(self) -> bool:
        """Return whether the model expects a leading space, which callers of ``open`` must add."""
        return self.is_sentencepiece and self._pieces().normalize("a") != "a"

    def open(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a single-threaded function that encodes texts to ids without adding extra tokens."""
        if self.is_sentencepiece:
            # Appending this protobuf field to a model sets normalizer_spec.add_dummy_prefix to false.
            model = self._pieces(b"\x1a\x02\x18\x00")
            return lambda texts: model.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = self.special_as_text
        encode = model.encode_batch_fast
        return lambda texts: [
            encoding.ids for encoding in encode(texts, add_special_tokens=False)
        ]

    def token_bytes(self) -> pa.Array:
        """Return the bytes for each token id in a byte-level vocabulary or SentencePiece model."""
        if self.is_sentencepiece:
            model = self._pieces()
            pieces = model.id_to_piece(list(range(model.vocab_size())))
            bytes_by_id = [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(token_id)
                    else piece.replace("▁", " ").encode()
                )
                for token_id, piece in enumerate(pieces)
            ]
            return pa.array(bytes_by_id, pa.binary())
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
        vocabulary = tokenizers.Tokenizer.from_buffer(self.content).get_vocab()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            bytes_by_id[token_id] = token.translate(byte_decoder).encode(
                "latin-1", errors="replace"
            )
        return pa.array(bytes_by_id, pa.binary())

    def _pieces(self, overrides: bytes = b"") -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.content + overrides
        )


class Encoder:
    """Encodes texts with one or more tokenizers at once, in bounded memory.

    Word splitting is disabled if it changes any tokenizer's output for a probe text.
    """

    def __init__(self, *models: Tokenizer, remembered_words: int = MAX_CACHED_WORDS):
        self._encoders = [model.open() for model in models]
        self._remembered_words = remembered_words
        self._known = self._tokenize(pa.array([], pa.binary()))
        words = (
            _split_words(pa.array([_PROBE_TEXT], pa.binary()))[0]
            .cast(pa.string())
            .to_pylist()
        )
        self.cuts_texts = all(
            sum(encode(words), []) == encode([_PROBE_TEXT])[0]
            for encode in self._encoders
        )

    def encode(self, texts: pa.BinaryArray) -> list[pa.ListArray]:
        """Return every text's token ids, one array per tokenizer. Texts must be non-null, valid UTF-8."""
        if not self.cuts_texts:
            return self._tokenize(texts).columns[1:]
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids_per_word = [
            ids.take(words.indices)
            for ids in self._look_up(words.dictionary).columns[1:]
        ]
        return [
            pa.ListArray.from_arrays(w.offsets.take(text_offsets), w.values)
            for w in ids_per_word
        ]

    def _look_up(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Return a row of token ids for each of the distinct ``words`` and update the LRU cache."""
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        hits = self._known.filter(indices.is_valid())
        misses = self._tokenize(words.take(miss_indices))
        entries = pa.concat_batches([hits, misses])
        is_cacheable = pc.less_equal(
            pc.binary_length(entries["word"]), _MAX_CACHED_WORD_LENGTH
        )
        most_recent_first = [
            entries.filter(is_cacheable),
            self._known.filter(indices.is_null()),
        ]
        del self._known
        pa.default_memory_pool().release_unused()
        self._known = pa.concat_batches(most_recent_first)[: self._remembered_words]
        return entries.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: pa.BinaryArray) -> pa.RecordBatch:
        batches = [
            words[chunk].cast(pa.string()).to_pylist()
            for chunk in iter_chunk_slices(words, _BYTES_PER_CALL)
        ]
        columns = {"word": words}
        for i, encode in enumerate(self._encoders):
            ids = [pa.array(encode(texts), _TOKEN_IDS_TYPE) for texts in batches]
            columns[f"ids{i}"] = pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *ids])
        return pa.record_batch(columns)


def broadcast_encoder(spark: SparkSession, *models: Tokenizer) -> Callable[[], Encoder]:
    """Return a function that gets or creates the encoder for the current Python worker.

    Only the tokenizer files are broadcast. Workers reuse broadcast values across tasks, so storing
    the encoder in that value also preserves its word cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"files": [vars(model) for model in models]}
    )

    def get_worker_encoder() -> Encoder:
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(
                *(Tokenizer(**fields) for fields in state["files"])
            )
        return state["encoder"]

    return get_worker_encoder


def utf8_bytes(text: Column | str, leading_space: bool = False) -> Column:
    """Encode text as UTF-8, replacing invalid bytes with U+FFFD. Null or empty text yields no bytes."""
    text = null_to_empty(text)
    if leading_space:
        text = F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
    return F.make_valid_utf8(text).cast("binary")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``chunk_bytes`` bytes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // chunk_bytes))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets delimiting each text.

    A word starts at the last space or newline before a visible character, unless it follows a
    space, and at a punctuation mark that follows an ASCII letter.
    """
    data, offsets = bytes_and_offsets(texts)
    candidates = np.flatnonzero(_WHITESPACE_AND_PUNCTUATION[data[1:-1]]) + 1
    prev_bytes = data[candidates - 1]
    next_bytes = data[candidates + 1]
    starts_word = ~(_MAY_END_SPACE[prev_bytes] | _MAY_START_GAP[next_bytes])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _WHITESPACE[data[candidates]], starts_word, _LETTERS[prev_bytes]
    )
    # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets)
