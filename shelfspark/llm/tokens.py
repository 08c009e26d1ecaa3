"""Tokenize text and hash the tokens with NumPy, in chunks of bounded size."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from shelfspark.llm.arrays import GOLDEN_RATIO_64, changes, find_runs, mix_bits

PIECE_BYTES = 1 << 17

SPACE, LETTER, SYMBOL = 0, 1, 2

_STEM_LENGTHS = (4, 6)
_FULL_RUN_LENGTH = 1 << 62
_POWER_TABLES: dict[int, np.ndarray] = {}
_WHITE_SPACE = re.compile(rb"\s")
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")
_BASIC_PLANE = [chr(code) for code in range(1 << 16)]


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    return LETTER if unicodedata.category(character)[0] in "LMN" else SYMBOL


# Characters outside the Basic Multilingual Plane, mostly emoji, map to the last entry (a symbol).
_CHAR_CLASSES = np.array(
    [_classify_char(character) for character in _BASIC_PLANE], np.uint8
)
_TO_LOWER = np.array([ord(c.lower()[0]) - ord(c) for c in _BASIC_PLANE], np.int64)


def pieces(text: bytes, whole_words: bool = False) -> Iterator[bytes]:
    """Split the text at whitespace into chunks of about ``PIECE_BYTES``.

    A word longer than a chunk is split at a character boundary, unless ``whole_words`` is set.
    """
    start = 0
    while start < len(text):
        search_end = len(text) if whole_words else start + 2 * PIECE_BYTES
        boundary = _WHITE_SPACE.search(text, start + PIECE_BYTES, search_end)
        boundary = boundary or _CHARACTER_START.search(text, search_end)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def code_points(piece: bytes) -> np.ndarray:
    return np.frombuffer(
        piece.decode(errors="replace").encode("utf-32-le"), "<i4"
    ).astype(np.int64)


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    return _CHAR_CLASSES.take(codes, mode="clip")


def iter_run_hashes(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], prefix_lengths: Sequence[int] = ()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and character classes of the runs that end in each chunk of a text.

    ``parts`` provides each chunk's code points and character classes. A run is a sequence of
    characters of the same class and may span any number of chunks. Each run gets a row of 64-bit
    hashes: the hash of the full run, followed by one for each of the ``prefix_lengths``.
    """
    limits = np.array([_FULL_RUN_LENGTH, *prefix_lengths])
    pending_hashes = None
    pending_classes = None
    last_length = 0
    for codes, classes in parts:
        starts, lengths = find_runs(changes(classes))
        hash_lengths = np.minimum.outer(limits, lengths)
        continues_run = pending_hashes is not None and pending_classes[-1] == classes[0]
        if continues_run:
            hash_lengths[:, 0] = np.clip(limits - last_length, 0, lengths[0])
        hashes = _polynomial_hashes(codes, starts, starts + hash_lengths)
        if continues_run:
            hashes[:, 0] *= np.uint64(pow(int(GOLDEN_RATIO_64), last_length, 1 << 64))
            hashes[:, 0] += pending_hashes[:, -1]
            lengths[0] += last_length
            pending_hashes = pending_hashes[:, :-1]
            pending_classes = pending_classes[:-1]
        if pending_hashes is not None:
            yield mix_bits(pending_hashes).T, pending_classes
        pending_hashes = hashes
        pending_classes = classes.take(starts)
        last_length = int(lengths[-1])
    if pending_hashes is not None:
        yield mix_bits(pending_hashes).T, pending_classes


def _polynomial_hashes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each substring as a difference of prefix sums, normalized to its start position."""
    powers, inverses = _get_power_tables(len(codes))
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes.view(np.uint64) * powers, out=prefix_sums[1:])
    return (prefix_sums.take(ends) - prefix_sums.take(starts)) * inverses.take(starts)


def _get_power_tables(count: int) -> np.ndarray:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2**64."""
    bits = count.bit_length()
    if bits not in _POWER_TABLES:
        bases = np.array(
            [[int(GOLDEN_RATIO_64)], [pow(int(GOLDEN_RATIO_64), -1, 1 << 64)]],
            np.uint64,
        )
        _POWER_TABLES[bits] = np.repeat(bases, 1 << bits, axis=1).cumprod(axis=1)
    return _POWER_TABLES[bits][:, :count]


def token_hashes(text: bytes) -> np.ndarray:
    """Return the hash of each lowercased word and each run of symbols, in order."""
    chunk_hashes = [
        hashes[:, 0][classes != SPACE] for hashes, classes in _hash_lowercase_runs(text)
    ]
    return np.concatenate([np.empty(0, np.uint64), *chunk_hashes])


def word_and_stem_hashes(text: bytes) -> np.ndarray:
    """Return one row per lowercased word, in order, with its hash and two prefix hashes."""
    chunk_hashes = [
        hashes[classes == LETTER]
        for hashes, classes in _hash_lowercase_runs(text, *_STEM_LENGTHS)
    ]
    return np.concatenate(
        [np.empty((0, 1 + len(_STEM_LENGTHS)), np.uint64), *chunk_hashes]
    )


def _hash_lowercase_runs(
    text: bytes, *prefix_lengths: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    decoded = map(code_points, pieces(text))
    parts = (
        (codes + _TO_LOWER.take(codes, mode="clip"), classify_code_points(codes))
        for codes in decoded
    )
    return iter_run_hashes(parts, prefix_lengths)
