"""Fill-in-the-middle (FIM) examples: move a text's middle to the end so a model learns to infill.

Split points fall on code point boundaries and are found without decoding. A batch's UTF-8 bytes are
read as 64-bit words, and bitwise operations flag each byte that ends a code point. A binary search
over the cumulative popcounts finds a split point's word, and bit arithmetic finds its byte.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.logic import any_of
from shelfspark.llm.encoding import bytes_and_offsets, utf8_bytes
from shelfspark.operators.joins import unique_column_name

PLAIN, PSM, SPM = "plain", "psm", "spm"

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
_SPLIT_FIELDS = (
    "n_chars",
    "prefix_chars",
    "middle_chars",
    "prefix_bytes",
    "middle_bytes",
)


@dataclass(frozen=True)
class SentinelTokens:
    """Sentinels that precede the three parts. None may contain or overlap another, or overlap itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        pairs = product(markers, repeat=2)
        has_overlap = any(
            a.endswith(b[:size]) for a, b in pairs for size in range(1, len(b))
        )
        if has_overlap or any(a in b for a, b in permutations(markers, 2)):
            raise ValueError(f"a text could not be restored from the markers {markers}")


class CodePointIndex:
    """Rank/select index over code point boundaries in valid UTF-8, processed eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        next_bytes = np.zeros(len(data) // 8 + 1, "<u8")
        next_bytes.view(np.uint8)[: max(len(data) - 1, 0)] = data[1:]
        # A byte ends a code point unless it is followed by a continuation byte (10xxxxxx).
        self._marks = (~next_bytes | next_bytes << np.uint64(1)) & _HIGH_BITS
        counts = np.bitwise_count(self._marks)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of code points that end before each byte offset."""
        word_index, byte_index = np.divmod(offsets, 8)
        low_bytes_mask = (
            np.uint64(1) << (8 * byte_index).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & low_bytes_mask
        )

    def offset_after(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset after each given number of code points."""
        word_index = np.maximum(self._before.searchsorted(counts) - 1, 0)
        target_rank = (counts - self._before[word_index]).astype(np.uint64)
        # Each byte of the product holds a prefix sum of the boundary flags. Subtracting the target
        # rank from all bytes at once borrows the high bit of exactly those below the target.
        prefix_sums = (self._marks[word_index] >> np.uint64(7)) * _LOW_BITS
        below_target = (
            ~((prefix_sums | _HIGH_BITS) - target_rank * _LOW_BITS) & _HIGH_BITS
        )
        return 8 * word_index + np.bitwise_count(below_target) + (counts > 0)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    infill_percent: int = 90,
    suffix_first_percent: int = 20,
    markers: SentinelTokens = SentinelTokens(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``output``, its ``form``, and ``n_chars``, ``prefix_chars`` and ``middle_chars``.

    Two uniformly sampled points split each text into prefix, middle and suffix. ``infill_percent``
    of the texts are reordered: ``suffix_first_percent`` of those as suffix, prefix, middle (``spm``)
    and the others as prefix, suffix, middle (``psm``), with a sentinel before each part. The rest
    stay ``plain`` with null part lengths, as do empty texts and texts containing a sentinel.

    Sampling hashes the seed and the id, so it is deterministic across reruns and duplicate rows.
    Null ids and texts are treated as empty strings, invalid UTF-8 is replaced with U+FFFD, and long
    texts are never truncated. Empty input gives empty output. Other columns pass through unless an
    output column has the same name. No shuffle is required.
    """
    if not (0 <= infill_percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percentages must lie between 0 and 100")
    bytes_column, digest_column, split_column = (
        unique_column_name(base, docs) for base in ("text", "digest", "cuts")
    )
    doc_id = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    temp_columns = {
        bytes_column: utf8_bytes(text_column),
        digest_column: F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256),
    }
    draws = [
        F.conv(F.substring(digest_column, 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    ]
    split_udf = F.arrow_udf(
        _find_split_points, ", ".join(f"{field} long" for field in _SPLIT_FIELDS)
    )
    with_splits = docs.withColumns(temp_columns).withColumn(
        split_column, split_udf(bytes_column, *draws[:2])
    )

    text_bytes = F.col(bytes_column)
    split = F.col(split_column)
    has_marker = any_of(
        text_bytes.cast("string").contains(marker) for marker in astuple(markers)
    )
    is_plain = (split["n_chars"] == 0) | (draws[2] % 100 >= infill_percent) | has_marker
    form = (
        F.when(is_plain, PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SPM)
        .otherwise(PSM)
    )

    def build_part(marker: str, offset: Column, length: Column | None = None) -> Column:
        return F.concat(
            F.lit(marker.encode()), F.substr(text_bytes, offset + 1, length)
        )

    prefix = build_part(markers.prefix, F.lit(0), split["prefix_bytes"])
    middle = build_part(markers.middle, split["prefix_bytes"], split["middle_bytes"])
    suffix = build_part(markers.suffix, split["prefix_bytes"] + split["middle_bytes"])
    output = (
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text_bytes)
    )
    part_lengths = {
        n: F.when(F.col("form") != PLAIN, split[n])
        for n in ("prefix_chars", "middle_chars")
    }
    output_columns = {
        "output": output.cast("string"),
        "n_chars": split["n_chars"],
        **part_lengths,
    }
    return (
        with_splits.withColumn("form", form)
        .withColumns(output_columns)
        .drop(bytes_column, digest_column, split_column)
    )


def restore_text(
    output: str = "output",
    form: str = "form",
    markers: SentinelTokens = SentinelTokens(),
) -> Column:
    """Reconstruct the original text from the output and form columns of ``fill_in_middle``."""

    def split_parts(
        first_marker: str, second_marker: str
    ) -> tuple[Column, Column, Column]:
        before_middle = F.substring_index(output, markers.middle, 1)
        return (
            F.substring_index(
                F.substring_index(output, second_marker, 1), first_marker, -1
            ),
            F.substring_index(before_middle, second_marker, -1),
            F.substring_index(output, markers.middle, -1),
        )

    prefix, suffix, middle = split_parts(markers.prefix, markers.suffix)
    restored = F.when(F.col(form) == PSM, F.concat(prefix, middle, suffix))
    suffix, prefix, middle = split_parts(markers.suffix, markers.prefix)
    restored = restored.when(F.col(form) == SPM, F.concat(prefix, middle, suffix))
    return restored.otherwise(F.col(output))


def _find_split_points(texts, first_draws, second_draws):
    data, offsets = bytes_and_offsets(texts)
    index = CodePointIndex(data)
    char_offsets = index.count_before(offsets)
    char_starts = char_offsets[:-1]
    n_chars = np.diff(char_offsets)
    low, high = np.sort(np.array([first_draws, second_draws]) % (n_chars + 1), axis=0)
    start = index.offset_after(char_starts + low)
    end = index.offset_after(char_starts + high)
    field_arrays = [n_chars, low, high - low, start - offsets[:-1], end - start]
    return pa.StructArray.from_arrays(field_arrays, _SPLIT_FIELDS)
