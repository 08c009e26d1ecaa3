"""Small test corpora. All texts, including insults and addresses, are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "_salt",
    "id",
    "row",
    "count",
    "hash",
    "words",
    "label",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", ""),
    (9003, " \t\n\x0b\x0c\r", "en", None),
    (9004, "Élan\u00a0VITAL \U0001f6d2 İ\x00 二\r\nend", None, "é"),
    (9005, "one row that is there twice", "en", "a"),
    (9005, "one row that is there twice", "en", "a"),
    (9005, "another text under the same id", "en", "a"),
    (None, "a row that has no id at all", "en", "a"),
    (None, None, None, None),
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, with null for omitted fields.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        make_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .repartition(partitions)
        .select("*", *extra_cols)
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    extra_values = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    assert tuple(extra_values) == CONFLICTING_COLUMNS


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    """Generate random alphabetic words, skewed towards the start of the vocabulary."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    text = " ".join(f"w{word_id}" for word_id in word_ids)
    return text.translate(str.maketrans("0123456789", "aeioubdgkm"))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Tokenizer and UTF-8 edge cases: whitespace variants, contractions, combining marks,
# characters of every encoded length, and literal special tokens and byte-fallback tokens.
FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00..,,;:!?''-(\"109",
    *(
        "the",
        "The",
        "a",
        "s",
        "ll",
        "'s",
        "'re",
        "word",
        "ing",
        "é",
        "e\u0301",
        "\u0301",
        "с",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ﬁ",
        "二十",
        "。",
        "\U0001f6d2",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
]


def generate_fuzz_texts(seed: int, num_texts: int, *extra_fragments: str) -> list[str]:
    """Generate short, possibly empty texts from random fragments."""
    rng = random.Random(seed)
    fragments = [*FRAGMENTS, *extra_fragments]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(num_texts)
    ]


def load_reference_tokenizer(
    name: str, special_as_text: bool = True
) -> Callable[[str], list[int]]:
    """Return a function that encodes one full text at a time with the tokenizer's own library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
