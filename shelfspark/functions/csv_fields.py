"""Strict parsing and formatting of CSV records.

Spark's ``from_csv`` repairs stray quotes, accepts padded and signed numbers, and reads quoted empty
strings as null. A load must reject or preserve all of these, so the dialect is defined by regexes:
fields are comma-separated and optionally double-quoted, embedded quotes are escaped by doubling,
nothing is trimmed, and only an unquoted empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfspark.functions.logic import any_of

# The quantifiers are possessive, so matching is linear and long fields don't overflow the stack.
_ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_INTEGER_PATTERN = r"-?[0-9]++"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(?:\.[0-9]++)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_record(record: Column, schema: StructType) -> Column:
    """Split a record into unquoted fields; null unless it has one well-formed field per column.

    A well-formed number or date may still be out of range, which only a cast detects.
    """
    record_pattern = (
        r"\A" + ",".join(_field_pattern(f.dataType) for f in schema) + r"\z"
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),"), 1
    )
    fields = F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )
    is_well_formed = F.is_valid_utf8(record) & record.rlike(record_pattern)
    return F.when(is_well_formed, F.transform(fields, _unquote))


def has_valid_quoting(record: Column) -> Column:
    """Check that quotes only enclose whole fields or are escaped in them, regardless of schema."""
    return (
        F.regexp_replace(
            F.concat(record, F.lit(",")), rf"\G(?:{_ANY_FIELD_PATTERN}),", ""
        )
        == ""
    )


def with_typed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``record`` column with the typed columns of ``schema`` and a ``malformed`` flag.

    Decimals are rounded to their column's scale, half away from zero.
    """
    split_df = records.withColumn("fields", split_record(F.col("record"), schema)).drop(
        "record"
    )
    raw_values = {
        field.name: F.get("fields", position) for position, field in enumerate(schema)
    }
    typed_df = split_df.withColumns(
        {f.name: raw_values[f.name].try_cast(f.dataType) for f in schema}
    )
    cast_failed = any_of(
        raw.isNotNull() & F.col(name).isNull() for name, raw in raw_values.items()
    )
    return typed_df.withColumn(
        "malformed", F.col("fields").isNull() | cast_failed
    ).drop("fields")


def format_record(schema: StructType) -> Column:
    """Format the columns of ``schema`` as one CSV record, quoting fields only where required."""

    def format_field(field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when((text == "") | text.rlike(r'[,"\r\n]'), quoted).otherwise(
                text
            )
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *map(format_field, schema))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"(?:{_ANY_FIELD_PATTERN})"
    pattern = _TYPE_PATTERNS[type(data_type)]
    return f'(?:{pattern}|"{pattern}"|)'
