"""Compare the regex-based CSV parser with a character-by-character reference parser."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from shelfspark.plans.loading.csv_loads import parse_records
from shelfspark.schema import CSV_SOURCES, PRODUCTS, STORES
from tests.comparison import collect_rows
from tests.datasets import make_csv_records, make_dataframe

# Synthetic records that the test corrupts at random.
VALID_RECORDS = {
    STORES: '"71",Small,5,2.504,"a,""b""",,"",-2147483648,x y,2012-02-29',
    PRODUCTS: '9223372036854775807,Snacks,é,"\n",,a\\,F,"",S,999999999.9994,G,"3",-0.005',
}
CORRUPTION_FRAGMENTS = [*'""",,-.. +e059\n\r\\é\U0001f6d2', "", "", "", "0" * 45]


def reference_split_record(record: str) -> list[str | None]:
    fields, text, state = [], "", "start"
    for char in record + ",":
        if state == "quoted":
            text, state = (text, "closed") if char == '"' else (text + char, state)
        elif char == ",":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif char == '"' and state != "plain":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            text, state = text + char, "plain"
    if state != "start":
        raise ValueError("open quote")
    return fields


def reference_cast_field(text: str | None, data_type: DataType):
    if text is None or isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        value = date.fromisoformat(text)
        is_valid = value.isoformat() == text
    else:
        is_decimal = isinstance(data_type, DecimalType)
        if not all(
            part.isdigit()
            for part in text.removeprefix("-").split(".", int(is_decimal))
        ):
            raise ValueError("not a number")
        if is_decimal:
            value = Decimal(text).quantize(
                Decimal(10) ** -data_type.scale, ROUND_HALF_UP, Context(200)
            )
            is_valid = abs(value) < 10 ** (data_type.precision - data_type.scale)
        else:
            value = int(text)
            limit = 2**63 if isinstance(data_type, LongType) else 2**31
            is_valid = -limit <= value < limit
    if not is_valid:
        raise ValueError("does not fit")
    return value


@pytest.mark.parametrize("table", VALID_RECORDS, ids=lambda table: table.name)
def test_parser_matches_reference_on_corrupted_records(spark, table):
    rng, records = random.Random(11), []
    for _ in range(5000):
        record = VALID_RECORDS[table]
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(record))
            record = (
                record[:position]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + record[position + rng.randint(0, 1) :]
            )
        records.append(record)

    parsed_df = parse_records(
        make_dataframe(spark, CSV_SOURCES[table], make_csv_records({1: records})), table
    ).rows
    rows = collect_rows(
        parsed_df.orderBy("record_id").select("fault", *table.supplied_columns)
    )
    data_types = [field.dataType for field in table.supplied_schema]
    for record, (fault, *values) in zip(records, rows, strict=True):
        try:
            fields = zip(reference_split_record(record), data_types, strict=True)
            expected = [
                reference_cast_field(text, data_type) for text, data_type in fields
            ]
        except ValueError:
            expected = None
        assert (None if fault == "format" else values) == expected, record
