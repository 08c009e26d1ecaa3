"""Data generation entry points. Each uses the default seed and never modifies ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.schema import (
    CODE_ABBREVIATIONS,
    FILLER_RULES,
    ORDERS,
    PACK_TEMPLATES,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
)
from shelfspark.sources.inputs import read_input
from shelfspark.sources.warehouse import create_scratch_warehouse, create_working_copy

_PACK_COLUMNS = [
    "sub_category",
    "brand",
    "sub_brand",
    "psku",
    "sku",
    "weight_value",
    "weight_unit",
]
