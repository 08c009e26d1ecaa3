"""Publishing derived tables for BI tools."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfspark.session import run_concurrently
from shelfspark.sources.sql_catalog import DEFAULT_DATABASE, register_table
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Warehouse

Report = Callable[[Star], DataFrame]


def publish_tables(
    star: Star,
    warehouse: Warehouse,
    reports: Sequence[Report],
    database: str = DEFAULT_DATABASE,
) -> dict[str, DataFrame]:
    """Publish each report as a SQL table named after its function, and return the written tables.

    The reports run concurrently and are committed atomically, so a failed run leaves the previous
    version intact.
    """
    with warehouse.commit() as commit:

        def write(report: Report) -> tuple[str, DataFrame]:
            return report.__name__, commit.replace(report.__name__, report(star))

        published = dict(
            run_concurrently(warehouse.spark, [partial(write, r) for r in reports])
        )

    for name in published:
        register_table(warehouse, name, database)
    return published
