"""Tests for change log reader lag and for retiring idle readers so the log can be purged."""

from __future__ import annotations

import pytest

from shelfspark.schema import ORDERS
from shelfspark.sources import change_log, tables
from shelfspark.sources.change_log import Reader, get_reader_backlog
from tests.comparison import collect_rows
from tests.datasets import populate_warehouse, make_dataframe, order, store


def test_retiring_reader_unblocks_purge_and_resets_its_position(spark, warehouse):
    def append_orders(*ids: int) -> None:
        with warehouse.commit() as commit:
            tables.append_rows(
                commit, ORDERS, make_dataframe(spark, ORDERS, [*map(order, ids)])
            )

    def advance_reader(name: str) -> None:
        with warehouse.commit() as commit:
            Reader(warehouse, name).advance(commit, ORDERS)

    def purge_and_count_remaining() -> int:
        with warehouse.commit() as commit:
            change_log.purge_consumed_changes(commit, ORDERS)
        return warehouse.read("orders_changes").count()

    populate_warehouse(warehouse, stores=[store(1)], orders=[order(1)])
    assert collect_rows(get_reader_backlog(warehouse)) == []
    advance_reader("idle")
    append_orders(2, 3)
    advance_reader("busy")
    append_orders(4)
    backlog = collect_rows(get_reader_backlog(warehouse).drop("position"))
    assert backlog == [("busy", "orders", True, 1), ("idle", "orders", True, 3)]
    assert purge_and_count_remaining() == 3

    with warehouse.commit() as commit:
        Reader(warehouse, "idle").retire(commit)
    assert purge_and_count_remaining() == 1
    assert collect_rows(get_reader_backlog(warehouse).drop("position")) == backlog[:1]
    assert not Reader(warehouse, "idle").can_follow(ORDERS)


def test_retiring_unknown_reader_raises(warehouse):
    with pytest.raises(
        ValueError, match="no reader typo"
    ), warehouse.commit() as commit:
        Reader(warehouse, "typo").retire(commit)
    assert warehouse.number == 0
