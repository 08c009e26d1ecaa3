"""Test the row changes produced by the initial full ledger reconciliation."""

from __future__ import annotations
from shelfspark.plans.loading.refresh import _ledger_changes
from tests.comparison import assert_same_rows, collect_rows
from tests.datasets import order, make_star_schema, make_transaction

NUM_ORDER_LINES = 6000


def test_reconciliation_inserts_updates_and_deletes_rows(spark):
    lines = [order(order_id) for order_id in range(1, 5)]
    ledger = [make_transaction(1, lines[1], quantity=9), make_transaction(2, lines[2])]
    ledger += [
        make_transaction(txn_id, lines[2], quantity=None) for txn_id in (3, 4, 5)
    ]
    ledger += [make_transaction(txn_id, lines[3]) for txn_id in (6, 7)]
    ledger += [make_transaction(8, order(404)), make_transaction(9, order(None))]
    changes = _ledger_changes(
        make_star_schema(spark, orders=lines, transactions=ledger), 9
    )
    actual_df = changes.rows.selectExpr(
        "old.transaction_id AS before",
        "new.transaction_id",
        "new.order_id",
        "new.quantity",
    )
    inserted = [(None, 10, 1, 1), (None, 11, 1, 1), (None, 12, 2, 1)]
    deleted = [(txn_id, None, None, None) for txn_id in (4, 5, 8, 9)]
    assert_same_rows(
        collect_rows(actual_df), [(1, 1, 2, 1), (3, 3, 3, 1), *inserted, *deleted]
    )
