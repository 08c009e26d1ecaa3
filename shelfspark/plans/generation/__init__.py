"""Generate a reproducible retail dataset: catalog, stores, orders and ledger."""
