"""Warehouse ingestion: bulk loads, CSV loads and the order feed."""
