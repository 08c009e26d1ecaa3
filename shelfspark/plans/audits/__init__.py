"""Validation, reconciliation and profiling of the stored tables."""
