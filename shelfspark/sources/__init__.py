"""Readers and writers for input directories, CSV files, the brand policy and the warehouse."""
