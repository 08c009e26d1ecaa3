"""Batch jobs, with one package per functional area.

In each package, ``queries`` holds the entry points that take ``(spark, data_dir)``, ``sql`` holds
the reference SQL they are tested against, and the other modules hold the DataFrame logic.
"""
