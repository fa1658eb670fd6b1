"""Batch analyses, organized by domain.

Most consist of two functions: a DataFrame transformation that holds the logic, and a CLI command that takes
``(spark, data_dir)`` and applies it to the stored tables.
"""
