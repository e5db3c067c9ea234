"""Whole jobs: each reads a folder of curation tables and composes the operators.

Every job function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
