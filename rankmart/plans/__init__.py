"""Queries and jobs over the stored warehouse and the fetched documents.

Each module exposes DataFrame-level functions (tables in, DataFrame out) and,
for every named query, an entry point ``name(spark, tables_dir, ...)`` that
reads the tables from ``tables_dir`` and applies the documented defaults.
"""
