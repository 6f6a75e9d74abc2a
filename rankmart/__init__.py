"""rankmart: weekly ranked-list (bestseller chart) warehousing and reporting on Spark.

The package flattens fetched overview documents into a star schema
(``list_placements`` facts, ``book_catalog`` and ``chart_lists`` dimensions),
keeps that schema current through validated bulk or streaming loads, and
reports on the stored history: top-3 streaks and appearances, list
diversity, publisher standings, rank movements and data-quality audits.

Layout:

* ``functions``  column expressions (keys, dates, scores, text rules)
* ``operators``  reusable DataFrame building blocks (numbering, islands,
  ranking with ties, newest-row selection, keyed replacement)
* ``sources``    table readers, the overview document parser and sinks
  (CSV, JDBC)
* ``plans``      the queries and jobs, each a function of DataFrames plus a
  ``(spark, tables_dir)`` entry point
* ``streaming``  Structured Streaming loads over arriving documents
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
