"""DataFrame plans for the mobility tables and reports.

Each module defines DataFrame transformations, and queries with the signature
``query(spark, root)`` that apply them to the feeds under ``root``. The matching ``_sql`` module
provides straightforward DuckDB reference implementations for the tests.
"""
