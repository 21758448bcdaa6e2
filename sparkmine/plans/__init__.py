"""End-to-end jobs composed from the operators.

Functions taking ``(spark, folder)`` read the tables defined in ``sources.tables`` from that folder. Jobs
that write data accept an optional ``output`` folder, which defaults to shared scratch space. Each
``NAME_sql`` module holds DuckDB reference queries for ``NAME``, which the tests use as expected results.
"""
