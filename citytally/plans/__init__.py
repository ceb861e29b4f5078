"""Report definitions, with one package per domain.

In each package, `jobs` reads and writes files, `queries` runs on a directory of archived tables,
and `sql` defines the equivalent DuckDB queries for the tests. The other modules implement the
logic as DataFrame transformations.
"""
