"""Predefined queries over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables, models or
reports also take `out_dir`, which defaults to a temporary directory kept for the lifetime of the
application. Each `<name>_sql` module is a straightforward DuckDB SQL reference implementation of
`<name>`, and the tests check that their results match.
"""
