"""Predefined queries over a directory of invoice-approval tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in SQL, a
constant next to the query holds the equivalent DuckDB SQL, and the tests check that both give the same result.
"""
