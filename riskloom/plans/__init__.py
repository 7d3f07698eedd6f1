"""The bank's reports and jobs. Only this package and ``streaming`` reference the bank's columns by name.

Every entry point takes a SparkSession and ``tables``, a directory or other source of input tables, and
returns a DataFrame. Those that also take ``output`` are jobs, which publish several results to that directory
and return the main one. A ``.sql`` file of the same name next to an entry point is its reference
implementation in DuckDB SQL, and the tests check that both produce the same result.
"""
