"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They run the jobs and operators with default settings. Queries that write output use a new warehouse under
`spark.checkpoint.dir`; call the job directly to choose the location. Each module has a companion `_sql` module
with a minimal DuckDB SQL reference implementation, which the tests compare results against.
"""
