"""Named queries, each taking a SparkSession and the directory that contains the standard tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying job
directly to choose the output path. Where a query has an exact expected result, the matching ``*_sql``
module provides a DuckDB SQL reference implementation, and the tests compare the two.
"""
