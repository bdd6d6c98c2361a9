"""The four workloads, composed from the operators.

In each package, ``queries`` holds the entry points, which take a SparkSession and an input directory.
The other modules operate on DataFrames, and ``duckdb_sql`` provides equivalent reference SQL for the tests.
"""
