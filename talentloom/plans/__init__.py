"""Jobs over the staff tables, composed from the generic operators.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used by the tests.
"""
