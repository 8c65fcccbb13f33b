"""Batch jobs. Each takes a SparkSession and the landing directory and returns a DataFrame.

Jobs that write data also take ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Each job's companion ``*_sql`` module holds a DuckDB SQL reference query for
its default parameters; the tests compare the two results.
"""
