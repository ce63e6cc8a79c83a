"""Predefined jobs. Each takes a SparkSession and the shop's data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with DuckDB reference queries
for the jobs that can be expressed in SQL. The tests compare job results against those queries.
"""
