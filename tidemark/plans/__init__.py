"""End-to-end jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

The folder holds one Parquet table per name (``<dir>/<table>.parquet``). Jobs that have a
durable output also write it below the session's shared folder (``spark.checkpoint.dir``).
"""
