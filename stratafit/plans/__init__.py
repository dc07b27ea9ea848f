"""Jobs for the flight delay study, built from the operators and models.

Functions that take ``(spark, data_dir)`` are predefined queries: they read the Parquet tables in
``tables.SCHEMAS`` from that directory and return a DataFrame. Any output files are written to a
new directory under ``spark.checkpoint.dir``. The other functions take caller-supplied DataFrames
and directories.
"""
