"""Runnable jobs.

A job is a function that takes a SparkSession and a ``data_dir`` containing the input tables, and
returns a DataFrame. Jobs that write output also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Jobs that apply a stored model take a ``model_dir``, which
defaults to ``data_dir``.

Most job modules have a companion ``_sql`` module with an independent reference implementation in
DuckDB SQL. The tests check each job's results against those queries.
"""
