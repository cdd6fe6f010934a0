"""Queries over a data folder (each takes ``(spark, data_dir)``) and standalone jobs."""
