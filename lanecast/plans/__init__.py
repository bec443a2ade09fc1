"""Queries and jobs that compose operators and models over the tables in an input folder.

Each query takes `(spark, folder)` and returns a DataFrame. This package also controls which
intermediate tables are staged and which columns they include.
"""
