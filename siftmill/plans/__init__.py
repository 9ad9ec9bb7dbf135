"""Predefined jobs, grouped by the dataset they process.

A job is a function that takes a session and ``data`` (an input directory or ``Locations``) and returns its main
result as a DataFrame. Jobs that write results also take ``output``, the output directory. Each group's ``sql``
module provides DuckDB reference queries for the exactly defined results, as an independent check.
"""
