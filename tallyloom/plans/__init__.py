"""Queries and batch jobs, organized by domain.

A query takes ``(spark, source)`` and returns a DataFrame without writing any output. ``source`` is the
directory containing the input tables, or a list of such directories. A query that backs a batch job has a
matching ``run_`` function, which also takes an ``output`` directory and writes the job's results there.

Each domain's ``sql`` directory contains equivalent DuckDB SQL, used by the tests as a reference implementation.
"""
