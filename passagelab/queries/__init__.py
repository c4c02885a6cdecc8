"""Predefined jobs that run on a directory of the standard tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an ``output_dir``,
which defaults to a scratch folder that exists for the lifetime of the application. Each module's companion
``*_sql`` module defines the expected results in DuckDB SQL, which the tests compare against.
"""
