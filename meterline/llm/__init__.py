"""Operators that turn raw documents and web pages into training data.

Each module holds one operator as a function from DataFrames to DataFrames,
and a ``run_*`` job of ``(spark, tables_folder)`` that applies it to the
stored tables. Nothing else in the library imports this package.
"""
