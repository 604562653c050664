"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame, with
its parameters as arguments. The functions taking ``(spark, data_dir)`` apply it
to the whole tables found in ``data_dir``.
"""
