"""Batch analyses.

Each analysis is a function from DataFrames to a DataFrame. A corresponding query of the form
``name(spark, data_dir)`` runs it with default settings on a directory of input tables.
"""
