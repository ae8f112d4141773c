"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames, and
the job that applies it to a folder of tables.
"""
