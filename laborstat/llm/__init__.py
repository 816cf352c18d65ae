"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames,
and a ``run_<name>(spark, source_dir)`` job that applies it to the stored
tables ``documents``, ``pages``, ``benchmark``, ``labels`` or
``conversations``.
"""
