"""Preparing text corpora for training language models.

Each module is one operator on DataFrames with a general interface, and a
``*_job(spark, path)`` that applies it to a whole table under ``path``.
"""
