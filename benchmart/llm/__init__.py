"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; the ``*_job`` functions apply one
with production settings to a folder of tables.
"""
