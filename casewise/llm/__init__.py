"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with a general interface (columns and
thresholds are parameters) and, at its end, the job that applies it to a folder
of tables.  Nothing outside this subpackage imports it.
"""
