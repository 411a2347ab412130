"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this subpackage. Every operator takes and
returns DataFrames; the ready-made queries over the landed tables are in
``queries``.
"""
