"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (any table, any column names); `queries`
applies the operators to the tables of a data folder. Operators that work on whole texts get them as
Arrow columns and handle them as flat byte arrays (`text_bytes`), so the work per byte is vectorised
and the memory of a task is bounded by a block of text, not by a partition.
"""
