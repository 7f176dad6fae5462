"""Operators for preparing language-model training data from a table of texts.

Each module holds one operator with its general interface and a job of
``(spark, root)`` that applies it to the whole ``documents`` table. Nothing
outside this subpackage imports it.
"""
