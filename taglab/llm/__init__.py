"""Operators for preparing language-model training text on Spark.

Every operator takes and returns DataFrames.  Documents are rows of
``doc_id`` and ``text`` (``lang`` and ``source`` where an operator needs
them); other columns are ignored.  ``queries`` applies each operator to the
tables of a data folder.
"""
