"""Operators on document DataFrames, which need ``text`` and, to compare rows, ``doc_id``."""
