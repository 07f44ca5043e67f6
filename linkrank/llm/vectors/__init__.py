"""Operators on embedding DataFrames with ``vec_id`` and ``embedding`` columns."""
