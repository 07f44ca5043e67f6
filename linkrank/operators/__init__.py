"""Graph operators: functions from DataFrames to DataFrames.

``edges`` always means non-null ``(src, dst)`` rows. Duplicate rows and self-loops count, and an
optional positive ``copies`` column gives a row's edge multiplicity. The standard ranking also
accepts negative ``copies``, which retract earlier edges. Per-vertex DataFrames are keyed by
``id``.
"""
