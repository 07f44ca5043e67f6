"""Repair conversations stored as ``(conv_id, turn, role, text)`` rows."""
