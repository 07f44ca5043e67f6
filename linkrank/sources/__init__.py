"""Readers and writers for edge lists, snapshots, rankings and typed tables."""
