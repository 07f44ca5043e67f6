"""Shared utilities for corpus operators."""
