"""Structured Streaming jobs that keep tables up to date during a crawl.

None of them uses a watermark: late reports are never dropped, and results are independent of
arrival order and batch boundaries.
"""
