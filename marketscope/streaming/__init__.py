"""Structured Streaming jobs that ingest fetch files as they arrive.

Fetches can arrive days late, duplicated or out of order, and none may be dropped, so these jobs use no watermark. Their
results depend only on which fetches have arrived, not on arrival time or micro-batch boundaries.
"""
