"""Structured Streaming jobs that update tables incrementally as rows arrive.

Corrections can arrive at any time, so no watermark is used and late data is never dropped.
Job state is stored in ordinary warehouse tables, where it can be queried directly.
"""
