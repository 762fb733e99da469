"""Structured Streaming jobs that process data as it arrives.

No job uses a watermark, so late data is never dropped. Results are independent of input order,
micro-batch boundaries and restarts.
"""
