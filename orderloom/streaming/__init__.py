"""Structured Streaming jobs that incrementally update tables as orders, changes and workbooks arrive.

Workbooks can arrive months late and no row may be dropped, so no job uses a watermark. Results
are independent of input order, batch boundaries and restarts.
"""
