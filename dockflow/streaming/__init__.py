"""Streaming jobs that incrementally update tables as new files arrive.

Handheld scanners deliver some scans weeks late, so these jobs set no watermark and never drop late
data. Their output is independent of batch boundaries, input order and restarts.
"""
