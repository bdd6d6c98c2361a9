"""Structured Streaming jobs that incrementally update tables as files land.

State is kept in the target table, so there is no watermark: keys never expire and late rows are always processed.
"""
