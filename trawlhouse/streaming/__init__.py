"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Survey rows can arrive years late and must still be processed, so no watermark drops them. Unbounded state
is kept in year-partitioned tables, and each micro-batch reads only the years that it affects.
"""
