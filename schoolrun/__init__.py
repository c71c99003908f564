"""Batch and streaming analytics on school bus breakdowns and delays."""

__version__ = "0.2.0"
