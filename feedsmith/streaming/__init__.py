"""Incremental and Structured Streaming versions of the banking job."""
