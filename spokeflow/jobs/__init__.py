"""Batch jobs. Each takes a session and locations, writes its output and reports what it did."""
