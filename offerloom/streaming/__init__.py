"""Structured Streaming versions of the jobs that maintain state across runs.

Each job takes a streaming DataFrame, a target table and a checkpoint location, and returns a
writer. Start it with any trigger, or pass it to ``run_available``.
"""
