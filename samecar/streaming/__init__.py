"""Structured Streaming jobs over the live feeds.

Each job takes streaming DataFrames and an output root, and returns the running query. When restarted with
the same root, it resumes from its checkpoint. Laps can arrive weeks late and must not be dropped, so no
job sets a watermark; per-key state is kept small and stored in RocksDB rather than on the heap.
"""
