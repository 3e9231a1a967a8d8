"""Structured Streaming jobs that incrementally update stored tables.

Events may be duplicated or arrive days late, and must still be counted exactly once. The jobs
therefore use no watermarks: results are updated in the store and never finalized.
"""
