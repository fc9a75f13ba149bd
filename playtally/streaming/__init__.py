"""Structured Streaming jobs that incrementally update stored tables.

Sessions can arrive weeks late, so no job uses a watermark. Instead, each micro-batch is reduced to
partial aggregates that can be merged in any order, and is committed exactly once under its batch id.
"""
