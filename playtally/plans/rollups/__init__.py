"""Rollup and streaming jobs, and their reference SQL."""
