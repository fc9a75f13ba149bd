"""Dashboard jobs and their reference SQL."""
